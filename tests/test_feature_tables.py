"""Filled readings, level shifts, active labels, features and dataset refreshes against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import active, features, gaps, shifts
from faultline.operators.threshold import NothingToLearn
from faultline.plans.tables import load
from faultline.schema import SENSORS, SETTINGS

NAN = float("nan")


def rows_of(df):
    """Comparable rows: cells as text, in order."""
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("length", [7, 20_000])
def test_missing_readings_lie_on_the_line_between_neighbours(spark, length):
    rng = random.Random(3)
    rows = [(5, 1, 1, 10.0, None), (5, 4, 1, None, None), (5, 9, 1, 26.0, NAN), (5, 10, None, None, 1.0)]
    for engine in (None, 1, 2):
        for cycle in rng.sample(range(100), 40):
            rows.append((engine, cycle, rng.choice([1, 2, None]), *[rng.choice([None, NAN, float(rng.randint(0, 9))]) for _ in range(2)]))
    table = spark.createDataFrame(rows, "engine_id long, cycle long, regime int, a double, b double")
    found = {(r.engine_id, r.cycle): r for r in gaps.fill_missing(table, F.col("regime"), ["a", "b"], length).collect()}
    assert len(found) == len(rows) and found[5, 4].a == 16.0 and found[5, 4].filled == ["a"]
    missing = lambda v: v is None or v != v
    for engine, cycle, regime, *values in rows:
        names = []
        for i, name in enumerate("ab"):
            known = sorted((r[1], r[3 + i]) for r in rows if r[0] == engine and r[2] == regime and not missing(r[3 + i]))
            before, after = [k for k in known if k[0] < cycle][-1:], [k for k in known if k[0] > cycle][:1]
            value = found[engine, cycle][name]
            if not missing(values[i]) or regime is None or not (before or after):
                assert value == values[i] or (value != value and values[i] != values[i])
                continue
            names.append(name)
            (p, a), (q, b) = (before or after)[0], (after or before)[0]
            assert value == pytest.approx(a if p == q else a + (b - a) * (cycle - p) / (q - p))
        assert found[engine, cycle].filled == names


def test_level_shifts_match_all_cuts(spark):
    rng = random.Random(5)
    series = {1: [1, 1, 4, 4], 2: [0.1, 0.7, 0.1], 3: [2.5], 4: [None, NAN], 5: [0.3] * 9, None: [rng.gauss(i > 30, 0.3) for i in range(50)]}
    series[6] = [None if rng.random() < 0.3 else rng.choice([1.0, 2.0]) for _ in range(60)]
    rows = [(e, c * c + 1, None if v is None else float(v), 1.0) for e, values in series.items() for c, v in enumerate(values)]
    found = shifts.level_shifts(spark.createDataFrame(rows, "engine_id long, cycle long, a double, b double"), ["a", "b"]).collect()
    assert len(found) == 2 * len(series)
    for r in found:
        if r.sensor == "b":
            assert (r.readings, r.from_cycle, r.shift, r.explained) == (len(series[r.engine_id]), None, 0, 0)
            continue
        known = [(c, v) for e, c, v, _ in rows if e == r.engine_id and v is not None and v == v]
        values = np.array([v for _, v in known])
        assert r.readings == len(known)
        if len(set(values)) < 2:
            assert (r.from_cycle, r.shift, r.explained) == (None, 0, 0)
            continue
        left = [round(sum(((p - p.mean()) ** 2).sum() for p in (values[:k], values[k:])), 9) for k in range(1, len(values))]
        k = int(np.argmin(left)) + 1
        assert r.from_cycle == known[k][0] and r.shift == pytest.approx(values[k:].mean() - values[:k].mean())
        assert r.explained == pytest.approx(1 - left[k - 1] / ((values - values.mean()) ** 2).sum(), abs=1e-6)


def test_active_labels(spark):
    catalog = spark.createDataFrame([(0, []), (1, ["sensor_2", "sensor_7"]), (4, ["sensor_9"])], "fault_label int, target_sensors array<string>")
    healthy = {(1, 1): (1.0, 2.0, 3.0), (1, 2): (1.0, None, 3.0), (None, 1): (5.0, 5.0, NAN)}
    cases = [  # label, engine, cycle, readings, expected
        (1, 1, 1, (1.0, 2.0, 9.0), 0),
        (1, 1, 2, (1.0, 2.0, 3.0), None),
        (1, None, 1, (5.1, None, 3.0), 1),
        (1, 7, 1, (1.0, 2.0, 3.0), None),
        (4, 1, 1, (8.0, 8.0, 3.0), 0),
        (4, 1, 2, (1.0, None, 3.0000001), 4),
        (4, None, 1, (5.0, 5.0, NAN), None),
        (9, 1, 1, (8.0, 8.0, 8.0), None),
    ]
    rows = [(0, *key, *values) for key, values in healthy.items()] + [(label, e, c, *v) for label, e, c, v, _ in cases]
    table = spark.createDataFrame(rows, "fault_label int, engine_id long, cycle long, sensor_2 double, sensor_7 double, sensor_9 double")
    found = {(r.fault_label, r.engine_id, r.cycle): r.active_label for r in active.active_labels(table, catalog).collect()}
    assert found == {(0, *key): 0 for key in healthy} | {(label, e, c): want for label, e, c, _, want in cases}


def test_features_learn_from_healthy_train_rows_and_look_back_only(spark):
    rng = np.random.default_rng(2)
    rows = []
    for engine in range(4):
        for cycle in range(40):
            settings = (10.0 * (cycle % 6), 0.1, 100.0)
            sensors = [None if rng.random() < 0.2 else float(rng.normal(cycle % 6, 1)) for _ in range(20)]
            for label in (0, 1):
                rows.append((label, engine, cycle, "test" if engine == 3 else "train", *settings, *[None if s is None else s + label for s in sensors], 7.0 + engine // 3))
    schema = "fault_label int, engine_id long, cycle long, split string, " + ", ".join(f"{c} double" for c in [*SETTINGS, *SENSORS])
    table = spark.createDataFrame(rows, schema)
    model = features.fit_levels(table)
    found = {tuple(r)[:3]: r for r in features.level_features(table, model, length=16).collect()}
    assert len(found) == len(rows)
    learned = [r for r in rows if r[0] == 0 and r[3] == "train"]
    for label, engine, cycle in ((0, 0, 0), (1, 2, 17), (1, 3, 39), (0, 3, 5)):
        r = found[label, engine, cycle]
        assert r.regime == cycle % 6 + 1 and r.level[20] == engine // 3
        levels = []
        for c in range(max(0, cycle - 9), cycle + 1):
            known = [x[7] for x in learned if x[2] % 6 == c % 6 and x[7] is not None]
            value = next(x[7] for x in rows if x[:3] == (label, engine, c))
            levels.append(None if value is None else (value - np.mean(known)) / np.std(known))
        known = [v for v in levels if v is not None]
        assert r.level[0] == (None if levels[-1] is None else pytest.approx(levels[-1]))
        assert r.recent_mean[0] == (pytest.approx(np.mean(known)) if known else None)
        assert r.recent_spread[0] == (pytest.approx(np.std(known), abs=1e-9) if known else None)
    early = features.level_features(table.where("cycle < 20"), model)
    assert rows_of(early.select("fault_label", "engine_id", "cycle", F.transform("recent_mean", lambda x: F.round(x, 9)))) == rows_of(
        spark.createDataFrame([found[k] for k in found if k[2] < 20], early.schema).select("fault_label", "engine_id", "cycle", F.transform("recent_mean", lambda x: F.round(x, 9)))
    )
    with pytest.raises(NothingToLearn):
        features.fit_levels(table.where("split = 'test'"))
