"""Engine health, operating regimes, drift and thresholds against plain versions."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import drift, fleet, regimes, threshold
from faultline.schema import SENSORS, SETTINGS
from tests.test_sources_streaming import fresh


def test_fleet_health_matches_plain_means(spark):
    rng = random.Random(4)
    start = datetime.datetime(2026, 1, 1)
    rows = [(e, c, start + datetime.timedelta(hours=c), None if rng.random() < 0.2 else rng.gauss(0, 1)) for e in (None, 1, 2) for c in range(90 if e else 20)]
    rows.append((3, 5, start, None))
    table = spark.createDataFrame(rows, "engine_id long, cycle long, measured_at timestamp, anomaly_score double")
    found = {r.engine_id: r for r in fleet.fleet_health(table).collect()}
    assert set(found) == {None, 1, 2, 3}
    for engine, r in found.items():
        scores = [s for e, _, _, s in rows if e == engine and s is not None]
        late, early = scores[-30:], scores[:-30]
        assert (r.last_cycle, r.scored, r.flagged) == (max(c for e, c, *_ in rows if e == engine), len(scores), sum(s > 0 for s in late))
        assert r.last_measured == next(m for e, c, m, _ in rows if e == engine and c == r.last_cycle)
        for mean, part in ((r.recent_score, late), (r.earlier_score, early)):
            assert mean is None if not part else mean == pytest.approx(np.mean(part))


def test_regimes_are_found_and_sensors_standardised_within_them(spark):
    rng = np.random.default_rng(1)
    # One regime is rare, and two have the same first setting.
    centres = [(0, 0, 100), (10, 0.2, 100), (20, 0.7, 100), (20, 0.9, 60), (35, 0.8, 100), (42, 0.8, 100)]
    rows = []
    for number, (centre, n) in enumerate(zip(centres, (200, 150, 100, 3, 120, 90)), 1):
        for _ in range(n):
            sensors = (rng.normal(100 * number, number, 20)).tolist()
            rows.append((number, *(np.array(centre) + rng.normal(0, 0.002, 3)).tolist(), *sensors, 7.5))
    rows += [(None, None, 0.0, 1.0, *[1.0] * 21), (None, float("nan"), 0.0, 1.0, *[1.0] * 21)]
    rows[0] = (*rows[0][:5], None, float("nan"), *rows[0][7:])
    schema = "true int, " + ", ".join(f"{c} double" for c in [*SETTINGS, *SENSORS])
    table = spark.createDataFrame(rows, schema)
    model = regimes.fit_regimes(table)
    path = fresh(spark, "regimes")
    model.save(spark, path)
    found = regimes.RegimeModel.load(spark, path).transform(table).collect()
    assert len(found) == len(rows)
    by_centre = sorted({(round(r.op_setting_1), r.true, r.regime) for r in found if r.true})
    assert len(by_centre) == 6 and all(len({r.regime for r in found if r.true == k}) == 1 for k in range(1, 7))
    assert [regime for _, true, regime in by_centre if true not in (3, 4)] == [1, 2, 5, 6]
    for r in found:
        if r.true is None:
            assert r.regime is None and r.sensor_1 is None
        else:
            assert r.sensor_21 == 0.0
    for k in range(1, 7):
        values = [r.sensor_3 for r in found if r.true == k and r.sensor_3 is not None]
        assert np.mean(values) == pytest.approx(0, abs=1e-6) and np.std(values) == pytest.approx(1)
    assert sum(r.sensor_2 is None for r in found) == 3


def test_drift_example_and_ties(spark):
    day = lambda month: datetime.datetime(2026, month, 3)
    values = {1: [1, 2, 3, 4], 2: [3, 4, 5, 5], 4: [None, float("nan")]}
    rows = [(day(m), None if v is None else float(v), 2.0, None) for m, vs in values.items() for v in vs]
    table = spark.createDataFrame(rows, "measured_at timestamp, a double, b double, c double")
    found = {(r.month.month, r.feature): (r.readings, r.distance) for r in drift.feature_drift(table, ["a", "b", "c"]).collect()}
    assert found == {(2, "a"): (4, 0.5), (4, "a"): (0, None), (2, "b"): (4, 0.0), (4, "b"): (2, 0.0), (2, "c"): (0, None), (4, "c"): (0, None)}
    assert drift.feature_drift(table.where(F.month("measured_at") == 1), ["a"]).isEmpty()


def test_highest_of_equal_thresholds_wins_and_test_rows_never_matter(spark):
    rows = [("train", 1, 0.9), ("train", 0, 0.5), ("train", 1, 0.3), ("train", 0, 0.1), ("test", 1, 5.0)]
    table = spark.createDataFrame(rows, "split string, fault_label int, anomaly_score double")
    found = {(r.split, r.fault_label): (r.threshold, r.rows, r.flagged, r.rate) for r in threshold.tune_threshold(table).collect()}
    assert found == {("train", 0): (0.9, 2, 0, 0.0), ("train", 1): (0.9, 2, 1, 0.5), ("test", 1): (0.9, 1, 1, 1.0)}
    with pytest.raises(threshold.NothingToLearn):
        threshold.tune_threshold(table.where("split = 'test' or fault_label = 1"))
