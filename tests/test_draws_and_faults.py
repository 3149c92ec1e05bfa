import hashlib

import pytest
from pyspark.sql import functions as F

from faultline.functions.draws import unit_draw
from faultline.operators import faults
from faultline.operators.faults import Bias, Drift, Noise, inject


def py_draw(name, *keys, seed=42):
    text = "|".join([str(seed), name] + ["" if k is None else str(k) for k in keys])
    return (int(hashlib.md5(text.encode()).hexdigest()[:13], 16) + 0.5) / 2**52


def test_keyed_draw_values(spark):
    df = spark.createDataFrame([(1,), (None,)], "engine_id long")
    got = {r.engine_id: (r.a, r.b) for r in df.select("engine_id", unit_draw("split", "engine_id").alias("a"), unit_draw("gradual_drift.onset", "engine_id").alias("b")).collect()}
    assert got[1] == (0.4733965864623625, 0.44345098275099903)
    assert got[None][0] == py_draw("split", None)


def series(spark, values, col="sensor_2", engine=1):
    rows = [(engine, i + 1, float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"engine_id long, cycle long, {col} double")


def values(df, col):
    return [r[col] for r in df.orderBy("cycle").collect()]


@pytest.mark.parametrize(
    "xs, onset, rate, want",
    [
        ([100, 100, 100, 100, 100], 1, 0.04, [100, 100, 104, 108, 110]),
        ([50, 100, 150], 0, 0.001, [90, 100.1, 110]),
        ([-100, -100], 1, 0.001, [-100, -110]),
    ],
)
def test_drift_worked_examples(spark, xs, onset, rate, want):
    fault = Drift(targets=("sensor_2",), onset=F.lit(onset), rate_col=F.lit(rate))
    got = values(inject(series(spark, xs), fault), "sensor_2")
    assert got == pytest.approx(want, abs=1e-6)


def test_bias_worked_example(spark):
    fault = Bias(targets=("sensor_2",), onset=F.lit(2), pct_col=F.lit(0.02))
    got = values(inject(series(spark, [10, 20, 30, 40]), fault), "sensor_2")
    assert got == pytest.approx([10, 20, 30.5, 40.5])


def test_noise_worked_examples(spark):
    z = F.when(F.col("position") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    got = values(inject(series(spark, [1, 3], "sensor_3"), Noise(z=z)), "sensor_3")
    assert got == pytest.approx([3, 1])
    one = values(inject(series(spark, [7], "sensor_3"), Noise()), "sensor_3")
    assert one == [7]


def test_missing_cells_stay(spark):
    df = spark.createDataFrame(
        [(1, 1, 100.0), (1, 2, None), (1, 3, float("nan")), (1, 4, 100.0)], "engine_id long, cycle long, sensor_2 double"
    )
    out = values(inject(df, Drift(targets=("sensor_2",), onset=F.lit(0), rate_col=F.lit(0.01))), "sensor_2")
    assert out[1] is None and out[2] != out[2]


def test_shared_pass_equals_union_of_single_faults(spark, sf001):
    from faultline.plans.tables import current, load
    from faultline.schema import TELEMETRY_COLUMNS

    base = current(spark, sf001).select(*TELEMETRY_COLUMNS)
    cat = load(spark, sf001, "fault_catalog")
    shared = faults.union_classes(base, cat)
    plain = faults.union_classes_plain(base, cat)
    assert shared.count() == 6 * base.count()
    assert shared.exceptAll(plain.select(*shared.columns)).count() == 0
    assert plain.select(*shared.columns).exceptAll(shared).count() == 0


def test_faults_keep_rows_and_other_columns(spark, sf001):
    from faultline.plans.tables import current
    from faultline.schema import TELEMETRY_COLUMNS

    base = current(spark, sf001).select(*TELEMETRY_COLUMNS)
    for fn, targets in [
        (faults.gradual_drift, {"sensor_2", "sensor_7"}),
        (faults.intermittent_spike, {"sensor_9"}),
        (faults.noise_increase, {"sensor_3"}),
    ]:
        out = fn(base)
        others = [c for c in TELEMETRY_COLUMNS if c not in targets]
        assert out.count() == base.count()
        assert out.select(*others).exceptAll(base.select(*others)).count() == 0


def test_layout_does_not_change_results(spark, sf001):
    from faultline.plans.tables import current
    from faultline.schema import TELEMETRY_COLUMNS

    base = current(spark, sf001).select(*TELEMETRY_COLUMNS)
    shuffled = base.repartition(7).orderBy(F.rand(3))
    a = faults.intermittent_spike(base).select("engine_id", "cycle", F.col("sensor_9").alias("a"))
    b = faults.intermittent_spike(shuffled).select("engine_id", "cycle", F.col("sensor_9").alias("b"))
    pair = a.join(b, a.engine_id.eqNullSafe(b.engine_id) & (a.cycle == b.cycle))
    assert pair.count() == a.count() == b.count()
    # Sums may combine in another order after repartitioning; values agree to rounding.
    off = pair.where(~(F.abs(F.col("a") - F.col("b")) <= 1e-9 * F.abs(F.col("a"))) & ~(F.col("a").eqNullSafe(F.col("b"))))
    assert off.count() == 0


def test_noise_keeps_engine_mean(spark, sf001):
    from faultline.plans.tables import current
    from faultline.schema import TELEMETRY_COLUMNS

    base = current(spark, sf001).select(*TELEMETRY_COLUMNS)
    out = faults.noise_increase(base)
    ok = lambda d: d.where(F.col("sensor_3").isNotNull() & ~F.isnan("sensor_3")).groupBy("engine_id").agg(F.avg("sensor_3").alias("m"))
    a = {r.engine_id: r.m for r in ok(base).collect()}
    b = {r.engine_id: r.m for r in ok(out).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k] == pytest.approx(a[k], rel=1e-9)


def test_spikes_are_spaced_and_bounded(spark, sf01):
    from faultline.operators.faults import Spike
    from faultline.operators.series import series_context
    from faultline.plans.tables import current
    from faultline.schema import TELEMETRY_COLUMNS

    base = current(spark, sf01).select(*TELEMETRY_COLUMNS)
    spike = Spike()
    ctx = series_context(base, spike.stats)
    bursts = spike.spikes(ctx).collect()
    by_engine = {}
    for r in bursts:
        by_engine.setdefault(r.engine_id, []).append((r.start, r.end))
    lengths = {r.engine_id: r.n for r in ctx.select("engine_id", "n").distinct().collect()}
    for e, spans in by_engine.items():
        spans.sort()
        n = lengths[e]
        assert len(spans) <= max(1, int(0.05 * n))
        for (s0, e0), (s1, _) in zip(spans, spans[1:]):
            assert s1 - e0 >= 10
        for s, end in spans:
            assert 1 <= end - s <= 3 and end <= n
