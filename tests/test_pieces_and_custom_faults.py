"""Series in pieces, custom faults and the fault classifier."""

from collections import Counter
from types import SimpleNamespace

from pyspark.sql import Window
from pyspark.sql import functions as F

from faultline.operators import classifier
from faultline.operators.faults import apply_custom_fault
from faultline.operators.pieces import OWN, PIECE, in_pieces
from faultline.plans import jobs
from faultline.schema import SENSORS


def test_windows_over_pieces_equal_those_over_whole_series(spark):
    rows = spark.range(500).select((F.col("id") % 3).alias("engine_id"), (F.col("id") * 7).alias("cycle"), F.rand(1).alias("x"))
    rows = rows.withColumn("engine_id", F.when(F.col("engine_id") > 0, F.col("engine_id"))).checkpoint()
    last = lambda *keys: F.sum("x").over(Window.partitionBy(*keys).orderBy("cycle").rowsBetween(-9, 0)).alias("s")
    pieces = in_pieces(rows, ["engine_id"], history=9, length=20)
    found = pieces.select("engine_id", "cycle", OWN, last("engine_id", PIECE)).where(OWN)
    due = rows.select("engine_id", "cycle", last("engine_id"))
    whole = lambda df: Counter((r.engine_id, r.cycle, round(r.s, 9)) for r in df.collect())
    assert whole(found) == whole(due) and pieces.agg(F.max(PIECE)).first()[0] == 8


def test_custom_fault_sees_the_series_and_leaves_missing_cells(spark):
    nan = float("nan")
    rows = [(e, c, x, y) for e in (0, None) for c, x, y in ((1, 1.0, None), (2, nan, 5.0), (3, None, nan), (4, 4.0, 2.0), (5, 7.0, None))]
    table = spark.createDataFrame(rows, "engine_id long, cycle long, x double, y double")

    def stick(pdf):
        assert len(pdf) <= 2
        return pdf.assign(y=pdf["y"].mask(pdf["position"] >= pdf["n"] - 2, pdf["mean_x"])), "y"

    found = apply_custom_fault(table, stick, 6, "stuck", ("x",), piece=2).collect()
    due = [(e, c, str(x), str(4.0 if c > 3 else y), 6, "stuck", "y") for e, c, x, y in rows]
    assert Counter((r.engine_id, r.cycle, str(r.x), str(r.y), *r[4:]) for r in found) == Counter(due)


def test_classes_are_recognised_on_unseen_engines(spark, sf01):
    rows = jobs.train_fault_classifier_job(spark, sf01).collect()
    right = [sum(r.fault_label == k == r.predicted_label for r in rows) / sum(r.fault_label == k for r in rows) for k in range(6)]
    assert sum(right) / 6 >= 0.35 and all(r.predicted_label in range(6) for r in rows)


def test_classifier_features_equal_windows_over_each_series(spark):
    level = "case when (cycle * 7 + coalesce(e, 0)) % 11 = 0 then null else sin(cycle * 0.37 + coalesce(e, 0)) * 3 end"
    rows = spark.range(300).selectExpr("id cycle", "explode(array(1, 2, null)) e").where("e = 1 or cycle < 30")
    rows = rows.selectExpr("0 fault_label", "cast(e as bigint) engine_id", "cycle", f"{level} sensor_1", "case when cycle < 40 then null else 0.1d end sensor_2", *[f"cast(null as double) {c}" for c in SENSORS[2:]])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        # Levels as they are: no regime changes them.
        plain = SimpleNamespace(transform=lambda df: df)
        found, names = classifier.series_features(rows, plain)
        got = {(r.engine_id, r.cycle): r for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    series = Window.partitionBy("engine_id").orderBy("cycle")
    recent, earlier = series.rowsBetween(-19, 0), series.rowsBetween(-119, -20)
    wanted = {}
    for c in SENSORS:
        mean = F.avg(c).over(recent)
        wanted |= {f"{c}_now": F.col(c), f"{c}_mean": mean, f"{c}_spread": F.stddev_pop(c).over(recent), f"{c}_high": F.max(c).over(recent)}
        wanted[f"{c}_moved"] = mean - F.avg(c).over(earlier)
    assert names == list(wanted)
    expected = rows.select("engine_id", "cycle", *[F.coalesce(v, F.lit(0.0)).alias(k) for k, v in wanted.items()]).collect()
    assert len(expected) == len(got) == 360
    for r in expected:
        assert [got[r.engine_id, r.cycle][n] for n in names] == [r[n] for n in names]
    # Windows over the last rows take each row up to 120 times; one pass over the sorted rows is enough.
    assert "-119" not in found._jdf.queryExecution().toString()
