"""Jobs whose results must hold every row and every stored value."""

from pyspark.sql import functions as F

from faultline.operators import profile
from faultline.plans import jobs
from faultline.plans.tables import load
from faultline.schema import LABELLED_COLUMNS
from pyspark.sql import types as T
from tests.conftest import data_dir


def test_sorted_series_keeps_all_rows(spark):
    df = load(spark, data_dir("sf0.1"), "fault_dataset")
    rows = profile.sort_series(df).select("engine_id", "cycle", "fault_label", "pos").toPandas().sort_values("pos")
    assert list(rows["pos"]) == list(range(1, df.count() + 1))
    keys = [(e if e == e else float("inf"), c, f) for e, c, f in zip(rows["engine_id"], rows["cycle"], rows["fault_label"])]
    assert keys == sorted(keys)


def test_split_returns_the_stored_rows(spark, sf01):
    text = lambda df: df.select(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in LABELLED_COLUMNS])).alias("r"))
    stored, split = text(load(spark, sf01, "fault_dataset")), text(jobs.split_dataset_job(spark, sf01))
    assert stored.exceptAll(split).isEmpty() and split.exceptAll(stored).isEmpty()
