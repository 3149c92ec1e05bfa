"""Exact-size, seeded train/test split that keeps each engine whole.

Entities are the distinct engine ids (a null id is one more entity), ordered by the keyed draw
u('split', engine) with ties by engine id. With E entities the first floor(E * (1 - test_size))
are train. Ranking all keys with one unpartitioned window would put every key in one task, so
keys are cut into buckets by their draw (uniform, so buckets are even), ranked inside each
bucket, and shifted by the running count of the earlier buckets (a table of at most
``buckets`` rows, broadcast).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.draws import DEFAULT_SEED, unit_draw
from faultline.operators.joins import join_on
from faultline.schema import ENTITY

log = logging.getLogger("faultline.split")

SPLIT_BUCKETS = 1024


def distinct_entities(df: DataFrame, entity: str = ENTITY) -> DataFrame:
    """The distinct entity ids; a null id gives one row with null."""
    return df.select(entity).distinct()


def shuffle_entities(
    df: DataFrame, entity: str = ENTITY, seed: int = DEFAULT_SEED, buckets: int = SPLIT_BUCKETS
) -> DataFrame:
    """Each distinct entity with its draw and 1-based position in the seeded shuffle."""
    keys = distinct_entities(df, entity).withColumn("draw", unit_draw("split", entity, seed=seed))
    keys = keys.withColumn("__bk", F.floor(F.col("draw") * F.lit(buckets)))
    counts = keys.groupBy("__bk").agg(F.count(F.lit(1)).alias("__cnt"))
    earlier = Window.orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``buckets`` rows: the running total runs in one small task and is broadcast.
    offsets = counts.select("__bk", F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)).alias("__off"))
    within = Window.partitionBy("__bk").orderBy("draw", F.col(entity).asc_nulls_last())
    ranked = keys.join(F.broadcast(offsets), "__bk").withColumn(
        "position", (F.col("__off") + F.row_number().over(within)).cast("bigint")
    )
    return ranked.select(entity, "draw", "position")


def train_count(entities: int, test_size: float) -> int:
    """floor(E * (1 - test_size)) in double precision."""
    import math

    return int(math.floor(float(entities) * (1.0 - float(test_size))))


def group_split(
    df: DataFrame, test_size: float = 0.2, entity: str = ENTITY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """One row per entity with its side, 'train' or 'test'."""
    shuffled = shuffle_entities(df, entity, seed)
    entities = shuffled.agg(F.count(F.lit(1)).cast("double").alias("__e")).scalar()
    cut = F.floor(entities * F.lit(1.0 - float(test_size)))
    return shuffled.select(
        entity, F.when(F.col("position") <= cut, "train").otherwise("test").alias("split")
    )


def assign_split(df: DataFrame, sides: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Every row of ``df`` with its entity's side in a ``split`` column."""
    return join_on(df, sides, [entity], "inner").select(*df.columns, "split")


def filter_by_keys(df: DataFrame, keys: DataFrame, entity: str = ENTITY, keep: bool = True) -> DataFrame:
    """Rows whose entity is (``keep``) or is not in ``keys``, compared null-safe."""
    return join_on(df, keys.select(entity), [entity], "left_semi" if keep else "left_anti")


def split_summary(split_rows: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Per side: distinct entities (null counts as one) and rows; both sides always present."""
    per_entity = split_rows.groupBy("split", entity).agg(F.count(F.lit(1)).alias("__rows"))
    per_side = per_entity.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("engines"), F.sum("__rows").cast("bigint").alias("rows")
    )
    spark = split_rows.sparkSession
    both = spark.createDataFrame([("train",), ("test",)], "split string")
    return both.join(per_side, "split", "left").select(
        "split",
        F.coalesce("engines", F.lit(0)).cast("bigint").alias("engines"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def log_split_summary(summary: DataFrame) -> None:
    for r in summary.collect():
        log.info("split %s: %d engines, %d rows", r["split"], r["engines"], r["rows"])
