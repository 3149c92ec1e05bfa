"""Weighted rendezvous hashing: each record goes to the shard that draws highest for its key.

A shard's draws depend only on the record's key, the shard and its weight. A new shard therefore
takes records into itself and moves none between the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.places import with_place


def shard_of(keys: list[Column], weights: list[float]) -> Column:
    """The number of the shard, from 0, for each record; shards of weight 0 get none.

    Null keys count as values of their own, so records without any key share one shard.
    """
    shards = [(i, float(w)) for i, w in enumerate(weights) if w > 0]
    if not shards or not all(math.isfinite(w) for _, w in shards):
        raise ValueError("at least one shard needs a finite weight above 0")
    key = F.xxhash64(*keys)
    unit = lambda i: (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 12) + F.lit(0.5)) / F.lit(float(2**52))
    draws = [F.struct((F.log(unit(i)) / w).alias("draw"), F.lit(i).alias("shard")) for i, w in shards]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_shard(docs: DataFrame, weights: list[float], keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``shard``; a column of that name is replaced."""
    return docs.withColumn("shard", shard_of([F.col(k) for k in keys], weights))


def with_slot(sharded: DataFrame, ties: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``slot``, the gapless place of each record in its shard, from 0."""
    placed = with_place(sharded, F.col("shard"), [F.col(t) for t in ties])
    return placed.withColumn("slot", F.col("_place")).drop("_place")


def write_shards(sharded: DataFrame, path: str, files: int = 16, keys: tuple[str, ...] = ("doc_id",)) -> None:
    """Write one folder for each shard, its records dealt over up to ``files`` files."""
    part = F.pmod(F.xxhash64(*keys), F.lit(files))
    sharded.repartition(F.col("shard"), part).write.partitionBy("shard").parquet(path)
