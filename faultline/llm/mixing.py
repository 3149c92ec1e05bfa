"""Mixing sources to target weights by systematic sampling of whole documents.

Every document of a source is expected to be taken as often as the source's target asks. These
expectations are summed up along the source, one random offset is added, and a document is taken
once for each whole number that the running sum passes. Documents of like size stand together and
the offset is the best of a few evenly spaced ones after a random start, so the words taken come
close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.draws import hashed_unit_draw
from faultline.llm.places import with_place
from faultline.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
OFFSETS = 16


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed and their like; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: source, source_size and target.

    ``sizes`` has the columns source and size. Sources, by code point and null last, get
    ``weights`` in turn and share ``share`` times all words; no target is above ``most`` times
    its source's words, and what is cut off goes to the others by weight.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    table = table.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    heavier = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", left / heavier)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.max(fits).over(everything)
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return table.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, seed: int = 42, **shares) -> DataFrame:
    """All documents with size, source_size, target and copies (how often each is taken).

    Reruns over the same rows agree. Needs doc_id and source, and text or size; other columns
    stay, but names that this function adds are replaced. Null texts have size 0.
    """
    docs = docs.drop("source_size", "target", "copies", "_place", "_of", "_offset")
    if "size" not in docs.columns:
        docs = docs.withColumn("size", word_count(F.col("text")))
    targets = reliable_checkpoint(source_targets(docs.select("source", "size"), **shares))
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    like_size = F.floor(F.log2(F.col("size") + F.lit(1.0)) * 8)
    ties = [F.col("doc_id"), F.col("size")]
    targets = targets.withColumnRenamed("source", "_of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))

    def taken(offset: Column) -> Column:
        passed = lambda n: F.floor(n * rate + offset)
        return passed(F.col("_place") + 1) - passed(F.col("_place"))

    def placed(rows: DataFrame, table: DataFrame) -> DataFrame:
        return with_place(rows, name, ties, like_size).join(table, F.col("source").eqNullSafe(F.col("_of")), "left")

    draws = [(F.col("_draw") + j / OFFSETS) % 1 for j in range(OFFSETS)]
    sums = [F.sum(taken(draw) * F.col("size")).alias(f"_sum{j}") for j, draw in enumerate(draws)]
    totals = (
        placed(docs.select("doc_id", "source", "size"), targets)
        .withColumn("_draw", hashed_unit_draw("mix", name, seed=seed))
        .groupBy("_of", "source_size", "target", "_draw")
        .agg(*sums)
    )
    off = [F.struct(F.abs(F.col(f"_sum{j}") - F.col("target")), draw.alias("offset")) for j, draw in enumerate(draws)]
    offsets = reliable_checkpoint(totals.select("_of", "source_size", "target", F.least(*off)["offset"].alias("_offset")))
    return placed(docs, offsets).withColumn("copies", taken(F.col("_offset"))).drop("_place", "_of", "_offset")


def take(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("_copy")
