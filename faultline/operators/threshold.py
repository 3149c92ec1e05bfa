"""The alert threshold that separates faulty from healthy rows best, and what it catches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.running import running_sums


class NothingToLearn(ValueError):
    """The train side lacks healthy or faulty rows."""


def best_threshold(rows: DataFrame, score: str = "anomaly_score", label: str = "fault_label") -> float:
    """The score with the greatest difference between the shares of faulty and of healthy rows that
    reach it; the highest such score. Differences are compared as whole numbers."""
    faulty = F.col(label) > 0
    counts = rows.groupBy(F.col(score).alias("score")).agg(
        F.count(F.when(faulty, 1)).alias("faulty"), F.count(F.when(~faulty, 1)).alias("healthy")
    )
    wide = lambda c: c.cast("decimal(19,0)")
    reach = lambda n: wide(F.col(f"{n}_all") - F.col(f"{n}_upto") + F.col(n))
    gap = reach("faulty") * wide(F.col("healthy_all")) - reach("healthy") * wide(F.col("faulty_all"))
    placed = running_sums(counts, [], "score", ["faulty", "healthy"])
    best = placed.agg(F.max(F.struct(gap.alias("gap"), F.col("score"))).alias("best"), F.max("faulty_all"), F.max("healthy_all")).first()
    if not best[1] or not best[2]:
        raise NothingToLearn("the threshold needs healthy and faulty rows on the train side")
    return best["best"]["score"]


def tune_threshold(rows: DataFrame, score: str = "anomaly_score", label: str = "fault_label") -> DataFrame:
    """Per side and label: the threshold learned from train rows, rows, flagged rows and their rate.

    ``rows`` has a column split ('train' or 'test') and no missing scores.
    """
    threshold = best_threshold(rows.where("split = 'train'"), score, label)
    counts = rows.groupBy("split", label).agg(
        F.lit(threshold).alias("threshold"), F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(score) >= threshold, 1)).alias("flagged")
    )
    return counts.withColumn("rate", F.col("flagged") / F.col("rows"))
