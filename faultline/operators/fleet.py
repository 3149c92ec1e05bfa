"""The health of each engine from the scores of its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.joins import join_on
from faultline.schema import ENTITY, MEASURED, ORDER

RECENT = 30


def fleet_health(scored: DataFrame, recent: int = RECENT) -> DataFrame:
    """One row per engine: its last cycle, and its last ``recent`` scores against the earlier ones.

    ``scored`` has one row per engine cycle with measured_at and anomaly_score, which may be null.
    Each task keeps an engine's last readings only before they meet, however long the series is.
    Means over no rows are null.
    """
    rows = scored.select(ENTITY, ORDER, MEASURED, F.col("anomaly_score").alias("score"))
    known = rows.where("score is not null")
    latest = known.withColumn("back", F.row_number().over(Window.partitionBy(ENTITY).orderBy(F.desc(ORDER)))).where(F.col("back") <= recent)
    latest = latest.groupBy(ENTITY).agg(
        F.avg("score").alias("recent_score"), F.count(F.when(F.col("score") > 0, 1)).alias("flagged"), F.min(ORDER).alias("since")
    )
    whole = join_on(rows, latest, [ENTITY], "left").groupBy(ENTITY).agg(
        F.max(ORDER).alias("last_cycle"),
        F.max_by(MEASURED, ORDER).alias("last_measured"),
        F.count("score").alias("scored"),
        F.max("recent_score").alias("recent_score"),
        F.avg(F.when(F.col(ORDER) < F.col("since"), F.col("score"))).alias("earlier_score"),
        F.coalesce(F.max("flagged"), F.lit(0)).alias("flagged"),
    )
    return whole
