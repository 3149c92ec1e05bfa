"""Gapless places of rows within groups of any size.

Rows of a group are counted by order value and hash bucket, the counts are summed up, and only
the few rows that share group, order value and bucket are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_place(
    df: DataFrame, group: Column, ties: list[Column], order: Column | None = None, buckets: int = 512
) -> DataFrame:
    """Add ``_place``, each row's place in its group, from 0.

    ``order`` (few different values, not null) decides first, then a hash of ``ties``, then
    ``ties``. A row that equals another in all of these takes either's place. ``group`` may not
    be null. The rows are dealt out once, whatever columns they carry; all but ``_place`` stay.
    """
    taken = {c.lower() for c in df.columns}
    mark = next(m for m in ("_" * i for i in range(1, len(taken) + 2)) if not any(c.startswith(f"{m}by_") for c in taken))
    keys = of, first, bucket = [f"{mark}by_{name}" for name in ("group", "order", "bucket")]
    start = f"{mark}by_start"
    rows = df.withColumns({of: group, first: order if order is not None else F.lit(0), bucket: F.pmod(F.xxhash64(*ties), F.lit(buckets))})
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy(of, first).agg(F.sum("_n").alias("_all"))
    totals = totals.select(of, first, F.coalesce(F.sum("_all").over(earlier(of, first)), F.lit(0)).alias("_below"))
    starts = counts.select(*keys, F.coalesce(F.sum("_n").over(earlier(*keys)), F.lit(0)).alias("_lower"))
    starts = starts.join(totals, [of, first]).select(*keys, (F.col("_below") + F.col("_lower")).alias(start))
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*ties))
    return rows.join(starts, list(keys)).withColumn("_place", F.col(start) + number - 1).drop(*keys, start)
