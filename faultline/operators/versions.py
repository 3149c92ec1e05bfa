"""Version resolution and repeat detection for keyed feeds.

The telemetry feed carries several versions of one reading: exact repeats, re-sends with a
later receipt time and corrections. These operators resolve or report them with a single
hash aggregation on the key, which combines map-side before the shuffle, so one very busy
engine is spread over the shuffle by its cycle numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.schema import ENTITY, ORDER, RECEIVED, TELEMETRY_COLUMNS


def pick_version(df: DataFrame, keys, version: str, keep: str = "last") -> DataFrame:
    """One row per key: every column taken from the row with the greatest (or least) version.

    Rows equal on the key and the version must be equal in every column, so ties are exact
    repeats. Each column is a ``max_by``/``min_by`` on the version: their buffers are fixed
    width for numeric and timestamp columns, so Spark runs a hash aggregate that combines
    map-side before the shuffle. Grouping treats a null key as one more key.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != version]
    by = F.max_by if keep == "last" else F.min_by
    top = F.max if keep == "last" else F.min
    picked = df.groupBy(*keys).agg(top(version).alias(version), *[by(c, version).alias(c) for c in others])
    return picked.select(*df.columns)


def latest_versions(
    df: DataFrame, keys=(ENTITY, ORDER), version: str = RECEIVED
) -> DataFrame:
    """One row per key: the row with the greatest ``version``; column order and values kept."""
    return pick_version(df, keys, version, "last")


def current_telemetry(feed: DataFrame) -> DataFrame:
    """Resolve the telemetry feed to one current row per (engine_id, cycle)."""
    return latest_versions(feed, (ENTITY, ORDER), RECEIVED)


def first_versions(df: DataFrame, keys=(ENTITY, ORDER), version: str = RECEIVED) -> DataFrame:
    """One row per key: the row with the least ``version`` (the first arrival)."""
    return pick_version(df, keys, version, "first")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows counted once (NaN equal to NaN, null to null)."""
    return df.dropDuplicates()


def repeated_keys(df: DataFrame, keys, compare_cols, version: str | None = None) -> DataFrame:
    """Keys stored more than once: copies, optional distinct versions, and whether copies differ.

    ``differ`` is true when the copies disagree in any of ``compare_cols``. It is decided by
    comparing the least and greatest full-row value per key, which is exact and needs no
    per-key collection: all copies are equal exactly when the least equals the greatest.
    """
    keys = list(keys)
    row = F.struct(*[_normalised(df, c) for c in compare_cols])
    aggs = [F.count(F.lit(1)).alias("copies"), F.min(row).alias("__lo"), F.max(row).alias("__hi")]
    if version is not None:
        aggs.append(F.countDistinct(version).alias("versions"))
    g = df.groupBy(*keys).agg(*aggs).where(F.col("copies") > 1)
    out = [*keys, "copies"] + (["versions"] if version is not None else [])
    return g.select(*out, (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("differ"))


def _normalised(df: DataFrame, c: str) -> F.Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Spark orders NaN above every number and treats NaN = NaN; fold -0.0 into 0.0.
        return F.when(F.col(c) == 0.0, F.lit(0.0).cast(dtype)).otherwise(F.col(c)).alias(c)
    return F.col(c)


def check_unique_cycles(feed: DataFrame) -> DataFrame:
    """Engine cycles stored more than once in the raw feed, and whether the versions disagree."""
    rep = repeated_keys(feed, [ENTITY, ORDER], TELEMETRY_COLUMNS, version=RECEIVED)
    return rep.select(
        ENTITY,
        ORDER,
        F.col("copies").cast("bigint").alias("copies"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("differ").alias("conflicting"),
    )
