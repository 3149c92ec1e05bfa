"""Rows through pandas without loss: null and NaN stay apart, and whole numbers and times exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULLS = "__nulls"


def for_pandas(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` without nulls, which NULLS records by bit, and times as microseconds; other columns stay.

    Numbers that were null are NaN or 0. Takes up to 63 columns of numbers and times.
    """
    bits = sum((F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, c in enumerate(columns)), F.lit(0).cast("bigint"))
    filled = {}
    for c in columns:
        kind = df.schema[c].dataType
        value = F.unix_micros(c) if isinstance(kind, T.TimestampType) else F.col(c)
        filled[c] = F.coalesce(value, F.lit(float("nan") if isinstance(kind, (T.DoubleType, T.FloatType)) else 0))
    return df.withColumns({NULLS: bits, **filled})


def returned(df: DataFrame) -> T.StructType:
    """The schema of such rows when they come back from pandas, which gives NaN as null."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema])


def from_pandas(df: DataFrame, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Undo ``for_pandas``: cells that were null are null again, unless they have got a value since,
    and other cells without a number are NaN."""
    out = {}
    for i, c in enumerate(columns):
        kind, value, was_null = schema[c].dataType, F.col(c), F.shiftright(NULLS, i) % 2 != 0
        if isinstance(kind, (T.DoubleType, T.FloatType)):
            out[c] = F.when(value.isNotNull() & ~F.isnan(value), value).when(~was_null, float("nan")).cast(kind)
        else:
            back = F.timestamp_micros(value) if isinstance(kind, T.TimestampType) else value.cast(kind)
            out[c] = F.when(~(was_null & (value == 0)), back)
    return df.withColumns(out).drop(NULLS)
