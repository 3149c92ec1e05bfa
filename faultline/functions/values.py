"""Missing-value tests and clipping.

Spark has both null and NaN; "missing" means either one throughout the package.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def is_missing(c, dtype: T.DataType | None = None) -> Column:
    """True when the value is null, or NaN for floating-point columns."""
    c = _c(c)
    if dtype is not None and not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull()
    return c.isNull() | F.isnan(c)


def any_missing(df: DataFrame, columns) -> Column:
    """True when any of the columns is missing in a row."""
    return reduce(or_, [is_missing(c, df.schema[c].dataType) for c in columns])


def not_missing(c, dtype: T.DataType | None = None) -> Column:
    return ~is_missing(c, dtype)


def present(c) -> Column:
    """The value when it is neither null nor NaN, else null (for aggregates that skip nulls)."""
    c = _c(c)
    return F.when(~(c.isNull() | F.isnan(c)), c)


def clip_to_band(x, mu, low: float = 0.9, high: float = 1.1) -> Column:
    """Limit x to [low * mu, high * mu] as min(max(x, low*mu), high*mu).

    A negative mean inverts the band, so the result is then ``high * mu``. Missing values are
    left as they are (``least``/``greatest`` would turn them into a bound).
    """
    x, mu = _c(x), _c(mu)
    clipped = F.least(F.greatest(x, F.lit(low) * mu), F.lit(high) * mu)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(clipped)


_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))
