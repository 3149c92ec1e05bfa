"""Keyed random draws.

A draw is a pure function of a seed, a draw name and a tuple of keys, so it does not depend on
partitioning, row order or which other rows exist:

    u(name, keys...) = (N + 0.5) / 2**52

where N is the integer value of the first 13 hex digits of md5("seed|name|key1|key2..."),
integer keys written in decimal and a null key written as empty text. u lies strictly between
0 and 1. Hash only integer and string keys: engines format floats and timestamps differently.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_TWO_52 = float(2**52)


def _key_text(key) -> Column:
    c = key if isinstance(key, Column) else F.col(key)
    return F.coalesce(c.cast("string"), F.lit(""))


def unit_draw(name: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """Uniform draw in (0, 1) keyed by ``name`` and the given key columns (names or Columns)."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(name), *[_key_text(k) for k in keys])
    digits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (digits + F.lit(0.5)) / F.lit(_TWO_52)


def uniform(low: float, high: float, u: Column) -> Column:
    """Map a unit draw onto [low, high)."""
    return F.lit(float(low)) + F.lit(float(high - low)) * u


def uniform_int(low, high, u: Column) -> Column:
    """Map a unit draw onto the integers low .. high-1; bounds may be Columns."""
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    return (lo + F.floor((hi - lo) * u)).cast("bigint")


def normal(u1: Column, u2: Column) -> Column:
    """Standard normal from two unit draws (Box-Muller)."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def hashed_unit_draw(name: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """A cheaper keyed draw in (0, 1) for sampling many rows: 52 bits of xxhash64.

    Like ``unit_draw`` it depends only on the seed, the name and the keys, but it needs no
    string formatting, so it stays a few machine operations inside generated code.
    """
    cols = [k if isinstance(k, Column) else F.col(k) for k in keys]
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(name), *cols)
    return (F.shiftrightunsigned(h, 12).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)
