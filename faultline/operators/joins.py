"""Null-safe equi-joins.

A null engine id is one more engine throughout the package, so keys compare with ``<=>``.
Catalyst still plans ``<=>`` conditions as hash or sort-merge equi-joins. The small side of
such joins (per-engine or per-block statistics) is left to adaptive execution, which turns a
sort-merge join into a broadcast join only after measuring the side's real size, and splits
skewed partitions of the large side otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_on(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on equal ``keys`` (null equal to null), keeping one copy of each key column."""
    keys = list(keys)
    renamed = {k: f"__rk_{i}" for i, k in enumerate(keys)}
    r = right
    for k, tmp in renamed.items():
        r = r.withColumnRenamed(k, tmp)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[t]) for k, t in renamed.items()])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*renamed.values())
