"""Missing sensor readings filled from an engine's neighbouring readings in the same regime.

A long series is cut into pieces. Within a piece, windows find the readings before and after each
cell; what lies in other pieces comes from a small table of the first and last readings of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.values import is_missing
from faultline.operators.joins import join_on
from faultline.operators.pieces import LENGTH, PIECE, in_pieces
from faultline.schema import ENTITY, ORDER, SENSORS
from faultline.session import stored

_REGIME = "__regime"


def _between(cell: str, before: Column, after: Column) -> Column:
    """The value at the row's cycle on the line between two readings, or that of the only one."""
    share = (after["value"] - before["value"]) * (F.col(ORDER) - before["at"]) / (after["at"] - before["at"])
    line = F.coalesce(before["value"] + share, before["value"], after["value"])
    return F.when(is_missing(cell) & F.col(_REGIME).isNotNull(), F.coalesce(line, F.col(cell))).otherwise(F.col(cell))


def fill_missing(df: DataFrame, regime: Column, sensors=SENSORS, length: int = LENGTH) -> DataFrame:
    """``df`` with missing sensor cells filled, and ``filled``, the names of the row's filled sensors.

    A cell takes the value on the straight line, by cycle, between the engine's last reading before
    and first reading after it in the same regime, or the value of the only one of them. Without
    either, or in a row without ``regime``, it stays as it is. Filled values fill no others.
    """
    sensors = list(sensors)
    rows = stored(in_pieces(df.withColumn(_REGIME, regime), [ENTITY], 0, length))
    reading = lambda c: F.when(~is_missing(c), F.struct(F.col(ORDER).alias("at"), F.col(c).alias("value")))
    keys = [ENTITY, _REGIME]
    ends = rows.groupBy(*keys, PIECE).agg(*[f(reading(c)).alias(f"{name}_{c}") for c in sensors for name, f in (("first", F.min), ("last", F.max))])
    known = lambda c, by: F.last(c, ignorenulls=True).over(by.rowsBetween(Window.unboundedPreceding, -1))
    pieces = Window.partitionBy(*keys)
    earlier, later = pieces.orderBy(PIECE), pieces.orderBy(F.desc(PIECE))
    outside = ends.select(
        *keys,
        PIECE,
        *[known(f"last_{c}", earlier).alias(f"__before_{c}") for c in sensors],
        *[known(f"first_{c}", later).alias(f"__after_{c}") for c in sensors],
    )
    piece = Window.partitionBy(*keys, PIECE)
    up, down = piece.orderBy(ORDER), piece.orderBy(F.desc(ORDER))
    near = join_on(rows, outside, [*keys, PIECE])
    near = near.withColumns({f"__before_{c}": F.coalesce(known(reading(c), up), f"__before_{c}") for c in sensors})
    near = near.withColumns({f"__after_{c}": F.coalesce(known(reading(c), down), f"__after_{c}") for c in sensors})
    done = {c: _between(c, F.col(f"__before_{c}"), F.col(f"__after_{c}")) for c in sensors}
    filled = F.array_compact(F.array(*[F.when(is_missing(c) & ~is_missing(v), F.lit(c)) for c, v in done.items()]))
    return near.select(*[done[c].alias(c) if c in done else c for c in df.columns], filled.alias("filled"))
