"""Long series cut into pieces that overlap, so that windows over recent rows use many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.series import with_position
from faultline.schema import ORDER

PIECE = "__piece"
OWN = "__own"
LENGTH = 20_000


def in_pieces(df: DataFrame, keys: list[str], history: int, length: int = LENGTH, order: str = ORDER) -> DataFrame:
    """Add position, n and the piece of each row; the last ``history`` rows of a piece also open the next.

    Partition windows by ``keys`` and PIECE, and afterwards keep the rows where OWN is true: each of
    them has seen at least ``history`` earlier rows of its series, or all.
    """
    rows = with_position(df, keys, order)
    piece = F.floor(F.col("position") / length)
    goes_on = (F.col("position") % length >= length - history) & (F.floor((F.col("n") - 1) / length) > piece)
    copies = F.when(goes_on, F.array(F.struct(piece.alias(PIECE), F.lit(True).alias(OWN)), F.struct((piece + 1).alias(PIECE), F.lit(False).alias(OWN))))
    return rows.select("*", F.inline(copies.otherwise(F.array(F.struct(piece.alias(PIECE), F.lit(True).alias(OWN))))))
