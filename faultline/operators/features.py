"""Model-ready features of labelled rows, with every statistic learned from healthy train rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.pieces import LENGTH, OWN, PIECE, in_pieces
from faultline.operators.regimes import RegimeModel, fit_regimes
from faultline.operators.threshold import NothingToLearn
from faultline.schema import ENTITY, ORDER, SENSORS

LABEL = "fault_label"
RECENT = 10


def fit_levels(sided: DataFrame) -> RegimeModel:
    """Regimes and sensor statistics of the healthy rows whose ``split`` is train; fails without any."""
    healthy = sided.where((F.col("split") == "train") & (F.col(LABEL) == 0))
    if healthy.isEmpty():
        raise NothingToLearn("no healthy rows on the train side")
    return fit_regimes(healthy)


def level_features(sided: DataFrame, model: RegimeModel, recent: int = RECENT, length: int = LENGTH) -> DataFrame:
    """One row per labelled row: its keys, split, regime and three arrays with an element per sensor.

    ``level`` is the reading standardised within its regime; ``recent_mean`` and ``recent_spread`` are
    the mean and population deviation of the levels in this row and the ``recent`` - 1 before it in its
    series. Missing cells count nowhere and give null. Later readings never matter.
    """
    keys = [LABEL, ENTITY]
    levels = model.transform(sided).select(*keys, ORDER, "split", "regime", *SENSORS)
    rows = in_pieces(levels, keys, recent - 1, length)
    lately = Window.partitionBy(*keys, PIECE).orderBy(ORDER).rowsBetween(1 - recent, 0)
    arrays = {
        "level": F.array(*SENSORS),
        "recent_mean": F.array(*[F.avg(c).over(lately) for c in SENSORS]),
        "recent_spread": F.array(*[F.stddev_pop(c).over(lately) for c in SENSORS]),
    }
    found = rows.select(*keys, ORDER, "split", "regime", OWN, *[a.alias(name) for name, a in arrays.items()])
    return found.where(OWN).drop(OWN)
