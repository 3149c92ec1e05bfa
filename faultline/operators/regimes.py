"""Operating regimes found in the settings, and sensors standardised within them.

Starting points are the rows farthest from those already chosen, which puts one in each regime when
regimes are clearly apart; then each centre moves to the mean of its rows until none moves. Every
step is one aggregate over three columns, so only centres reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.values import any_missing, is_missing, present
from faultline.operators.scaling import Scaler
from faultline.schema import SENSORS, SETTINGS
from faultline.session import reliable_checkpoint

REGIMES = 6


def _distance(point: list[Column], centre: tuple) -> Column:
    return reduce(lambda a, b: a + b, [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(point, centre)])


def _nearest(point: list[Column], centres: list[tuple]) -> Column:
    """Struct of the squared distance to the nearest centre and its place in the list, from 1."""
    found = [F.struct(_distance(point, c).alias("distance"), F.lit(i).alias("regime")) for i, c in enumerate(centres, 1)]
    return F.least(*found) if len(found) > 1 else found[0]


def find_centres(points: DataFrame, regimes: int = REGIMES, steps: int = 100) -> list[tuple]:
    """Centres in ascending order of their coordinates; fewer if there are fewer different points."""
    names = points.columns
    columns = [F.col(c) for c in names]
    centres = [tuple(r) for r in points.agg(*[F.min(c).alias(c) for c in names]).collect() if r[0] is not None]
    if not centres:
        return []
    chosen = []
    while len(chosen) < regimes:
        far = F.max(F.struct(_nearest(columns, chosen or centres)["distance"].alias("distance"), *columns)).alias("far")
        row = points.agg(far).first()["far"]
        if chosen and row["distance"] == 0:
            break
        chosen.append(tuple(row[1:]))
    for _ in range(steps):
        means = points.groupBy(_nearest(columns, chosen)["regime"].alias("regime")).agg(*[F.avg(c).alias(c) for c in names])
        new = [tuple(r[1:]) for r in means.orderBy("regime").collect()]
        still = len(new) == len(chosen) and all(abs(a - b) < 1e-9 for x, y in zip(new, chosen) for a, b in zip(x, y))
        chosen = new
        if still:
            break
    return sorted(chosen)


@dataclass
class RegimeModel:
    """Scaled regime centres and each sensor's mean and deviation by regime."""

    scaler: Scaler
    centres: list[tuple]
    statistics: DataFrame

    def regime(self, df: DataFrame) -> Column:
        """The number of the nearest regime, from 1; null when a setting is missing."""
        if not self.centres:
            return F.lit(None).cast("int")
        z = self.scaler.expressions()
        return F.when(~any_missing(df, SETTINGS), _nearest([z[c] for c in SETTINGS], self.centres)["regime"]).cast("int")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``regime`` and standardise the sensors; missing cells and rows without regime give null."""
        # A row per regime: the table's size is fixed.
        joined = df.withColumn("regime", self.regime(df)).join(F.broadcast(self.statistics), "regime", "left")
        level = lambda c: F.when(F.col(f"{c}_sd") == 0, F.col(c) - F.col(f"{c}_mean")).otherwise((F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_sd"))
        return joined.select(*[c for c in df.columns if c not in SENSORS], "regime", *[F.when(~is_missing(c), level(c)).alias(c) for c in SENSORS])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings' scaler, the centres and the sensors' statistics as small tables."""
        self.scaler.save(spark, f"{path}/settings")
        centres = [(i, *map(float, c)) for i, c in enumerate(self.centres, 1)]
        schema = "regime int, " + ", ".join(f"{c} double" for c in SETTINGS)
        spark.createDataFrame(centres, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/centres")
        self.statistics.coalesce(1).write.mode("overwrite").parquet(f"{path}/statistics")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RegimeModel:
        centres = [tuple(r)[1:] for r in spark.read.parquet(f"{path}/centres").orderBy("regime").collect()]
        return cls(Scaler.load(spark, f"{path}/settings"), centres, spark.read.parquet(f"{path}/statistics"))


def fit_regimes(df: DataFrame, regimes: int = REGIMES) -> RegimeModel:
    """Find the regimes of ``df`` and each sensor's statistics there.

    A sensor that never varies in a regime has that value as mean and the deviation 0 there.
    """
    scaler = Scaler.fit(df, SETTINGS)
    z = scaler.expressions()
    points = reliable_checkpoint(df.where(~any_missing(df, SETTINGS)).select(*[z[c].alias(c) for c in SETTINGS]))
    model = RegimeModel(scaler, find_centres(points, regimes), df.limit(0))
    aggs = []
    for c in SENSORS:
        v, flat = present(c), F.min(present(c)) == F.max(present(c))
        aggs += [F.when(flat, F.min(v)).otherwise(F.avg(v)).alias(f"{c}_mean"), F.when(flat, 0.0).otherwise(F.stddev_pop(v)).alias(f"{c}_sd")]
    with_regime = df.withColumn("regime", model.regime(df)).where("regime is not null")
    model.statistics = reliable_checkpoint(with_regime.groupBy("regime").agg(*aggs))
    return model
