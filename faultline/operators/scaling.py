"""Feature selection and standardisation.

The scaler is fitted with one aggregate over the whole table (map-side combined, so its cost
is one scan), and applied as plain column arithmetic, so standardisation stays inside
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.values import present
from faultline.schema import ENTITY, FEATURES, ORDER


def select_features(df: DataFrame, features=FEATURES) -> DataFrame:
    """engine_id, cycle and ``features``: the model inputs in model order as one array."""
    return df.select(ENTITY, ORDER, F.array(*[F.col(c) for c in features]).alias("features"))


def fit_scaler(df: DataFrame, features=FEATURES) -> DataFrame:
    """One row per feature: position, count, mean, scale, min and max over non-missing values.

    ``scale`` is the population standard deviation, or 1 when the feature is constant
    (min = max, tested exactly) or has no values.
    """
    # Mask missing values first, so each aggregate reads a plain column and skips nulls.
    masked = df.select(*[present(c).alias(c) for c in features])
    aggs = []
    for c in features:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_pop(c).alias(f"{c}__std"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = masked.agg(*aggs)
    rows = []
    for pos, c in enumerate(features, start=1):
        cnt, lo, hi = F.col(f"{c}__count"), F.col(f"{c}__min"), F.col(f"{c}__max")
        scale = F.when((cnt == 0) | (lo == hi), F.lit(1.0)).otherwise(F.col(f"{c}__std"))
        rows.append(
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(pos).cast("int").alias("position"),
                cnt.cast("bigint").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                scale.alias("scale"),
                lo.alias("min"),
                hi.alias("max"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def constant_features(df: DataFrame, features=FEATURES) -> DataFrame:
    """Features whose non-missing values are all equal (or that have none), with that value."""
    stats = fit_scaler(df, features)
    return stats.where((F.col("count") == 0) | (F.col("min") == F.col("max"))).select(
        "feature", F.col("min").alias("value")
    )


@dataclass(frozen=True)
class Scaler:
    """Frozen standardisation statistics: z = (x - mean) / scale."""

    features: tuple
    means: tuple
    scales: tuple

    @classmethod
    def from_stats(cls, stats: DataFrame) -> Scaler:
        rows = sorted(stats.select("feature", "position", "mean", "scale").collect(), key=lambda r: r["position"])
        return cls(
            tuple(r["feature"] for r in rows),
            tuple(r["mean"] for r in rows),
            tuple(r["scale"] for r in rows),
        )

    @classmethod
    def fit(cls, df: DataFrame, features=FEATURES) -> Scaler:
        return cls.from_stats(fit_scaler(df, features))

    def save(self, spark, path: str) -> None:
        """Write the statistics as a small table (one row per feature)."""
        rows = [(c, i + 1, m, sc) for i, (c, m, sc) in enumerate(zip(self.features, self.means, self.scales))]
        spark.createDataFrame(rows, "feature string, position int, mean double, scale double").coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> Scaler:
        return cls.from_stats(spark.read.parquet(path))

    def expressions(self) -> dict[str, F.Column]:
        out = {}
        for c, m, s in zip(self.features, self.means, self.scales):
            if m is None:
                out[c] = F.lit(None).cast("double")
            else:
                out[c] = (F.col(c) - F.lit(float(m))) / F.lit(float(s))
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature by its z-score; other columns unchanged."""
        return df.withColumns(self.expressions())
