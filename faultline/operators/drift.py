"""How far each model input has moved since the first month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.values import present, utc_day
from faultline.operators.running import running_sums
from faultline.schema import FEATURES, MEASURED


def feature_drift(df: DataFrame, features=FEATURES) -> DataFrame:
    """One row per later month (UTC, of ``measured_at``) and feature: month, feature, readings, distance.

    ``distance`` is the greatest difference between the shares of the month's and of the first
    month's values up to any value (the Kolmogorov-Smirnov statistic), exactly. Missing cells don't
    count; without values on either side it is null. Rows are counted by month and distinct value
    before these counts are put in order.
    """
    month = F.trunc(utc_day(MEASURED), "month")
    months = [r["month"] for r in df.select(month.alias("month")).distinct().orderBy("month").collect()]
    every = df.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    if len(months) < 2:
        return every.select(F.lit(None).cast("date").alias("month"), "feature", F.lit(0).cast("bigint").alias("readings"), F.lit(None).cast("double").alias("distance")).limit(0)
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), present(c).alias("value")) for c in features]))
    values = df.select(month.alias("month"), cells).where("value is not null")
    names = [f"m{i}" for i in range(len(months))]
    counts = values.groupBy("feature", "value").agg(*[F.count(F.when(F.col("month") == m, 1)).alias(n) for m, n in zip(months, names)])
    placed = running_sums(counts, ["feature"], "value", names)
    share = lambda n: F.try_divide(F.col(f"{n}_upto").cast("double"), F.col(f"{n}_all"))
    gaps = placed.groupBy("feature").agg(
        *[F.max(F.abs(share(n) - share(names[0]))).alias(f"{n}_gap") for n in names[1:]], *[F.max(f"{n}_all").alias(n) for n in names[1:]]
    )
    rows = [
        F.struct(F.lit(m).cast("date").alias("month"), F.coalesce(n, F.lit(0)).cast("bigint").alias("readings"), F.col(f"{n}_gap").alias("distance"))
        for m, n in zip(months[1:], names[1:])
    ]
    long = every.join(gaps, "feature", "left").select("feature", F.inline(F.array(*rows)))
    return long.select("month", "feature", "readings", "distance")
