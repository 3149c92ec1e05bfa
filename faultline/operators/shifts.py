"""The cycle from which an engine's sensor runs at a different level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.values import present
from faultline.operators.joins import join_on
from faultline.operators.running import running_sums
from faultline.schema import ENTITY, ORDER, SENSORS

#: Splits whose gains differ by a smaller share are ties: sums in another order differ as much.
_TIE = 1e-11


def level_shifts(df: DataFrame, sensors=SENSORS) -> DataFrame:
    """One row per engine and sensor: readings, from_cycle, shift and explained.

    A series is cut where two means fit its values best, by least squares; the earliest of equal cuts
    wins. ``from_cycle`` is the cycle of the first value after the cut, ``shift`` the later mean less
    the earlier one, and ``explained`` the share of the squared distances to the overall mean that the
    cut removes. Without two different values they are null, 0 and 0. Missing cells don't count.
    """
    series = [ENTITY, "sensor"]
    # Sensors stay columns until their sums are known, so that rows are shuffled and not cells.
    wide = df.select(ENTITY, ORDER, *[present(c).alias(c) for c in sensors])
    ones = {f"one_{c}": F.col(c).isNotNull().cast("int") for c in sensors}
    sums = running_sums(wide, [ENTITY], ORDER, list(sensors), ones)
    sides = {"value_upto": "{}_upto", "value_all": "{}_all", "one_upto": "one_{}_upto", "one_all": "one_{}_all"}
    cell = lambda c: F.struct(F.lit(c).alias("sensor"), F.col(c).alias("value"), *[F.col(of.format(c)).alias(name) for name, of in sides.items()])
    values = sums.select(ENTITY, ORDER, F.inline(F.array(*map(cell, sensors)))).where("value is not null")
    k, n = F.col("one_upto") - 1, F.col("one_all")
    before = F.col("value_upto") - F.col("value")
    shift = F.try_divide(F.col("value_all") - before, n - k) - F.try_divide(before, k.cast("double"))
    cuts = values.withColumn("shift", shift)
    cuts = cuts.select(*series, ORDER, "value", "shift", (F.col("shift") * F.col("shift") * k * (n - k) / n).alias("gain"))
    whole = cuts.groupBy(*series).agg(
        F.count("value").alias("readings"),
        F.max("gain").alias("most"),
        (F.var_pop("value") * F.count("value")).alias("distances"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    best = join_on(cuts.drop("value"), whole.where("varies"), series).where(F.col("gain") >= F.col("most") * (1 - _TIE))
    best = best.groupBy(*series).agg(F.min(ORDER).alias("from_cycle"), F.min_by("shift", ORDER).alias("shift"))
    every = df.select(ENTITY).distinct().select(ENTITY, F.explode(F.array(*map(F.lit, sensors))).alias("sensor"))
    found = join_on(join_on(every, whole, series, "left"), best, series, "left")
    return found.select(
        *series,
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        "from_cycle",
        F.coalesce("shift", F.lit(0.0)).alias("shift"),
        F.when(F.col("varies"), F.least(F.col("most") / F.col("distances"), F.lit(1.0))).otherwise(0.0).alias("explained"),
    )
