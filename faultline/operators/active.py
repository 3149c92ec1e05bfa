"""Which rows of a faulty copy its fault really changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.values import present
from faultline.schema import ENTITY, ORDER, SENSORS

LABEL = "fault_label"


def active_labels(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``active_label``: the row's label where a target sensor differs from the healthy row of the
    same engine cycle, 0 where all of them are equal to it, and else null.

    A healthy row has 0. A missing cell leaves open whether its sensor differs. ``df`` has one row per
    label, engine and cycle, so the rows that meet are as few as the labels, and one shuffle does it.
    """
    names = [c for c in SENSORS if c in df.columns]
    readings = F.struct(*[present(c).alias(c) for c in names])
    same_cycle = Window.partitionBy(ENTITY, ORDER)
    # The catalogue has one row per fault class.
    targets = F.broadcast(catalog.select(F.col(LABEL).alias("__label"), F.col("target_sensors").alias("__targets")))
    rows = df.withColumn("__healthy", F.max(F.when(F.col(LABEL) == 0, readings)).over(same_cycle))
    rows = rows.join(targets, F.col(LABEL) == F.col("__label"), "left")
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), present(c).alias("own"), F.col(f"__healthy.{c}").alias("healthy")) for c in names])
    pairs = F.filter(pairs, lambda x: F.array_contains("__targets", x["name"]))
    differs = F.exists(pairs, lambda x: F.coalesce(x["own"] != x["healthy"], F.lit(False)))
    equal = F.col("__healthy").isNotNull() & F.col("__targets").isNotNull() & F.forall(pairs, lambda x: F.coalesce(x["own"] == x["healthy"], F.lit(False)))
    active = F.when(F.col(LABEL) == 0, 0).when(differs, F.col(LABEL)).when(equal, 0).cast("int")
    return rows.select(*df.columns, active.alias("active_label"))
