"""Profiles of the telemetry and labelled tables: counts, shapes, missing cells, score
distributions and arrival delays. Each is a small aggregate whose result is a report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.session import reliable_checkpoint
from faultline.functions.values import is_missing, present, utc_day
from faultline.operators.joins import join_on
from faultline.operators.stats import auc_against, box_whiskers, exact_quantiles
from faultline.schema import ENTITY, MEASURED, RECEIVED, SENSORS, sql_type_name

LATE_AFTER_SECONDS = 6 * 3600


def _missing(df: DataFrame, c: str):
    return is_missing(c, df.schema[c].dataType)


def class_counts(df: DataFrame, label: str = "fault_label") -> DataFrame:
    """Rows per label value with a 1-based rank, most frequent first (ties by label)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    # One row per class: a handful of rows, so the unpartitioned rank is a tiny task.
    rank = Window.orderBy(F.col("rows").desc(), F.col(label).asc_nulls_last())
    return counts.select(label, "rows", F.row_number().over(rank).cast("int").alias("rank"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: stored rows and column count."""
    parts = [
        t.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(t.columns)).cast("int").alias("columns")
        )
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """Missing cells (null, or NaN in floating columns) per column, with its 1-based position."""
    wide = df.agg(*[F.count(F.when(_missing(df, c), 1)).alias(f"__m{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"), F.col(f"__m{i}").cast("bigint").alias("missing"))
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and non-missing count of every column."""
    wide = df.agg(*[F.count(F.when(~_missing(df, c), 1)).alias(f"__k{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(sql_type_name(f.dataType)).alias("type"),
            F.col(f"__k{i}").cast("bigint").alias("non_missing"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*rows)))


def scored(df: DataFrame, score: str = "anomaly_score") -> DataFrame:
    """Rows whose score is present (neither null nor NaN)."""
    return df.where(present(score).isNotNull())


def _cohort(label: str = "fault_label"):
    return F.when(F.col(label) == 0, "healthy").when(F.col(label) > 0, "faulty")


def cohort_median(df: DataFrame, score: str = "anomaly_score", label: str = "fault_label") -> DataFrame:
    """Exact median score of label-0 rows and of all faulty rows pooled (null when none)."""
    s = scored(df, score).select(_cohort(label).alias("__cohort"), score).where(F.col("__cohort").isNotNull())
    q = exact_quantiles(s, ["__cohort"], score, [0.5])
    return q.agg(
        F.max(F.when(F.col("__cohort") == "healthy", F.col("q0"))).alias("healthy_median"),
        F.max(F.when(F.col("__cohort") == "faulty", F.col("q0"))).alias("faulty_median"),
    )


def approx_cohort_median(
    df: DataFrame, score: str = "anomaly_score", label: str = "fault_label", accuracy: int = 10_000
) -> DataFrame:
    """Median score per cohort from a quantile sketch: rank error at most n / accuracy."""
    s = scored(df, score)
    return s.agg(
        F.percentile_approx(F.when(F.col(label) == 0, F.col(score)), F.lit(0.5), accuracy).alias("healthy_median"),
        F.percentile_approx(F.when(F.col(label) > 0, F.col(score)), F.lit(0.5), accuracy).alias("faulty_median"),
    )


def _with_type(stats: DataFrame, catalog: DataFrame, label: str) -> DataFrame:
    cat = catalog.select(label, "fault_type")
    return stats.join(F.broadcast(cat), label, "left")


def box_stats(df: DataFrame, catalog: DataFrame, score: str = "anomaly_score", label: str = "fault_label") -> DataFrame:
    """Exact box-plot numbers of the score per label: quartiles, whiskers and outliers."""
    s = scored(df, score).select(label, score)
    q = exact_quantiles(s, [label], score, [0.25, 0.5, 0.75]).select(
        label, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    out = box_whiskers(s, [label], score, q)
    return _with_type(out, catalog, label).select(
        label, "fault_type", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def approx_box_stats(
    df: DataFrame, catalog: DataFrame, score: str = "anomaly_score", label: str = "fault_label", accuracy: int = 10_000
) -> DataFrame:
    """Box-plot numbers with sketch quartiles (rank error at most n / accuracy)."""
    s = scored(df, score).select(label, score)
    q = s.groupBy(label).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(score, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("__q"),
    ).select(label, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    out = box_whiskers(s, [label], score, q)
    return _with_type(out, catalog, label).select(
        label, "fault_type", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def score_histogram(df: DataFrame, width: float = 0.05, score: str = "anomaly_score", label: str = "fault_label") -> DataFrame:
    """Rows per (label, bin) with bin = floor(score / width); empty bins absent."""
    s = scored(df, score).withColumn("bin", F.floor(F.col(score) / F.lit(width)).cast("bigint"))
    return s.groupBy(label, "bin").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        label, "bin", (F.col("bin") * F.lit(width)).alias("lower"), "rows"
    )


def flag_rate_by_class(df: DataFrame, score: str = "anomaly_score", label: str = "fault_label") -> DataFrame:
    """Per label: scored rows, rows with a positive score and their share."""
    ok = present(score)
    g = df.groupBy(label).agg(
        F.count(ok).cast("bigint").alias("scored"),
        F.count(F.when(ok > 0, 1)).cast("bigint").alias("flagged"),
    )
    return g.select(label, "scored", "flagged", F.when(F.col("scored") > 0, F.col("flagged") / F.col("scored")).alias("rate"))


def top_anomalous_engines(df: DataFrame, k: int = 10, score: str = "anomaly_score", label: str = "fault_label") -> DataFrame:
    """The k engines whose healthy rows have the highest mean score (ties by engine id)."""
    s = df.where((F.col(label) == 0) & F.col(score).isNotNull())
    per = s.groupBy(ENTITY).agg(F.avg(score).alias("mean_score"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    top = per.orderBy(F.col("mean_score").desc(), F.col(ENTITY).asc_nulls_last()).limit(k)
    rank = Window.orderBy(F.col("mean_score").desc(), F.col(ENTITY).asc_nulls_last())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), ENTITY, "mean_score", "rows")


def score_auc_by_fault(df: DataFrame, score: str = "anomaly_score", label: str = "fault_label") -> DataFrame:
    """Exact AUC of each faulty label against the healthy rows, ties counting one half."""
    s = scored(df, score).select(label, score)
    return auc_against(s, label, score, 0).where(F.col(label) > 0)


def late_arrival_report(feed: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of measurement: readings, late readings, their share and the largest delay."""
    delay = F.unix_micros(RECEIVED).cast("double") / 1e6 - F.unix_micros(MEASURED).cast("double") / 1e6
    d = feed.select(utc_day(MEASURED).alias("day"), delay.alias("__d"))
    g = d.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.count(F.when(F.col("__d") > late_after, 1)).cast("bigint").alias("late"),
        F.max("__d").alias("max_delay_seconds"),
    )
    return g.select("day", "readings", "late", (F.col("late") / F.col("readings")).alias("share"), "max_delay_seconds")


def approx_distinct_engines(feed: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Per UTC day of measurement: exact rows and a HyperLogLog++ estimate of engines."""
    return feed.groupBy(utc_day(MEASURED).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(ENTITY, rsd).cast("bigint").alias("engines"),
    )


def approx_sensor_quantiles(df: DataFrame, sensors=SENSORS, probs=(0.01, 0.5, 0.99), accuracy: int = 1000) -> DataFrame:
    """Per sensor: exact count of readings and sketch quantiles (rank error <= n / accuracy)."""
    arr = F.array(*[F.lit(p) for p in probs])
    aggs = []
    for c in sensors:
        aggs += [F.count(present(c)).alias(f"{c}__n"), F.percentile_approx(present(c), arr, accuracy).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("sensor"),
            F.col(f"{c}__n").cast("bigint").alias("readings"),
            F.col(f"{c}__q")[0].alias("p01"),
            F.col(f"{c}__q")[1].alias("p50"),
            F.col(f"{c}__q")[2].alias("p99"),
        )
        for c in sensors
    ]
    return wide.select(F.inline(F.array(*rows)))


def band_exceedance(df: DataFrame, sensors=SENSORS, band=(0.9, 1.1)) -> DataFrame:
    """Per sensor: non-missing readings, readings outside [low, high] times the engine mean."""
    stats = df.groupBy(ENTITY).agg(*[F.avg(present(c)).alias(f"__mu_{c}") for c in sensors])
    j = join_on(df.select(ENTITY, *sensors), stats, [ENTITY])
    aggs = []
    for c in sensors:
        mu = F.col(f"__mu_{c}")
        lo = F.least(F.lit(band[0]) * mu, F.lit(band[1]) * mu)
        hi = F.greatest(F.lit(band[0]) * mu, F.lit(band[1]) * mu)
        x = present(c)
        aggs += [F.count(x).alias(f"{c}__n"), F.count(F.when((x < lo) | (x > hi), 1)).alias(f"{c}__out")]
    wide = j.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("sensor"),
            F.col(f"{c}__n").cast("bigint").alias("readings"),
            F.col(f"{c}__out").cast("bigint").alias("outside"),
            F.when(F.col(f"{c}__n") > 0, F.col(f"{c}__out") / F.col(f"{c}__n")).alias("share"),
        )
        for c in sensors
    ]
    return wide.select(F.inline(F.array(*rows)))


def head_rows(df: DataFrame, n: int = 5, keys=(ENTITY, "cycle", "fault_label")) -> DataFrame:
    """The first n rows by the given keys (ascending, nulls last): a top-n, not a sort."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def sort_series(df: DataFrame, keys=(ENTITY, "cycle", "fault_label")) -> DataFrame:
    """Every row with ``pos``, its 1-based place in (engine nulls last, cycle, label) order.

    The global numbering uses range partitions: rows are counted per range partition, the
    counts get running offsets (one row per partition), and rows are numbered inside their
    partition, so no task holds more than one range. The rows are checkpointed with their range,
    because the counts and the rows must come from the same ranges.
    """
    order = [F.col(k).asc_nulls_last() for k in keys]
    ranged = reliable_checkpoint(df.repartitionByRange(*order).withColumn("__p", F.spark_partition_id()))
    within = Window.partitionBy("__p").orderBy(*order)
    numbered = ranged.withColumn("__r", F.row_number().over(within))
    counts = numbered.groupBy("__p").agg(F.max("__r").alias("__cnt"))
    earlier = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)).alias("__off"))
    out = numbered.join(F.broadcast(offsets), "__p")
    return out.select(*df.columns, (F.col("__off") + F.col("__r")).cast("bigint").alias("pos"))


def class_balance_per_split(split_rows: DataFrame, label: str = "fault_label") -> DataFrame:
    """Rows per (split, label) and their share of the side."""
    g = split_rows.groupBy("split", label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    side = Window.partitionBy("split")
    return g.select("split", label, "rows", (F.col("rows") / F.sum("rows").over(side)).alias("share"))


def inspect_split(all_rows: DataFrame, split_rows: DataFrame) -> DataFrame:
    """Row and column counts of the whole table and of each side."""
    cols = len(all_rows.columns)
    total = all_rows.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit("all").alias("table"), "rows")
    sides = split_rows.groupBy(F.col("split").alias("table")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    both = split_rows.sparkSession.createDataFrame([("train",), ("test",)], "table string")
    sides = both.join(sides, "table", "left").select("table", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    return total.unionByName(sides).select("table", "rows", F.lit(cols).cast("int").alias("columns"))


