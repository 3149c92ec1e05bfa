"""Per-engine series: positions, lengths and statistics.

A series is one engine's rows ordered by cycle. The obvious plan, a window partitioned by
engine, puts a whole engine in one task, and one test-cell engine can hold a large share of
all rows. The operators here avoid that:

- positions come from blocks of cycles: rows are counted per (engine, block), the counts get
  running offsets (a small table), and rows are numbered within their (engine, block)
  partition, so a long engine is spread over many tasks;
- statistics come from the same (engine, block) aggregate: each block's count, mean and
  variance combine exactly across the engine's blocks, and the small result is joined back
  (broadcast at run time when adaptive execution finds it small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.values import present
from faultline.operators.joins import join_on
from faultline.schema import ENTITY, FEATURES, MEASURED, ORDER, SENSORS

BLOCK_CYCLES = 65536


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def mu_col(c: str) -> str:
    return f"__mu_{c}"


def sd_col(c: str) -> str:
    return f"__sd_{c}"


def block_offsets(
    df: DataFrame,
    entity=ENTITY,
    order: str = ORDER,
    block: int = BLOCK_CYCLES,
    length: str = "n",
    stats_cols=(),
) -> DataFrame:
    """Per (entity, block of ``order`` values): rows before the block and the series length.

    With ``stats_cols``, the same aggregate also gives each column's engine mean and population
    deviation over non-missing values: blocks contribute count, mean and variance, which
    combine exactly (n = sum n_b, mean = sum n_b m_b / n, M2 = sum n_b v_b + sum n_b (m_b - mean)^2),
    so the rows are aggregated once for positions and statistics together.
    """
    entity = _as_list(entity)
    aggs = [F.count(F.lit(1)).alias("__cnt")]
    for c in stats_cols:
        v = present(c)
        aggs += [F.count(v).alias(f"__k_{c}"), F.avg(v).alias(f"__m_{c}"), F.var_pop(v).alias(f"__v_{c}")]
    counts = df.groupBy(*entity, (F.floor(F.col(order) / F.lit(block))).alias("__blk")).agg(*aggs)
    before = Window.partitionBy(*entity).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*entity)
    out = counts.select(
        "*",
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).cast("bigint").alias("__off"),
        F.sum("__cnt").over(whole).cast("bigint").alias(length),
        *[
            F.when(F.sum(f"__k_{c}").over(whole) > 0, F.sum(F.col(f"__k_{c}") * F.col(f"__m_{c}")).over(whole) / F.sum(f"__k_{c}").over(whole)).alias(mu_col(c))
            for c in stats_cols
        ],
    )
    for c in stats_cols:
        k, m, v = F.col(f"__k_{c}"), F.col(f"__m_{c}"), F.col(f"__v_{c}")
        m2 = F.sum(k * v).over(whole) + F.sum(k * (m - F.col(mu_col(c))) * (m - F.col(mu_col(c)))).over(whole)
        out = out.withColumn(sd_col(c), F.when(F.col(mu_col(c)).isNotNull(), F.sqrt(m2 / F.sum(k).over(whole))))
    keep = [*entity, "__blk", "__off", length] + [x for c in stats_cols for x in (mu_col(c), sd_col(c))]
    return out.select(*keep)


def with_position(
    df: DataFrame,
    entity=ENTITY,
    order: str = ORDER,
    position: str = "position",
    length: str = "n",
    block: int = BLOCK_CYCLES,
    extra: DataFrame | None = None,
    stats_cols=(),
) -> DataFrame:
    """Add the 0-based position of each row in its series and the series length.

    ``order`` must be unique within an entity. ``stats_cols`` adds each column's engine mean
    and deviation (``__mu_<col>``, ``__sd_<col>``) from the same block aggregate. ``extra`` is an
    optional per-entity table joined onto the small block table before it meets the rows, so
    the rows take one join for all of them.
    """
    entity = _as_list(entity)
    offsets = block_offsets(df, entity, order, block, length, stats_cols)
    if extra is not None:
        offsets = join_on(offsets, extra, entity, "left")
    # Structs are equal when their fields are, nulls included. With one key for the join and the
    # window, the rows are shuffled once for both.
    keyed = df.withColumn("__key", F.struct(*entity, F.floor(F.col(order) / F.lit(block)).alias("__blk")))
    offsets = offsets.withColumn("__key", F.struct(*entity, "__blk")).drop(*entity, "__blk")
    within = Window.partitionBy("__key").orderBy(order)
    return keyed.join(offsets, "__key").withColumn(
        position, (F.col("__off") + F.row_number().over(within) - F.lit(1)).cast("bigint")
    ).drop("__key", "__off")


def moments(df: DataFrame, entity, cols) -> DataFrame:
    """Per entity: mean and population deviation of each column over its non-missing values."""
    entity = _as_list(entity)
    aggs = []
    for c in cols:
        aggs.append(F.avg(present(c)).alias(mu_col(c)))
        aggs.append(F.stddev_pop(present(c)).alias(sd_col(c)))
    return df.groupBy(*entity).agg(*aggs)


def series_context(
    df: DataFrame,
    stats_cols=(),
    entity=ENTITY,
    order: str = ORDER,
    position: str = "position",
    length: str = "n",
) -> DataFrame:
    """Rows with their position, series length and the entity mean/deviation of ``stats_cols``.

    The statistics columns are named ``__mu_<col>`` and ``__sd_<col>``.
    """
    return with_position(df, entity, order, position, length, stats_cols=list(stats_cols))


def series_position(df: DataFrame) -> DataFrame:
    """engine_id, cycle, 0-based position by cycle within the engine, and series length n."""
    return with_position(df.select(ENTITY, ORDER)).select(ENTITY, ORDER, "position", "n")


def entity_stats(df: DataFrame, features=FEATURES) -> DataFrame:
    """Per engine and feature: rows, non-missing count, mean and population deviation."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in features:
        aggs += [
            F.count(present(c)).alias(f"__n_{c}"),
            F.avg(present(c)).alias(mu_col(c)),
            F.stddev_pop(present(c)).alias(sd_col(c)),
        ]
    wide = df.groupBy(ENTITY).agg(*aggs)
    per_feature = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(f"__n_{c}").cast("bigint").alias("count"),
                    F.col(mu_col(c)).alias("mean"),
                    F.col(sd_col(c)).alias("std"),
                )
                for c in features
            ]
        )
    )
    return wide.select(ENTITY, F.col("__rows").cast("bigint").alias("rows"), per_feature).select(
        ENTITY, "feature", "rows", "count", "mean", "std"
    )


def linear_ramp(i: Column, n: Column, low: float = 1.0, high: float = 3.0) -> Column:
    """A value rising evenly from ``low`` at position 0 to ``high`` at position n-1."""
    frac = F.when(n > 1, i / (n - F.lit(1))).otherwise(F.lit(0.0))
    return F.lit(low) + F.lit(high - low) * frac


def noise_envelope(df: DataFrame, sensor: str = "sensor_3") -> DataFrame:
    """Per reading, sigma * (1 + 2 i / (n - 1)): the noise spread of the noise fault."""
    ctx = series_context(df.select(ENTITY, ORDER, sensor), [sensor])
    scale = F.col(sd_col(sensor)) * linear_ramp(F.col("position"), F.col("n"))
    return ctx.select(ENTITY, ORDER, scale.alias("noise_scale"))


def center_within_entity(df: DataFrame, cols=SENSORS) -> DataFrame:
    """Subtract each engine's own mean (over non-missing values) from each reading."""
    stats = df.groupBy(ENTITY).agg(*[F.avg(present(c)).alias(mu_col(c)) for c in cols])
    joined = join_on(df.select(ENTITY, ORDER, *cols), stats, [ENTITY], "inner")
    return joined.select(ENTITY, ORDER, *[(F.col(c) - F.col(mu_col(c))).alias(c) for c in cols])


def engine_series_lengths(df: DataFrame) -> DataFrame:
    """Per engine: readings, cycle range, cycles missing from the range and measured range."""
    g = df.groupBy(ENTITY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(ORDER).alias("first_cycle"),
        F.max(ORDER).alias("last_cycle"),
        F.min(MEASURED).alias("first_measured"),
        F.max(MEASURED).alias("last_measured"),
    )
    missing = F.col("last_cycle") - F.col("first_cycle") + F.lit(1) - F.col("rows")
    return g.select(
        ENTITY,
        "rows",
        "first_cycle",
        "last_cycle",
        missing.cast("bigint").alias("missing_cycles"),
        "first_measured",
        "last_measured",
    )


def cycle_gaps(df: DataFrame, block: int = BLOCK_CYCLES) -> DataFrame:
    """Every gap in each engine's cycle numbering: after_cycle, before_cycle, missing.

    The previous cycle is found inside (engine, block of cycles) partitions; the first row of a
    block looks up the last cycle of the engine's previous non-empty block in a small table.
    """
    keyed = df.select(ENTITY, ORDER).withColumn("__blk", F.floor(F.col(ORDER) / F.lit(block)))
    last_in_block = keyed.groupBy(ENTITY, "__blk").agg(F.max(ORDER).alias("__last"))
    prev_block = Window.partitionBy(ENTITY).orderBy("__blk")
    carry = last_in_block.select(
        ENTITY, "__blk", F.lag("__last").over(prev_block).alias("__carry")
    )
    within = Window.partitionBy(ENTITY, "__blk").orderBy(ORDER)
    prev = join_on(keyed, carry, [ENTITY, "__blk"]).withColumn(
        "__prev", F.coalesce(F.lag(ORDER).over(within), F.col("__carry"))
    )
    gaps = prev.where(F.col(ORDER) - F.col("__prev") > 1)
    return gaps.select(
        ENTITY,
        F.col("__prev").alias("after_cycle"),
        F.col(ORDER).alias("before_cycle"),
        (F.col(ORDER) - F.col("__prev") - F.lit(1)).cast("bigint").alias("missing"),
    )
