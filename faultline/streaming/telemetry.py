"""Structured Streaming jobs over the telemetry feed.

Every job reads the feed as a stream of parquet files (in arrival order), keeps its progress in
a checkpoint folder and can be stopped and restarted at any point:

- keyed results are merged per micro-batch into a ``KeyedTable`` inside ``foreachBatch``;
  a replayed batch rewrites the folder of its own batch id, so it is applied once;
- aggregates that Spark keeps as streaming state (latest row per engine, counts per receipt
  day) run as streaming aggregations in update mode, and their updates are merged the same way;
- first arrivals and window totals are decided against keyed state of their own;
- scores go to the parquet file sink, whose commit log makes the output exactly-once.

``run`` drives a query over everything available (``availableNow``) and waits for it; a
long-running deployment starts the same query with a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from faultline.functions.frames import NULLS, for_pandas, from_pandas, returned
from faultline.functions.values import is_missing, utc_day
from faultline.operators.forest import IsolationForest
from faultline.operators.scaling import Scaler
from faultline.schema import ENTITY, FEATURES, FEED_COLUMNS, FEED_SCHEMA, MEASURED, ORDER, RECEIVED
from faultline.sources.keyed_table import KeyedTable

LATE_AFTER_SECONDS = 6 * 3600
#: The parts that engine cycles are dealt into to remember which have arrived.
SEEN_PARTS = 1_024
WINDOW_SENSORS = ("sensor_2", "sensor_9")


def telemetry_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed landed as parquet files under ``source``, read as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def run(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and re-raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _start(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_latest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> KeyedTable:
    """Merge every micro-batch into a table keyed by (engine_id, cycle), latest receipt wins."""
    table = KeyedTable(stream.sparkSession, target, (ENTITY, ORDER), (RECEIVED,))
    q = _start(stream.select(*FEED_COLUMNS).writeStream.foreachBatch(lambda b, i: table.merge(b, i)), checkpoint, available_now)
    if available_now:
        run(q)
    return table


def _keep_new(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first arrival of each engine cycle not seen before.

    The state has a word of 64 bits, one for each cycle, for every engine and word with a cycle seen.
    """
    rows = pd.concat(frames)
    engines, words, cycles, received = (rows[c].to_numpy("<i8") for c in (ENTITY, "word", ORDER, RECEIVED))
    order = np.lexsort((received, cycles, words, engines))
    engines, words, cycles = engines[order], words[order], cycles[order]
    first = _starts(engines, words, cycles)
    arrived = engines[first], words[first], np.left_shift(np.int64(1), cycles[first] % 64)
    seen = [np.frombuffer(x, "<i8") for x in (state.get if state.exists else (b"", b"", b""))]
    engines, words, bits = (np.concatenate(x) for x in zip(seen, arrived))
    # The sort is stable, so what was seen of a word comes before what has arrived.
    by = np.lexsort((words, engines))
    engines, words, bits = engines[by], words[by], bits[by]
    old, starts = by < len(seen[0]), _starts(engines, words)
    before = np.repeat(np.where(old, bits, 0)[starts], np.diff(starts, append=len(by)))
    new = ~old & (before & bits == 0)
    state.update(tuple(x.tobytes() for x in (engines[starts], words[starts], np.bitwise_or.reduceat(bits, starts))))
    yield rows.iloc[order[first[by[new] - len(seen[0])]]].drop(columns=["word", "part"])


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))


def dedupe_first(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, columns: Sequence[str] = FEED_COLUMNS) -> str:
    """Write the first arrival of each (engine_id, cycle) to the parquet folder ``target``, once.

    The keys seen are streaming state: a bit for each cycle, 64 of them in a word. Words are dealt into
    SEEN_PARTS by engine and place, so a long engine is spread over many tasks, and neither a large fleet nor
    cycles far apart take more calls than that. Later copies, re-sends and corrections are dropped.
    ``columns`` are those to keep, among them the engine, the cycle and the receipt time.
    """
    rows = for_pandas(stream.select(*columns), columns)
    unknown = F.shiftright(NULLS, columns.index(ENTITY)) % 2
    keyed = rows.withColumn("word", F.shiftright(ORDER, 6) * 2 + unknown).withColumn("part", F.pmod(F.xxhash64(ENTITY, "word"), F.lit(SEEN_PARTS)))
    held = "engines binary, words binary, bits binary"
    first = keyed.groupBy("part").applyInPandasWithState(_keep_new, returned(rows), held, "append", GroupStateTimeout.NoTimeout)
    writer = from_pandas(first, FEED_SCHEMA, columns).writeStream.format("parquet").option("path", target).outputMode("append")
    q = _start(writer, checkpoint, available_now)
    if available_now:
        run(q)
    return target


def engine_latest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> KeyedTable:
    """Per engine, the reading with the greatest cycle (then the latest receipt).

    The running maximum per engine is Spark streaming state; each micro-batch's updated
    engines are upserted into the engine-state table.
    """
    others = [c for c in FEED_COLUMNS if c not in (ENTITY, ORDER, RECEIVED)]
    best = stream.groupBy(ENTITY).agg(F.max(F.struct(ORDER, RECEIVED, *others)).alias("__v"))
    flat = best.select(ENTITY, *[F.col(f"__v.{c}").alias(c) for c in [ORDER, RECEIVED] + others]).select(*FEED_COLUMNS)
    table = KeyedTable(stream.sparkSession, target, (ENTITY,), (ORDER, RECEIVED))
    writer = flat.writeStream.outputMode("update").foreachBatch(lambda b, i: table.merge(b, i))
    q = _start(writer, checkpoint, available_now)
    if available_now:
        run(q)
    return table


def _on_time(df: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> F.Column:
    delay = F.unix_micros(RECEIVED) - F.unix_micros(MEASURED)
    return delay <= F.lit(late_after * 1_000_000)


def _window_totals(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A window's totals after some more readings; the state holds its engines, counts and sums."""
    known, unknown, *sums = state.get if state.exists else (b"", 0, 0, 0.0, 0, 0.0, 0)
    rows = pd.concat(frames)
    named = rows["unknown"].to_numpy() == 0
    engines = pd.unique(np.concatenate([np.frombuffer(known, "<i8"), rows[ENTITY].to_numpy("<i8")[named]]))
    # Readings without an engine id count as one engine.
    unknown = max(unknown, int(not named.all()))
    sums[0] += len(rows)
    for i, c in enumerate(WINDOW_SENSORS):
        sums[1 + 2 * i] += float(rows[c].sum())
        sums[2 + 2 * i] += int(rows[c].count())
    state.update((engines.tobytes(), unknown, *sums))
    yield pd.DataFrame([[key[0], sums[0], len(engines) + unknown, *sums[1:]]], columns=["hour", "readings", "engines", "sum_2", "n_2", "sum_9", "n_9"])


def hourly_window_stats(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> KeyedTable:
    """Per UTC hour of measurement: readings, engines, mean sensor_2 and sensor_9 of on-time readings.

    Rows arriving more than six hours after measurement are dropped. The first arrivals of the others
    go to ``<target>/first`` and from there, as a second stream, into the windows' totals, which are
    streaming state; each micro-batch upserts the windows that it changed.
    """
    spark = stream.sparkSession
    columns = [ENTITY, ORDER, *WINDOW_SENSORS, MEASURED, RECEIVED]
    first = dedupe_first(stream.where(_on_time(stream)), f"{target}/first", f"{checkpoint}/first", available_now, columns)
    hour = F.floor(F.unix_micros(MEASURED) / 3_600_000_000)
    sensors = [F.coalesce(_present(c), F.lit(float("nan"))).alias(c) for c in WINDOW_SENSORS]
    unknown = F.col(ENTITY).isNull().cast("bigint").alias("unknown")
    rows = telemetry_stream(spark, first).select(hour.alias("hour"), unknown, F.coalesce(ENTITY, F.lit(0)).alias(ENTITY), *sensors)
    out = "hour bigint, readings bigint, engines bigint, sum_2 double, n_2 bigint, sum_9 double, n_9 bigint"
    held = "engines binary, unknown bigint, readings bigint, sum_2 double, n_2 bigint, sum_9 double, n_9 bigint"
    totals = rows.groupBy("hour").applyInPandasWithState(_window_totals, out, held, "update", GroupStateTimeout.NoTimeout)
    start = F.col("hour") * 3_600_000_000
    windows = totals.select(
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + 3_600_000_000).alias("window_end"),
        "readings",
        "engines",
        F.try_divide("sum_2", "n_2").alias("mean_sensor_2"),
        F.try_divide("sum_9", "n_9").alias("mean_sensor_9"),
    )
    table = KeyedTable(spark, f"{target}/windows", ("window_start",), ("__batch",))
    writer = windows.writeStream.outputMode("update").foreachBatch(lambda b, i: table.merge(b.withColumn("__batch", F.lit(i).cast("bigint")), i))
    q = _start(writer, f"{checkpoint}/windows", available_now)
    if available_now:
        run(q)
    return table


def _present(c: str) -> F.Column:
    return F.when(~is_missing(c), F.col(c))


def quality_counts(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> KeyedTable:
    """Running counts per UTC receipt day: rows, rows with a missing feature, rows without an
    engine id, and late rows. The counts are streaming state; updates are upserted per day."""
    missing_any = F.lit(False)
    for c in FEATURES:
        missing_any = missing_any | is_missing(c)
    counts = stream.groupBy(utc_day(RECEIVED).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(missing_any, 1)).cast("bigint").alias("missing_rows"),
        F.count(F.when(F.col(ENTITY).isNull(), 1)).cast("bigint").alias("null_engine_rows"),
        F.count(F.when(~_on_time(stream), 1)).cast("bigint").alias("late_rows"),
    )
    table = KeyedTable(stream.sparkSession, target, ("day",), ("__batch",))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda b, i: table.merge(b.withColumn("__batch", F.lit(i).cast("bigint")), i)
    )
    q = _start(writer, checkpoint, available_now)
    if available_now:
        run(q)
    return table


def score_stream(
    stream: DataFrame,
    scaler: Scaler,
    model: IsolationForest,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> str:
    """Score every arriving row with a frozen scaler and forest into a parquet folder.

    The model is broadcast once when the query starts and never refitted. The file sink's
    commit log makes each row appear once in ``target`` across restarts.
    """
    spark = stream.sparkSession
    z = {f"__z_{c}": e for c, e in scaler.expressions().items()}
    scored = stream.withColumns(z).select(
        ENTITY, ORDER, RECEIVED, model.score_column(spark, list(z)).alias("anomaly_score")
    )
    writer = scored.writeStream.format("parquet").option("path", target).outputMode("append")
    q = _start(writer, checkpoint, available_now)
    if available_now:
        run(q)
    return target
