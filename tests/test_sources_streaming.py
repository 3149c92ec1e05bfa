import math
import os
import struct
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from faultline.schema import FEED_COLUMNS
from faultline.sources import keyed_table
from faultline.sources.keyed_table import KeyedTable
from faultline.streaming import telemetry as st


def fresh(spark, name):
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def good_line(engine=1, cycle=1, sep=" "):
    return sep.join([str(engine), str(cycle)] + [f"{1 + k / 10:.3f}" for k in range(24)])


def feed_rows(spark, rows):
    from faultline.schema import FEED_SCHEMA

    full = []
    for e, c, day, minute, x in rows:
        import datetime

        t = datetime.datetime(2026, 1, day, 0, minute)
        full.append((e, c, *([x] * 24), t, t + datetime.timedelta(minutes=1)))
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_keyed_table_merge_is_idempotent_and_order_free(spark):
    a = feed_rows(spark, [(1, 1, 1, 0, 1.0), (None, 1, 1, 0, 2.0)])
    b = feed_rows(spark, [(1, 1, 2, 0, 9.0), (1, 2, 2, 0, 3.0)])
    t = KeyedTable(spark, fresh(spark, "kt"), ("engine_id", "cycle"), ("received_at",))
    t.merge(b, 2)
    t.merge(a, 1)
    t.merge(b, 2)
    got = {(r.engine_id, r.cycle): r.sensor_1 for r in t.read(FEED_COLUMNS).collect()}
    assert got == {(1, 1): 9.0, (1, 2): 3.0, (None, 1): 2.0}


@pytest.mark.parametrize("keep", ["last", "first"])
def test_compacted_table_resolves_later_and_repeated_batches(spark, keep):
    batches = [
        feed_rows(spark, [(1, 1, 2, 0, 1.0), (None, 1, 2, 0, 2.0)]),
        feed_rows(spark, [(1, 1, 3, 0, 9.0), (1, 2, 3, 0, 3.0)]),
        feed_rows(spark, [(1, 1, 1, 0, 5.0), (1, 2, 4, 0, 7.0), (3, 1, 4, 0, 8.0)]),
    ]
    whole = KeyedTable(spark, fresh(spark, "kt"), ("engine_id", "cycle"), ("received_at",), keep)
    for i, batch in enumerate(batches[:2]):
        whole.merge(batch, i)
    rows = lambda table: sorted(map(str, table.read(FEED_COLUMNS).collect()))
    compacted = whole.compact_into(fresh(spark, "kt"))
    assert rows(compacted) == rows(whole)
    for i in (2, 1):
        whole.merge(batches[i], i)
        compacted.merge(batches[i], i)
    assert rows(compacted) == rows(whole)


def test_stream_ingest_resumes_from_checkpoint(spark):
    src = fresh(spark, "landing")
    target, ckpt = fresh(spark, "target"), fresh(spark, "ckpt")
    batches = [
        feed_rows(spark, [(1, 1, 1, 0, 1.0), (2, 1, 1, 0, 1.0)]),
        feed_rows(spark, [(1, 1, 2, 0, 5.0), (None, 7, 2, 0, 1.0)]),
        feed_rows(spark, [(2, 1, 3, 0, 4.0), (2, 1, 3, 0, 4.0)]),
    ]
    batches[0].coalesce(1).write.parquet(f"{src}/p=0")
    st.ingest_latest(st.telemetry_stream(spark, f"{src}/*", 1), target, ckpt)
    for i, b in enumerate(batches[1:], start=1):
        b.coalesce(1).write.parquet(f"{src}/p={i}")
    # The restarted query reads only files it has not committed, one per micro-batch.
    table = st.ingest_latest(st.telemetry_stream(spark, f"{src}/*", 1), target, ckpt)
    again = st.ingest_latest(st.telemetry_stream(spark, f"{src}/*", 1), target, ckpt)
    got = {(r.engine_id, r.cycle): r.sensor_1 for r in again.read(FEED_COLUMNS).collect()}
    assert got == {(1, 1): 5.0, (2, 1): 4.0, (None, 7): 1.0}
    assert table.read().count() == 3


def test_stream_dedupe_writes_each_key_once(spark):
    src, target, state = (fresh(spark, name) for name in ("landing", "t", "c"))
    nan = float("nan")
    batches = [
        [(1, 1, 1, 5, 2.0), (1, 1, 1, 0, 1.0), (None, 1, 1, 0, None)],
        [(1, 1, 2, 0, 3.0), (1, 2, 2, 0, nan), (0, 1, 2, 0, 5.0), (None, 1, 2, 0, 6.0)],
        [(1, 5000, 3, 0, 7.0), (1, 2, 3, 0, 8.0), (1, -1, 3, 0, 9.0)],
    ]
    for i, rows in enumerate(batches):
        feed_rows(spark, rows).coalesce(1).write.parquet(f"{src}/p={i}")
        st.dedupe_first(st.telemetry_stream(spark, f"{src}/*", 1), target, state)
    rows = spark.read.parquet(target).collect()
    got = sorted((str(r.engine_id), r.cycle, str(r.sensor_1), r.received_at.day) for r in rows)
    assert got == sorted([("1", 1, "1.0", 1), ("None", 1, "None", 1), ("1", 2, "nan", 2), ("0", 1, "5.0", 2), ("1", 5000, "7.0", 3), ("1", -1, "9.0", 3)])


def test_stream_dedupe_takes_few_calls_for_many_engines(spark, monkeypatch):
    calls, keep = spark.sparkContext.accumulator(0), st._keep_new

    def counted(key, frames, state):
        calls.add(1)
        yield from keep(key, frames, state)

    monkeypatch.setattr(st, "_keep_new", counted)
    monkeypatch.setattr(st, "SEEN_PARTS", 4)
    src, target, state = (fresh(spark, name) for name in ("landing", "t", "c"))
    # Cycles 63 and 64 lie in different words of the state, and 63 is the sign bit of its word.
    for i, cycles in enumerate([(62, 63), (63, 64), (62, 63, 64, 127)]):
        feed_rows(spark, [(e, c, i + 1, 0, float(i)) for e in range(40) for c in cycles]).coalesce(1).write.parquet(f"{src}/p={i}")
        st.dedupe_first(st.telemetry_stream(spark, f"{src}/*", 1), target, state)
    got = sorted((r.engine_id, r.cycle, r.sensor_1) for r in spark.read.parquet(target).collect())
    assert got == sorted((e, c, v) for e in range(40) for c, v in ((62, 0.0), (63, 0.0), (64, 1.0), (127, 2.0)))
    assert 0 < calls.value <= 3 * 4


def test_stream_dedupe_takes_few_calls_for_cycles_far_apart(spark, monkeypatch):
    calls, keep = spark.sparkContext.accumulator(0), st._keep_new

    def counted(key, frames, state):
        calls.add(1)
        yield from keep(key, frames, state)

    monkeypatch.setattr(st, "_keep_new", counted)
    monkeypatch.setattr(st, "SEEN_PARTS", 4)
    src, target, state = (fresh(spark, name) for name in ("landing", "t", "c"))
    keys = [(e, i * 1_000_000) for e in (0, None) for i in range(-20, 20)]
    for i, some in enumerate([keys[::2], keys]):
        feed_rows(spark, [(e, c, i + 1, 0, float(i)) for e, c in some]).coalesce(1).write.parquet(f"{src}/p={i}")
        st.dedupe_first(st.telemetry_stream(spark, f"{src}/*", 1), target, state)
    got = {(r.engine_id, r.cycle, r.sensor_1) for r in spark.read.parquet(target).collect()}
    assert got == {(*k, float(i % 2)) for i, k in enumerate(keys)}
    assert 0 < calls.value <= 2 * 4


def test_hourly_windows_go_on_after_a_restart(spark):
    src, target, state = (fresh(spark, name) for name in ("landing", "t", "c"))
    nan = float("nan")
    batches = [
        [(0, 1, 1, 0, 1.0), (None, 1, 1, 5, 2.0), (7, 1, 2, 0, nan)],
        [(0, 1, 1, 9, 50.0), (0, 2, 1, 9, 6.0), (5, 1, 1, 9, None), (None, 2, 1, 9, 3.0)],
    ]
    for i, rows in enumerate(batches):
        feed_rows(spark, rows).coalesce(1).write.parquet(f"{src}/p={i}")
        table = st.hourly_window_stats(st.telemetry_stream(spark, f"{src}/*", 1), target, state)
    got = {r.window_start.day: (r.readings, r.engines, r.mean_sensor_2, r.mean_sensor_9) for r in table.read().collect()}
    assert got == {1: (5, 3, 3.0, 3.0), 2: (1, 1, None, None)}


def test_large_keyed_tables_are_read_in_more_parts(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), ("k",), ("v",))
    for batch in range(2):
        table.merge(spark.range(2_000).select(F.col("id").alias("k"), F.lit(batch).alias("v")), batch)
    monkeypatch.setattr(keyed_table, "PART_BYTES", 500)
    found = table.read()
    assert found.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.filter("v = 1").count() == found.count() == 2_000
