"""Parquet files of token ids: one row per document, in ascending order of ``doc_id``.

The ids are a list column with dictionary encoding, the numbers beside them are delta-encoded.
Row groups and pages have set sizes and the pages an index, so a reader that asks for a few
documents, or for the metadata alone, fetches only those pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.tokenizing import PieceEncoder
from faultline.llm.words import slices
from faultline.session import reliable_checkpoint

_encoders: dict[int, PieceEncoder] = {}


def shared_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for each Python worker, so that tasks share what it remembers."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = PieceEncoder(tokenizer_json)
    return _encoders[key]


def file_schema(metadata: dict[str, str] | None = None) -> str:
    more = "".join(f", `{name}` {kind}" for name, kind in (metadata or {}).items())
    return f"doc_id bigint, n_tokens bigint, token_ids array<int>{more}"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int | None = 2,
    metadata: tuple[str, ...] = (),
    row_group_bytes: int = 32 << 20,
    page_rows: int = 2_000,
) -> None:
    """Encode ``text`` of every row and write the ids, ``end_id`` after each document.

    A null text is an empty one. Rows without ``doc_id`` come first; repeated ids stay. Columns
    named in ``metadata`` are stored beside the ids, all others are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *metadata)
    end = [] if end_id is None else [end_id]
    tail = np.array(end, dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in slices(batches, 1):
            ids = [x + tail for x in encoder.encode(batch.column(1))]
            counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends), values)
            kept = [batch.column(2 + i) for i in range(len(metadata))]
            names = ["doc_id", "n_tokens", "token_ids", *metadata]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), lists, *kept], names)

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema if f.name in metadata}
    (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, file_schema({m: kinds[m] for m in metadata}))
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#token_ids.list.element", "true")
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.row.count.limit", str(page_rows))
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, metadata: dict[str, str] | None = None) -> DataFrame:
    """The stored rows. Select columns and filter on ``doc_id`` to read only their pages."""
    return spark.read.schema(file_schema(metadata)).parquet(path)


def token_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole stream, with a checksum of them.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32, read from the
    files. Documents with equal ids follow each other in the order of their checksums.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            offsets = lists.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(), dtype="<i4").tobytes())
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            columns = [batch.column(0), pa.array(np.diff(offsets).astype(np.int64)), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(2)], ["doc_id", "n_tokens", "ids_crc32", "file"])

    stored = read_token_files(spark, path).select("doc_id", "token_ids", F.col("_metadata.file_path").alias("file"))
    rows = reliable_checkpoint(stored.mapInArrow(sums, "doc_id bigint, n_tokens bigint, ids_crc32 bigint, file string"))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "ids_crc32")
    running = F.sum("n_tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(files, "file").select(
        "doc_id", (F.col("before") + running - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )
