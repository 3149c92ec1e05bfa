"""Documents packed into training sequences together with the documents most like them.

All documents become token ids. They are dealt into shards so that documents with similar ids tend
to meet, and each shard gets an inverted index with BM25 weights, whose document counts cover the
whole corpus. A sequence starts with a seed document; the index returns the unused documents
nearest to it, and those that fit fill the sequence. The last gap takes the first part of one more
document, whose rest is the next seed. What is left at a shard's end is cut at powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.token_files import shared_encoder
from faultline.llm.words import mixed, slices
from faultline.session import stored

#: Token ids in a shard, about; ids of a seed that its neighbours are sought by; neighbours looked at.
SHARD = 4_000_000
ASKED = 12
NEAR = 64
K1, B = 1.2, 0.75
_BLOCK = 1 << 12
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def id_type(tokenizer_json: str, end_id: int) -> np.dtype:
    """The type that ids are kept in between tasks: 16 bits if they all fit."""
    from tokenizers import Tokenizer

    most = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    return np.dtype("<u2" if most < 1 << 16 else "<u4")


def encoded(docs: DataFrame, tokenizer_json: str, end_id: int, kind: np.dtype) -> DataFrame:
    """doc_id, size and ids (of type ``kind``, ``end_id`` last) and near, which similar documents
    tend to share; also one row a task and block of ids with the numbers of documents that have them."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    tail = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        seen = np.zeros(0, np.int64)
        names = ["doc_id", "near", "size", "ids", "block", "counts"]
        for batch in slices(batches, 1):
            ids = [x + tail for x in encoder.encode(batch.column(1))]
            flat = np.frombuffer(b"".join(ids), "<u4")
            sizes = np.array([len(x) // 4 for x in ids])
            doc = np.repeat(np.arange(len(ids), dtype=np.uint64), sizes)
            pairs = np.sort((doc << np.uint64(32)) | flat)
            pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
            single = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
            counts = np.bincount(single)
            if len(counts) > len(seen):
                seen = np.pad(seen, (0, -(-len(counts) // _BLOCK) * _BLOCK - len(seen)))
            seen[: len(counts)] += counts
            firsts = np.searchsorted(pairs, np.arange(len(ids), dtype=np.uint64) << np.uint64(32))
            near = np.minimum.reduceat(mixed(single.astype(np.uint64) + np.uint64(1)), firsts).view(np.int64)
            raw = flat.astype(kind).tobytes()
            cuts = [0, *(np.cumsum(sizes) * kind.itemsize).tolist()]
            short = pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
            none = [pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near), pa.array(sizes), short, *none], names)
        blocks = [seen[i : i + _BLOCK].astype("<i8").tobytes() for i in range(0, len(seen), _BLOCK)]
        none = [pa.nulls(len(blocks), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*none, pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], names)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))
    return texts.mapInArrow(encode, "doc_id bigint, near bigint, size bigint, ids binary, block int, counts binary")


def _document_counts(rows: DataFrame) -> np.ndarray:
    """How many documents have each id; as long as the vocabulary, whatever the corpus."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums = None, np.zeros(_BLOCK, dtype=np.int64)
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums += np.frombuffer(counts, "<i8")
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([sums.tobytes()], pa.binary())], ["block", "counts"])

    found = rows.filter("block is not null").select("block", "counts").groupBy("block").applyInArrow(add, "block int, counts binary").collect()
    return np.frombuffer(b"".join(r["counts"] for r in sorted(found, key=lambda r: r["block"])), "<i8")


class Index:
    """BM25 weights of a shard's documents for each id, and which documents are unused."""

    def __init__(self, ids: list[np.ndarray], counts: np.ndarray, docs: int, mean: float):
        sizes = np.array([len(x) for x in ids])
        doc = np.repeat(np.arange(len(ids), dtype=np.int64), sizes)
        pairs, often = np.unique((np.concatenate(ids).astype(np.int64) << 32) | doc, return_counts=True)
        term, self.doc = pairs >> 32, pairs & 0xFFFFFFFF
        rare = np.log1p((docs - counts + 0.5) / (counts + 0.5))[term]
        self.weight = rare * often * (K1 + 1) / (often + K1 * (1 - B + B * sizes[self.doc] / mean))
        self.first = np.searchsorted(term, np.arange(len(counts) + 1))
        order = np.lexsort((-self.weight, self.doc))
        starts = np.searchsorted(self.doc[order], np.arange(len(ids) + 1))
        self.asked = [term[order[a : min(b, a + ASKED)]] for a, b in zip(starts[:-1], starts[1:])]
        self.unused = np.ones(len(ids), dtype=bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents by falling BM25 weight for the ids that mark the seed most, NEAR at most."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.asked[seed]]
        doc = np.concatenate([self.doc[s] for s in spans])
        weight = np.concatenate([self.weight[s] for s in spans])
        free = self.unused[doc]
        found, at = np.unique(doc[free], return_inverse=True)
        sums = np.bincount(at, weight[free], minlength=len(found))
        return found[np.argsort(-sums, kind="stable")[:NEAR]]


def fill(sizes: list[int], index: Index, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as document, start, length, sequence and offset; every id lies in one piece."""
    sequence, used, left = 0, 0, sum(sizes)
    seed, start, fresh = 0, 0, 0
    room = min(window, 1 << left.bit_length() - 1)
    waiting: list[int] = []
    while left:
        index.unused[seed] = False
        length = min(sizes[seed] - start, room - used)
        yield seed, start, length, sequence, used
        start, used, left = start + length, used + length, left - length
        if used == room and left:
            sequence, used = sequence + 1, 0
            room = min(window, 1 << left.bit_length() - 1)
            if start < sizes[seed]:
                waiting = []
                continue
            waiting = index.neighbours(seed).tolist()
        elif left and not waiting:
            waiting = index.neighbours(seed).tolist()
        if left:
            waiting = [d for d in waiting if index.unused[d]]
            while fresh < len(sizes) - 1 and not index.unused[fresh]:
                fresh += 1
            fits = next((d for d in waiting if sizes[d] <= room - used), None)
            seed, start = fits if fits is not None else waiting[0] if waiting else fresh, 0
            waiting = [d for d in waiting if d != seed]


def pack(docs: DataFrame, tokenizer_json: str, window: int = 2_048, end_id: int = 1) -> DataFrame:
    """All documents in pieces: doc_id, start (its ids before the piece), length, doc_tokens (all of
    its ids), sequence_id, offset in the sequence, and the piece's ids as little-endian 32-bit numbers.

    Sequences are ``window`` ids long, a power of two, except for the last of a shard, which have
    smaller powers of two; none needs padding. A null text is an empty one, whose only id is
    ``end_id``. Rows that repeat a doc_id or have none are packed like any other.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("the window must be a power of two")
    kind = id_type(tokenizer_json, end_id)
    kept = stored(encoded(docs, tokenizer_json, end_id, kind))
    rows = kept.filter("block is null").select("doc_id", "near", "ids", "size")
    many, tokens = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    rows = rows.drop("size")
    shared = docs.sparkSession.sparkContext.broadcast(_document_counts(kept))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = [batch for batch in batches if batch.num_rows]
        if not shard:
            return
        names = [d for batch in shard for d in batch.column(0).to_pylist()]
        ids = [np.frombuffer(x, kind) for batch in shard for x in batch.column(2).to_pylist()]
        sizes = [len(x) for x in ids]
        first = TaskContext.get().partitionId() << 32
        index = Index(ids, shared.value, many, tokens / many)
        found = []
        for piece in fill(sizes, index, window):
            found.append(piece)
            if len(found) == 10_000:
                yield table(found, names, sizes, ids, first)
                found = []
        if found:
            yield table(found, names, sizes, ids, first)

    def table(found, names, sizes, ids, first) -> pa.RecordBatch:
        doc, start, length, sequence, offset = zip(*found)
        numbers = [[names[d] for d in doc], start, length, [sizes[d] for d in doc], [first + s for s in sequence], offset]
        cut = [ids[d][a : a + n].astype("<u4").tobytes() for d, a, n in zip(doc, start, length)]
        columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), pa.array(cut, pa.binary())], columns)

    dealt = rows.repartitionByRange(max(1, round(tokens / SHARD)), "near", "doc_id")
    return dealt.sortWithinPartitions("near", "doc_id", "ids").mapInArrow(arrange, PIECES)
