"""Benchmark passages in documents, found under edits.

A random walk turns a sequence of words into a longer one, in which words that were inserted,
dropped or changed cost a few differing places only. Hashing keeps a few places of the walks from
inside each benchmark item and from every word of every document; where all of them agree, the
item is laid over an item-sized window and the words to change are counted exactly, unless
more of the item's words are absent there than may change. Several walks make it unlikely that edits hide a passage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.words import coded_words, hashes, mixed, plain, slices, word_spans

WALKS = 6
LEVELS = 6
STRIDE = 4
OFFSETS = 6
FOUND = "doc_id bigint, item_id bigint, edits int, item_words int, start bigint, `end` bigint"


class Walks:
    """The walks' coins and the places that are kept of each walk: one in every STRIDE steps."""

    def __init__(self, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.coins = draw.integers(1, 2**63, WALKS, dtype=np.uint64)
        self.kept = draw.integers(0, STRIDE, (WALKS, LEVELS)) + STRIDE * np.arange(LEVELS)

    def keys(self, words: np.ndarray, starts: np.ndarray, walk: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """After each kept place: its level, which starts are left, and the hash of their places.

        Send back which of them to follow further. ``words`` must go on for some words after the
        last start.
        """
        coin = mixed(words ^ self.coins[walk])
        left, at = np.arange(len(starts)), starts.copy()
        key = np.full(len(starts), np.uint64(walk + 1))
        step = 0
        for level, place in enumerate(self.kept[walk]):
            while step < place:
                at += ((coin[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
                step += 1
            key = mixed(key * np.uint64(31) + words[at])
            follow = yield level, left, key
            left, at, key = left[follow], at[follow], key[follow]


class Items:
    """Benchmark items as words, and the keys of the walks from OFFSETS places in each.

    An item is followed through as many kept places as its length allows: one for two words.
    """

    def __init__(self, items: list[tuple[int, str]]):
        bounds, codes, words = coded_words(pa.array([t for _, t in items], pa.string()))
        word = hashes(plain(words))[codes] if len(codes) else np.zeros(0, np.uint64)
        self.items = [(i, word[a:b]) for (i, _), a, b in zip(items, bounds[:-1], bounds[1:])]
        self.walks = Walks()
        self.ends: dict[tuple[int, int], dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        going = defaultdict(list)
        for number, (_, item) in enumerate(self.items):
            if not len(item):
                continue
            room = max(1, len(item) - LEVELS)
            starts = np.unique(np.linspace(0, room - 1, OFFSETS).astype(np.int64))
            padded = np.concatenate([item, np.zeros(STRIDE * LEVELS, np.uint64)])
            for walk in range(WALKS):
                steps = self.walks.keys(padded, starts, walk)
                level, left, key = next(steps)
                while True:
                    last = level + 1 >= np.clip((len(item) - starts[left]) // 2, 1, LEVELS)
                    for s, k in zip(starts[left[last]].tolist(), key[last].tolist()):
                        self.ends[walk, level][k].append((number, s))
                    going[walk, level].extend(key[~last].tolist())
                    try:
                        level, left, key = steps.send(~last)
                    except StopIteration:
                        break
        self.going = {k: np.unique(np.array(v, dtype=np.uint64)) for k, v in going.items()}
        self.last = {k: np.array(sorted(v), dtype=np.uint64) for k, v in self.ends.items()}

    def candidates(self, words: np.ndarray, count: int) -> set[tuple[int, int]]:
        """Pairs of an item and where it would start in ``words``, whose first ``count`` count."""
        found: set[tuple[int, int]] = set()
        starts = np.arange(count)
        for walk in range(WALKS):
            steps = self.walks.keys(words, starts, walk)
            level, left, key = next(steps)
            while len(left):
                ended = _among(key, self.last.get((walk, level)))
                for place, k in zip(left[ended].tolist(), key[ended].tolist()):
                    found.update((number, place - s) for number, s in self.ends[walk, level][k])
                try:
                    level, left, key = steps.send(_among(key, self.going.get((walk, level))))
                except StopIteration:
                    break
        return found


def _among(keys: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    if known is None or not len(known):
        return np.zeros(len(keys), dtype=bool)
    small = np.zeros(1 << 16, dtype=bool)
    small[known & np.uint64(0xFFFF)] = True
    out = small[keys & np.uint64(0xFFFF)]
    some = np.flatnonzero(out)
    at = np.minimum(np.searchsorted(known, keys[some]), len(known) - 1)
    out[some] = known[at] == keys[some]
    return out


def fewest_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The part of ``text`` nearest to ``item``: words to change, first word, word after the last."""
    cost = np.zeros(len(text) + 1, dtype=np.int64)
    first = np.arange(len(text) + 1)
    places = np.arange(len(text) + 1)
    for n, word in enumerate(item.tolist(), 1):
        swap = cost[:-1] + (text != np.uint64(word))
        drop = cost[1:] + 1
        best = np.concatenate([[n], np.minimum(swap, drop)])
        origin = np.concatenate([[0], np.where(swap <= drop, first[:-1], first[1:])])
        packed = (best - places) * (len(text) + 2) + places
        come = np.minimum.accumulate(packed) % (len(text) + 2)
        cost, first = best[come] + places - come, origin[come]
    end = int(np.argmin(cost))
    return int(cost[end]), int(first[end]), end


def _blocks(benchmark: DataFrame, chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if row.text:
            block.append((row.item_id, row.text))
            size += len(row.text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, most: float = 0.2, block_chars: int = 16_000_000) -> DataFrame:
    """Benchmark items of which a document has a passage with at most ``most`` of its words changed.

    Returns one row for each document and item, with the best passage: edits, item_words, start
    and end in characters. Words are compared in lower case, without punctuation around them.
    Null and empty texts have no passages. Items are sent to the tasks in blocks of a set size,
    with one pass over the documents for each block.
    """
    found = None
    for block in _blocks(benchmark, block_chars):
        part = _find(docs, block, most)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], FOUND)


def _find(docs: DataFrame, block: list[tuple[int, str]], most: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(shared.value)
        names = ["doc_id", "item_id", "edits", "item_words", "start", "end"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        for batch in slices(batches, 1):
            bounds, codes, vocabulary = coded_words(batch.column(1))
            if not len(codes):
                continue
            words = np.concatenate([hashes(plain(vocabulary))[codes], np.zeros(STRIDE * LEVELS, np.uint64)])
            windows = defaultdict(set)
            for number, start in items.candidates(words, len(codes)):
                middle = min(max(start + len(items.items[number][1]) // 2, 0), len(codes) - 1)
                doc = int(np.searchsorted(bounds, middle, side="right")) - 1
                windows[doc, number].add(start)
            rows = []
            for (doc, number), starts in windows.items():
                item_id, item = items.items[number]
                slack = int(most * len(item)) + 4
                best, done = None, -1
                for start in sorted(starts):
                    if start < done:
                        continue
                    done = start + slack // 2 + 1
                    low = max(bounds[doc], start - slack)
                    high = min(bounds[doc + 1], start + len(item) + 2 * slack)
                    absent = np.count_nonzero(np.isin(item, words[low:high], invert=True)) if low < high else len(item)
                    if absent <= most * len(item):
                        edits, a, b = fewest_edits(item, words[low:high])
                        if edits <= most * len(item) and (best is None or edits < best[0]):
                            best = (edits, low + a - bounds[doc], low + b - bounds[doc])
                if best:
                    span = word_spans(batch.column(1)[doc].as_py(), int(best[1]), int(best[2]) - 1)
                    rows.append((batch.column(0)[doc].as_py(), item_id, best[0], len(item), *span))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, FOUND)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, most: float = 0.2) -> DataFrame:
    """The documents without those that hold a benchmark passage; rows without doc_id stay."""
    found = find_passages(docs, benchmark, most).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
