"""Cross-entropy difference: how much better a target corpus explains a text than all documents do.

Two bigram models know every word of all documents. One is counted over the target documents, the
other over all. A document's score is its mean loss per word under the target model less that under
the other; low scores are near the target. A document's own words are taken out of both models
before it is scored, or each target document would be near the target by its rare words alone.

The counts grow with the corpus, so no task holds all of them. Documents are dealt into slices, and
terms (words and pairs of words) by their hash into ranges. Each slice sends its distinct terms and
counts to the ranges, which add them up and send the sums back to the slices that asked. A slice
sends a row only to ranges that hold some of its terms, so there are never more rows than terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.words import coded_words, hashes, mixed, plain
from faultline.session import work_folder

#: Bytes of text in a slice, on average.
SLICE = 8_000_000
#: Words of a slice whose losses are worked out together, about.
BLOCK = 200_000
#: Ranges of terms at least, and slices for each range in large corpora.
RANGES, SLICES_A_RANGE = 256, 4
#: How many words seen after a word weigh as much as the frequency of single words. Of 0.5 to 5,000, this
#: value predicts unseen documents of mixed prose best.
PRIOR = 500.0
#: Stands before the first word of a text and after the last.
_EDGE = np.uint64(1)
_COUNTS = "slice bigint, kind int, range int, terms binary, n binary, n_target binary"
_TOTALS = ["distinct", "total", "total_target"]
_SUMS = "slice bigint, kind int, range int, distinct bigint, total bigint, total_target bigint, n binary, n_target binary"


def _terms(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """How many words each text has, and for an edge and then the words of each text: where the one
    before is, and the terms, which are the word itself and its pair with the one before. The last
    word is before the edge, so each word is as often before another as it occurs."""
    bounds, codes, words = coded_words(pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()))
    sizes = np.diff(bounds)
    bounds = bounds + np.arange(len(bounds))
    word = np.full(bounds[-1], _EDGE)
    before = np.arange(len(word)) - 1
    before[bounds[:-1]] = bounds[1:] - 1
    if len(codes):
        real = np.ones(len(word), dtype=bool)
        real[bounds[:-1]] = False
        word[real] = hashes(plain(words))[codes]
    return sizes, before, [word, mixed(word[before] * np.uint64(31) + word)]


def _is_target(docs: pa.Table, target: pa.Table) -> np.ndarray:
    ids = target["target_id"].drop_null()
    return pc.is_in(docs["doc_id"], value_set=ids.combine_chunks()).to_numpy().astype(bool)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all second ones and so on, which compresses well."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(blob: bytes) -> np.ndarray:
    return np.frombuffer(blob, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(_unpacked(blob) for blob in column.to_pylist())]).astype(np.int64)


def _count(docs: pa.Table, target: pa.Table, number: int, ranges: int) -> pa.Table:
    """The distinct terms of a slice with their counts, one row for each kind and range that has any."""
    sizes, _, kinds = _terms(docs["text"])
    chosen = np.repeat(_is_target(docs, target), sizes + 1)
    rows = []
    for kind in range(len(kinds)):
        known, at = np.unique(kinds.pop(0), return_inverse=True)
        counts = [np.bincount(some, minlength=len(known)) for some in (at, at[chosen])]
        of, starts = np.unique(known // np.uint64(2**64 // ranges + 1), return_index=True)
        for r, a, b in zip(of.tolist(), starts, [*starts[1:], len(known)]):
            steps = np.diff(known[a:b], prepend=np.uint64(0))
            rows.append((number, kind, r, *(_packed(x) for x in (steps, counts[0][a:b], counts[1][a:b]))))
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    names = ["slice", "kind", "range", "terms", "n", "n_target"]
    return pa.table([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)], names)


def _add_up(rows: pa.Table) -> pa.Table:
    """Counts over all slices of the terms in one range, in the order in which each slice sent them."""
    terms = [np.cumsum(_unpacked(blob), dtype=np.uint64) for blob in rows["terms"].to_pylist()]
    known, at = np.unique(np.concatenate(terms), return_inverse=True)
    cuts = np.cumsum([len(t) for t in terms])[:-1]
    columns, totals = [], []
    for name in ("n", "n_target"):
        sums = np.bincount(at, _numbers(rows[name]), len(known)).astype(np.int64)
        columns.append(pa.array([_packed(x) for x in np.split(sums[at], cuts)], pa.binary()))
        totals.append(int(sums.sum()))
    same = [pa.array(np.full(rows.num_rows, x, np.int64)) for x in (len(known), *totals)]
    names = ["slice", "kind", "range", *_TOTALS, "n", "n_target"]
    return pa.table([rows["slice"], rows["kind"], rows["range"], *same, *columns], names)


def _mean_losses(
    texts: pa.ChunkedArray, target: np.ndarray, sums: pa.Table, totals: tuple[int, int, int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many words each text has, and its mean loss per word under the target model and under
    that of all documents. ``totals`` holds the distinct words of all documents, all words, and
    those of target documents."""
    sizes, before, kinds = _terms(texts)
    sums = sums.sort_by([("kind", "ascending"), ("range", "ascending")])
    places, found = [], []
    while kinds:
        part = sums.filter(pc.equal(sums["kind"], len(places)))
        places.append(np.unique(kinds.pop(0), return_inverse=True)[1].astype(np.int32))
        found.append({name: _numbers(part[name]) for name in ("n", "n_target")})
    del sums, part
    # Some documents at a time, so that only the places and counts are as long as the slice.
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    means: list[list[np.ndarray]] = [[np.zeros(0)], [np.zeros(0)]]
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + BLOCK, side="right")) - 1)
        words = slice(bounds[start], bounds[stop])
        some = _losses(sizes[start:stop], before[words] - bounds[start], [at[words] for at in places], found, target[start:stop], totals)
        for mean, more in zip(means, some):
            mean.append(more)
        start = stop
    return sizes, [np.concatenate(mean) for mean in means]


def _losses(
    sizes: np.ndarray, before: np.ndarray, places: list[np.ndarray], sums: list[dict[str, np.ndarray]], target: np.ndarray, totals: tuple[int, int, int]
) -> Iterator[np.ndarray]:
    """The mean losses of some documents, first under the target model. ``places`` says for words and
    for pairs where in ``sums`` each one's counts are."""
    doc = np.repeat(np.arange(len(sizes)), sizes + 1)
    found: dict[str, list[np.ndarray]] = {"n": [], "n_target": []}
    for at, part in zip(places, sums):
        _, place, times = np.unique(doc * len(part["n"]) + at, return_inverse=True, return_counts=True)
        own = times[place]
        found["n"].append(part["n"][at] - own)
        found["n_target"].append(part["n_target"][at] - own * target[doc])
    distinct, total, total_target = totals
    rest = total - sizes - 1
    rest_target = total_target - (sizes + 1) * target
    none = rest_target == 0
    for name, total in (("n_target", np.where(none, rest, rest_target)), ("n", rest)):
        word, pair = (np.where(none[doc], a, b) for a, b in zip(found["n"], found[name]))
        # Smoothing in proportion to a model's size: what neither has seen costs the same in both.
        share = np.where(rest > 0, total / np.maximum(rest, 1), 1.0)
        single = (word + share[doc]) / (total + share * distinct)[doc]
        prior = PRIOR * share[doc]
        loss = -np.log((pair + prior * single) / (word[before] + prior))
        loss[np.cumsum(sizes + 1) - sizes - 1] = 0
        yield np.bincount(doc, loss, len(sizes)) / np.maximum(sizes, 1)


def score(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """doc_id, n_words, target_loss, corpus_loss and their difference, score, of every document.

    ``target_ids`` names the target documents by doc_id, any number of them. Both models are
    counted over whole texts. Texts without words have null losses and score 0, as has every text
    if there is no other target document.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // SLICE + 1
    ranges = max(RANGES, slices // SLICES_A_RANGE)
    spread = F.when(F.col("doc_id").isNull(), F.col("text"))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", spread), F.lit(slices)).alias("slice"), "doc_id", "text")
    target = target_ids.select(F.col("doc_id").cast(doc_id).alias("target_id")).filter("target_id is not null").distinct()
    target = target.select(F.pmod(F.xxhash64("target_id"), F.lit(slices)).alias("slice"), "target_id")

    def count(key: tuple[pa.Scalar], texts: pa.Table, chosen: pa.Table) -> pa.Table:
        return _count(texts, chosen, key[0].as_py(), ranges)

    def rate(texts: pa.Table, others: pa.Table) -> pa.Table:
        sums = others.filter(pc.is_valid(others["kind"]))
        sizes, means = _mean_losses(texts["text"], _is_target(texts, others), sums, totals)
        none = sizes == 0
        columns = [texts["doc_id"], pa.array(sizes), *(pa.array(m, mask=none) for m in means), pa.array(means[0] - means[1])]
        return pa.table(columns, ["doc_id", "n_words", "target_loss", "corpus_loss", "score"])

    texts = dealt.groupBy("slice")
    counts = texts.cogroup(target.groupBy("slice")).applyInArrow(count, _COUNTS)
    stored = f"{work_folder(docs.sparkSession, 'language_models')}/sums"
    counts.groupBy("kind", "range").applyInArrow(_add_up, _SUMS).write.parquet(stored)
    sums = docs.sparkSession.read.parquet(stored)
    by_range = sums.filter("kind = 0").groupBy("range").agg(*(F.first(c).alias(c) for c in _TOTALS))
    totals = tuple(n or 0 for n in by_range.agg(*(F.sum(c) for c in _TOTALS)).first())
    others = sums.drop(*_TOTALS).unionByName(target, allowMissingColumns=True)
    result = f"doc_id {doc_id}, n_words bigint, target_loss double, corpus_loss double, score double"
    return texts.cogroup(others.groupBy("slice")).applyInArrow(rate, result)
