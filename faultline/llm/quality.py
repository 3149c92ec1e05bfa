"""Quality scores from a linear model on n-gram indicators scaled by naive Bayes ratios.

An indicator says whether a document has a word or a run of up to three word shapes. Each is
scaled by the log of how much likelier it is in good documents, and a linear model with hinge loss
is fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.words import coded_words, hashes, mixed, slices

WIDTH = 1 << 18


def _shapes(words: pa.Array) -> pa.Array:
    """Runs of capitals, small letters and digits as one sign each; other characters stay."""
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0")):
        words = pc.replace_substring_regex(words, pattern, sign)
    return words


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the sorted numbers of the n-grams that it has: bounds and numbers."""
    bounds, codes, words = coded_words(texts)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    shape = hashes(_shapes(words))[codes] if len(words) else np.zeros(0, np.uint64)
    again = np.zeros(len(codes), dtype=bool)
    again[1:] = (codes[1:] == codes[:-1]) & (doc[1:] == doc[:-1])
    shape = np.where(again, np.uint64(1), shape)
    found = [hashes(words)[codes] if len(words) else shape]
    where = [doc]
    run = np.zeros(len(codes), dtype=np.uint64)
    for n in range(3):
        run = run[: len(codes) - n] * np.uint64(1_000_003) + shape[n:]
        whole = doc[n:] == doc[: len(doc) - n]
        found.append(mixed(run + np.uint64(n))[whole])
        where.append(doc[n:][whole])
    keys = [(w << np.uint64(20)) | (f % np.uint64(WIDTH)) for w, f in zip(where, found)]
    keys = np.unique(np.concatenate([np.unique(k) for k in keys]))
    ends = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(20))
    return ends, (keys & np.uint64((1 << 20) - 1)).astype(np.int32)


@dataclass
class QualityModel:
    """Weights of the scaled indicators, and the line from margins to log-odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, ends: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[numbers], dtype=np.float64)])
        return (sums[ends[1:]] - sums[ends[:-1]]) / np.sqrt(np.maximum(1, np.diff(ends))) + self.bias

    def scores(self, ends: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(ends, numbers) + self.offset, -30, 30)))


def fit(ends: np.ndarray, numbers: np.ndarray, labels: np.ndarray, cost: float = 1.0, passes: int = 8, seed: int = 7) -> QualityModel:
    """Fit the model to documents given by their indicators; ``labels`` are 0 and 1.

    With documents of one class only, every score is near that class.
    """
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(WIDTH), 4.0 if len(labels) and labels[0] == 1 else -4.0 if len(labels) else 0.0)
    sizes = np.diff(ends)
    good = np.repeat(labels == 1, sizes)
    share = [(np.bincount(numbers[good == g], minlength=WIDTH) + 1.0) / (np.count_nonzero(labels == g) + 2.0) for g in (1, 0)]
    ratio = np.log(share[0] / share[1])
    signs = np.where(labels == 1, 1.0, -1.0)
    most = cost * len(labels) / (2 * np.where(labels == 1, np.sum(labels == 1), np.sum(labels == 0)))
    weights, bias, dual = np.zeros(WIDTH), 0.0, np.zeros(len(labels))
    rows = [(numbers[a:b], ratio[numbers[a:b]] / max(1, b - a) ** 0.5) for a, b in zip(ends[:-1], ends[1:])]
    norms = np.array([x @ x + 1.0 for _, x in rows])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            at, x = rows[i]
            slack = signs[i] * (weights[at] @ x + bias) - 1
            new = min(max(dual[i] - slack / norms[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[at] += step * x
                bias += step
                dual[i] = new
    model = QualityModel(weights * ratio, bias)
    model.slope, model.offset = _line(model.margins(ends, numbers), labels)
    return model


def _line(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels, both classes with equal weight, on the margins."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    weight = np.where(labels == 1, 0.5 / np.mean(labels == 1), 0.5 / np.mean(labels == 0))
    line = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (p - labels)) / len(labels) + 1e-3 * (line - [1.0, 0.0])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x / len(labels) + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return max(float(line[0]), 1e-3), float(line[1])


def fit_on(sample: DataFrame) -> QualityModel:
    """Fit to a bounded sample with the columns text and label; its indicators go to one place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            ends, numbers = indicators(batch.column(0))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(numbers))
            yield pa.RecordBatch.from_arrays([batch.column(1), lists], ["label", "numbers"])

    rows = sample.select("text", "label").mapInArrow(count, "label int, numbers array<int>").toArrow()
    lists = rows.column("numbers").combine_chunks()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return fit(ends, lists.flatten().to_numpy(zero_copy_only=False), rows.column("label").to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, 0 to 1, of every document; a null text counts as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = QualityModel(*shared.value)
        for batch in slices(batches, 1):
            scores = known.scores(*indicators(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, score double")
