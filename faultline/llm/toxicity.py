"""Toxic passages found by a linear-chain conditional random field.

The chain has two states, clean and toxic, and starts and ends clean. What a word says about its
state depends on the word, its first and its last letters. Forward-backward gives each word's
probability of being toxic. How many toxic words a document is expected to have, also for its
length, and how sure the surest one is give its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faultline.llm.words import coded_words, hashes, mixed, plain, slices

WIDTH = 1 << 18
#: Words to a column; longer texts go on in the next.
CHAIN = 128
#: Most chains of one text that a fit learns from, and chains whose gradient is worked out at once.
SPREAD = 8
BLOCK = 2_048
#: Least evidence (log-likelihood ratio) that a word's feature belongs to toxic documents.
EVIDENCE = 30.0
SPANS = "array<struct<start:bigint,end:bigint,score:double>>"


def features(words: pa.Array) -> np.ndarray:
    """Five feature numbers for each word: itself, and its first and last letters."""
    bare = plain(words)
    parts = [bare, *(pc.utf8_slice_codeunits(bare, 0, n) for n in (4, 5, 6)), pc.utf8_slice_codeunits(pc.utf8_reverse(bare), 0, 4)]
    found = [mixed(hashes(p) + np.uint64(k * 7919)) % np.uint64(WIDTH) for k, p in enumerate(parts)]
    return np.stack(found, axis=1).astype(np.int64)


def _chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and column of every word in a table with CHAIN words to a column, and which columns go
    on with the text of the one before."""
    sizes = np.diff(bounds)
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    columns = np.concatenate([[0], np.cumsum(-(-sizes // CHAIN))])
    follows = np.ones(columns[-1], dtype=bool)
    follows[columns[:-1][sizes > 0]] = False
    return place % CHAIN, np.repeat(columns[:-1], sizes) + place // CHAIN, follows


@dataclass
class ToxicityModel:
    """Weights of the word features, of clean-toxic, toxic-clean and toxic-toxic steps, and of
    what a document's score is made from."""

    weights: np.ndarray
    steps: np.ndarray
    line: np.ndarray

    def _before(self, push: np.ndarray, odds: np.ndarray) -> np.ndarray:
        enter, leave, stay = np.exp(self.steps)
        before = np.empty_like(push)
        for t in range(len(push)):
            odds = push[t] * (enter + odds * stay) / (1 + odds * leave)
            before[t] = odds
        return before

    def _after(self, push: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        enter, leave, stay = np.exp(self.steps)
        after = np.empty_like(push)
        for t in range(len(push) - 1, -1, -1):
            after[t] = odds
            ahead = push[t] * odds
            odds = (leave + stay * ahead) / (1 + enter * ahead)
        return after, odds

    def forward_backward(self, lean: np.ndarray, follows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Odds of toxic against clean from the words up to each place, and from those after.

        ``lean`` has CHAIN words to a column: what each word adds to the log-odds. A column that
        ``follows`` takes the odds of the column before it, and gives its own back; what lies more
        than a column away changes nothing that could be seen.
        """
        push = np.exp(np.clip(lean, -30, 30))
        before = self._before(push, np.zeros(push.shape[1]))
        after, first = self._after(push, np.full(push.shape[1], np.exp(self.steps[1])))
        if follows is not None and follows.any():
            late = np.flatnonzero(follows)
            before[:, late] = self._before(push[:, late], before[-1, late - 1])
            after[:, late - 1] = self._after(push[:, late - 1], first[late])[0]
        return before, after

    def scores(self, bounds: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Each document's score from its words' probabilities."""
        return 1 / (1 + np.exp(-np.clip(_signs(bounds, chance) @ self.line, -30, 30)))

    def marginals(self, bounds: np.ndarray, leans: np.ndarray) -> np.ndarray:
        """Each word's probability of being toxic, from what the words add to the log-odds."""
        if not len(leans):
            return np.zeros(0)
        row, column, follows = _chains(bounds)
        lean = np.full((CHAIN, len(follows)), -30.0)
        lean[row, column] = leans
        before, after = self.forward_backward(lean, follows)
        odds = (before * after)[row, column]
        return odds / (1 + odds)


def _signs(bounds: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """What speaks for toxicity in each document; probabilities under 0.05 count as 0."""
    sums = np.concatenate([[0.0], np.cumsum(np.where(chance >= 0.05, chance, 0.0))])
    words = np.diff(bounds)
    total = sums[bounds[1:]] - sums[bounds[:-1]]
    most = np.zeros(len(words))
    full = np.flatnonzero(words)
    most[full] = np.maximum.reduceat(chance, bounds[:-1][full]) if len(full) else 0
    return np.stack([np.ones(len(words)), np.log1p(total), np.log1p(300 * total / np.maximum(words, 30)), most], axis=1)


def word_labels(bounds: np.ndarray, found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Labels of words, given by their features, from labels of documents.

    A word is toxic if its document is and one of its features is found in toxic documents far
    more often than chance explains (a log-likelihood ratio of at least EVIDENCE).
    """
    doc = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    mark = np.zeros(len(found), dtype=bool)
    totals = np.array([np.sum(toxic == 0), np.sum(toxic == 1)], dtype=float)
    for k in range(found.shape[1]):
        keys = np.unique(doc * WIDTH + found[:, k])
        counts = np.stack([np.bincount(keys[toxic[keys // WIDTH] == g] % WIDTH, minlength=WIDTH) for g in (0, 1)]).astype(float)
        expected = counts.sum(axis=0) * (totals / totals.sum())[:, None]
        ratio = 2 * np.sum(counts * np.log(np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9)), axis=0)
        signal = (ratio >= EVIDENCE) & (counts[1] / totals[1] > 10 * counts[0] / totals[0])
        mark |= signal[found[:, k]]
    return mark & (toxic[doc] == 1)


def prepared(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a fit needs of texts: bounds of their words, five features a word, four marks a text.

    Of a text with more than SPREAD chains, that many are taken, evenly spread over the whole text.
    Near copies have a mark in common: the least hash of their runs of five words.
    """
    bounds, codes, words = coded_words(texts)
    marks = np.zeros((len(texts), 4), np.uint64)
    if not len(codes):
        return bounds, np.zeros((0, 5), np.int32), marks
    full = np.flatnonzero(np.diff(bounds))
    word = hashes(plain(words))[codes]
    run = mixed(sum(np.roll(word, -k) * np.uint64(2 * k + 3) for k in range(5)))
    sizes = np.diff(bounds)
    cut = np.arange(len(codes)) + 5 > np.repeat(bounds[1:], sizes)
    short = np.repeat(sizes < 5, sizes)
    run[short] = word[short]
    for seed in range(4):
        drawn = mixed(run + np.uint64(seed))
        drawn[cut & ~short] = np.uint64(2**64 - 1)
        marks[full, seed] = np.minimum.reduceat(drawn, bounds[:-1][full])
    chain = (np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)) // CHAIN
    chains = np.repeat(-(-sizes // CHAIN), sizes)
    turn = -(-chain * SPREAD // chains)
    keep = (chains <= SPREAD) | ((turn < SPREAD) & (turn * chains // SPREAD == chain))
    return np.concatenate([[0], np.cumsum(keep)])[bounds], features(words).astype(np.int32)[codes[keep]], marks


def different(marks: np.ndarray) -> np.ndarray:
    """Marks texts that are no near copies of earlier ones; copies would count as evidence twice."""
    keep = np.ones(len(marks), dtype=bool)
    full = np.flatnonzero(marks.any(axis=1))
    for column in marks[full].T:
        again = np.ones(len(full), dtype=bool)
        again[np.unique(column, return_index=True)[1]] = False
        keep[full[again]] = False
    return keep


def fit(
    bounds: np.ndarray, found: np.ndarray, marks: np.ndarray, toxic: np.ndarray, rounds: int = 40, rate: float = 0.3, decay: float = 1e-4
) -> ToxicityModel:
    """Fit the field to prepared texts labelled 0 or 1 by gradient steps on its log-likelihood.

    Gradients are summed over blocks of chains. Without documents of both classes nothing is toxic.
    """
    model = ToxicityModel(np.zeros(WIDTH), np.array([-4.0, -1.0, -1.0]), np.array([-4.0, 1.0, 1.0, 4.0]))
    keep = different(marks)
    found, sizes, toxic = found[np.repeat(keep, np.diff(bounds))], np.diff(bounds)[keep], toxic[keep]
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    if len(set(toxic.tolist())) < 2 or not len(found):
        model.steps[0] = -30.0
        return model
    truth = word_labels(bounds, found, toxic)
    row, column, follows = _chains(bounds)
    cuts = np.searchsorted(column, np.arange(0, len(follows) + BLOCK, BLOCK))
    sums = [np.zeros(WIDTH), np.zeros(WIDTH), np.zeros(3), np.zeros(3)]
    for turn in range(1, rounds + 1):
        slope, change = decay * model.weights, np.zeros(3)
        for a, b in zip(cuts[:-1], cuts[1:]):
            words, steps = _gradient(model, found[a:b], truth[a:b], row[a:b], column[a:b] - column[a])
            slope += words
            change += steps
        for value, grad, mean, size in ((model.weights, slope, *sums[:2]), (model.steps, change, *sums[2:])):
            mean += 0.1 * (grad - mean)
            size += 0.01 * (grad**2 - size)
            value -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(size / (1 - 0.99**turn)) + 1e-6)
    leans = np.concatenate([model.weights[found[a:b]].sum(axis=1) for a, b in zip(cuts[:-1], cuts[1:])])
    signs = _signs(bounds, model.marginals(bounds, leans))
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(signs @ model.line, -30, 30)))
        slope = signs.T @ (p - toxic) + 1e-2 * model.line
        curve = (signs * (p * (1 - p))[:, None]).T @ signs + 1e-2 * np.eye(4)
        model.line = model.line - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return model


def _gradient(model: ToxicityModel, found: np.ndarray, truth: np.ndarray, row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the loss over a block of chains, by feature weight and by kind of step."""
    shape = (CHAIN, column[-1] + 1)
    edge = np.zeros((1, shape[1]))
    state, lean = np.zeros(shape), np.full(shape, -30.0)
    state[row, column] = truth
    lean[row, column] = model.weights[found].sum(axis=1)
    last, now = np.vstack([edge, state]), np.vstack([state, edge])
    seen = np.array([np.sum((1 - last) * now), np.sum(last * (1 - now)), np.sum(last * now)])
    before, after = model.forward_backward(lean)
    odds = (before * after)[row, column]
    error = odds / (1 + odds) - truth
    enter, leave, stay = np.exp(model.steps)
    ahead = np.vstack([np.exp(np.clip(lean, -30, 30)) * after, edge])
    past = np.vstack([edge, before])
    ways = np.stack([enter * ahead, leave * past, stay * past * ahead])
    expected = np.sum(ways / (1 + ways.sum(axis=0)), axis=(1, 2))
    return np.bincount(found.ravel(), np.repeat(error, found.shape[1]), minlength=WIDTH), expected - seen


def fit_on(sample: DataFrame) -> ToxicityModel:
    """Fit to a bounded sample with the columns text and label.

    Texts become features where they are; up to SPREAD * CHAIN words' features of each go to one
    task, which fits the model. Only the model's weights come back.
    """

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            bounds, found, marks = prepared(batch.column(0))
            lists = pa.ListArray.from_arrays(pa.array((5 * bounds).astype(np.int32)), pa.array(found.ravel()))
            four = pa.ListArray.from_arrays(pa.array(np.arange(0, marks.size + 1, 4, dtype=np.int32)), pa.array(marks.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(1), lists, four], ["label", "features", "marks"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            words = [x.values.to_numpy() for x in batch.column(1)]
            rows.extend(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), words))
        rows.sort(key=lambda r: (r[0], r[1], len(r[2]), r[2].tobytes()))
        sizes = [len(r[2]) // 5 for r in rows]
        found = np.concatenate([np.zeros(0, np.int32), *(r[2] for r in rows)]).reshape(-1, 5)
        marks = np.array([r[1] for r in rows], np.int64).reshape(-1, 4).view(np.uint64)
        model = fit(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), found, marks, np.array([r[0] for r in rows], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in astuple(model)], ["weights", "steps", "line"])

    rows = sample.select("text", "label").mapInArrow(prepare, "label int, features array<int>, marks array<bigint>")
    model = rows.repartition(1).mapInArrow(learn, "weights binary, steps binary, line binary").first()
    return ToxicityModel(*(np.frombuffer(x, np.float64) for x in model))


def _passages(text: str, chance: np.ndarray) -> list[dict]:
    """Runs of words that are toxic rather than not: start, end (characters) and score."""
    spans, at, open_ = [], 0, False
    for word, p in zip(text.split(), chance.tolist()):
        start = text.index(word, at)
        at = start + len(word)
        if p >= 0.5:
            if open_:
                spans[-1] |= {"end": at, "score": max(spans[-1]["score"], p)}
            else:
                spans.append({"start": start, "end": at, "score": p})
        open_ = p >= 0.5
    return spans


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` with toxicity (0 to 1) and toxic_spans, which replace their like.

    A null or empty text scores as one without any toxic word.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    text = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ToxicityModel(*shared.value)
        for batch in slices(batches, text):
            bounds, codes, words = coded_words(batch.column(text))
            leans = known.weights[features(words)].sum(axis=1)[codes] if len(codes) else np.zeros(0)
            chance = known.marginals(bounds, leans)
            scores = known.scores(bounds, chance)
            hot = set(np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(chance >= 0.5)])[bounds])).tolist())
            texts = batch.column(text)
            spans = [_passages(texts[i].as_py(), chance[bounds[i] : bounds[i + 1]]) if i in hot else [] for i in range(len(texts))]
            columns = [*batch.columns, pa.array(scores), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "toxicity", "toxic_spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(rate, f"{fields}, toxicity double, toxic_spans {SPANS}")
