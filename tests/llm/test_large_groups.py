"""Near duplicates in large groups, against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from faultline.llm import near_dedup


def test_every_pair_of_a_large_band_counts(spark):
    """Made-up texts that mostly consist of one passage: only the two of a pair are alike."""
    pick = random.Random(3)
    words = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))
    passage, texts = words(400), []
    for _ in range(1000):
        own = words(11)
        texts += [f"{passage} {own} {words(10)}", f"{passage} {own} {words(10)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    weights = near_dedup.run_weights(docs)
    bands = {r.doc_id: set(r.bands) for r in near_dedup.signatures(docs, weights).collect()}
    ends, numbers, _ = near_dedup.runs(pa.array(texts))
    sets = [np.unique(numbers[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    pairs = range(0, len(texts), 2)
    alike = {i for i in pairs if bands[i] & bands[i + 1] and near_dedup.similarity(sets[i], sets[i + 1], weights) >= 0.8}
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert len(alike) > 900
    assert {i for i in pairs if found[i + 1] == i} == alike
    kept = {r.doc_id for r in near_dedup.keep_one(docs).collect()}
    assert kept == {i for i, own in found.items() if i == own}


def test_blocks_cover_every_pair_that_can_be_alike(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    weights = [10 + i % 13 for i in range(60)]
    rows = spark.createDataFrame([(1, i, i, float(w)) for i, w in enumerate(weights)], "band bigint, node bigint, root bigint, weight double")
    blocks = {}
    for r in near_dedup._block_pairs(rows, 0.8).collect():
        blocks.setdefault((r.low, r.up, r.i, r.j), ([], []))[r.second].append(r.node)
    met = {frozenset((a, b)) for left, right in blocks.values() for a in left for b in right or left}
    alike = {frozenset((a, b)) for a, x in enumerate(weights) for b, y in enumerate(weights) if min(x, y) >= 0.8 * max(x, y)}
    assert alike <= met and len(blocks) > 20
