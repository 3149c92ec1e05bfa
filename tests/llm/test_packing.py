"""Packed sequences hold every id once, without padding, and like documents together."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from faultline.llm import packing
from faultline.llm.tokenizing import default_tokenizer_file


@pytest.fixture(scope="module")
def model():
    with open(default_tokenizer_file()) as file:
        return file.read()


def test_every_id_lies_in_one_piece(spark, model, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 20_000)
    draw = random.Random(6)
    texts = [" ".join(draw.choice(["alpha", "beta", "gamma", "42,", "é"]) for _ in range(draw.choice([0, 5, 80, 700]))) for _ in range(150)]
    rows = [*enumerate(texts), (150, None), (151, "word " * 9_000), (152, "same"), (153, "same"), (153, "same"), (None, "no name")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, start int").repartition(4)
    found = packing.pack(docs, model, window=256).collect()
    plain = Tokenizer.from_str(model)
    due = sorted([*plain.encode(text or "", add_special_tokens=False).ids, 1] for i, text in rows if i not in (153,))
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id != 153:
            parts[r.doc_id].append((r.start, ids, r.doc_tokens))
    whole = [[x for _, ids, _ in sorted(p) for x in ids] for p in parts.values()]
    assert sorted(whole) == due and all(len(w) == p[0][2] for w, p in zip(whole, parts.values()))
    assert sum(r.doc_id == 153 and r.start == 0 for r in found) == 2
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0
    assert sum(sum(n for _, n in p) == 256 for p in sequences.values()) > 0.8 * sum(r.length for r in found) / 256
    assert packing.pack(docs.limit(0), model).isEmpty()


def test_ids_between_tasks_take_two_bytes(spark, model, monkeypatch):
    kept = []
    monkeypatch.setattr(packing, "stored", lambda rows: kept.append(rows) or rows)
    packing.pack(spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id bigint, text string"), model)
    rows = kept[0].filter("ids is not null").collect()
    plain = Tokenizer.from_str(model)
    due = [[*plain.encode("one two three").ids, 1], [1]]
    assert [np.frombuffer(r.ids, "<u2").tolist() for r in sorted(rows, key=lambda r: r.doc_id)] == due


def test_like_documents_share_a_sequence(spark, model):
    draw = random.Random(3)
    words = {t: [f"{a}{b}{t}" for a in ("kor", "lim", "sna", "vep") for b in ("ta", "du", "mo")] for t in "xyz"}
    rows = [(i, " ".join(draw.choice(words["xyz"[i % 3]]) for _ in range(20))) for i in range(240)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id bigint, text string"), model, window=512).collect()
    topics = defaultdict(lambda: defaultdict(int))
    for r in found:
        topics[r.sequence_id][r.doc_id % 3] += r.length
    assert sum(max(t.values()) for t in topics.values()) > 0.8 * sum(r.length for r in found)
