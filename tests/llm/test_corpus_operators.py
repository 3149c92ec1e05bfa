"""Corpus operators on small invented texts, odd rows included, against plain Python versions."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm import decontamination, exact_dedup, language_models, mixing, near_dedup, personal_data, quality, sharding, token_files, toxicity
from faultline.llm.tokenizing import PieceEncoder, default_tokenizer_file
from faultline.session import work_folder

SCHEMA = "doc_id bigint, text string, source string"


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "un", "sa"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    near = prose(1, 200).split()
    near[100] = "changed"
    texts = [prose(1, 200), " ".join(near), prose(2), prose(2), prose(2).upper(), None, "", " \n\t ", "x", prose(3, 30_000), "a  b\n\n c"]
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 4}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files_round_trip(spark, docs, empty):
    with open(default_tokenizer_file()) as file:
        model = file.read()
    encoder = PieceEncoder(model)
    for rows in (docs, empty):
        path = work_folder(spark, "test_tokens")
        token_files.write_token_files(rows, path, model, metadata=("source",))
        found = sorted(tuple(r) for r in token_files.token_ranges(spark, path).collect())
        start, expected = 0, []
        for i, text in sorted((r.doc_id, r.text or "") for r in rows.collect()):
            ids = encoder._encode_whole([text])[0] + b"\x02\0\0\0"
            expected.append((i, start, len(ids) // 4, zlib.crc32(ids)))
            start += len(ids) // 4
        assert found == expected


def test_encoding_in_parts_equals_the_library():
    with open(default_tokenizer_file()) as file:
        encoder = PieceEncoder(file.read(), keep=30)
    plain = Tokenizer.from_file(default_tokenizer_file())
    draw = random.Random(5)
    for _ in range(300):
        text = "".join(draw.choice([" ", " ", "\n", "\t", "ab", "don't", ",", ".", "é", "7", " ", "漢", "<|endoftext|>"]) for _ in range(20))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_encoder_forgets_rare_parts_within_a_call():
    with open(default_tokenizer_file()) as file:
        encoder = PieceEncoder(file.read(), keep=100)
    encoder.encode([" ".join(f"word{i}" for i in range(1_000))])
    assert len(encoder.parts) <= 100


def test_losses_of_a_slice_take_little_memory():
    words = np.random.default_rng(1).integers(0, 20_000, (1_000, 1_000))
    docs = pa.table({"doc_id": range(1_000), "text": [" ".join(f"w{x}" for x in row) for row in words.tolist()]})
    target = pa.table({"target_id": range(0, 1_000, 2)})
    counts = language_models._count(docs, target, 0, 2)
    sums = pa.concat_tables([language_models._add_up(counts.slice(i, 1)) for i in range(4)])
    totals = tuple(sum(sums[name].to_pylist()[:2]) for name in language_models._TOTALS)
    chosen = language_models._is_target(docs, target)
    tracemalloc.start()
    sizes, means = language_models._mean_losses(docs["text"], chosen, sums, totals)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(len(mean) == 1_000 for mean in means) and peak < 120 * sizes.sum()


def test_mix_meets_targets(spark, docs, empty):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5)).alias("source"), (F.col("id") % 97).alias("size"))
    mixed = mixing.mix(many)
    sums = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"), F.max("copies").alias("most"))
    rows = sums.collect()
    assert all(abs(r.taken - r.target) < 0.01 * r.target + 100 and r.most <= 2 and r.target <= 2 * r["size"] for r in rows)
    assert abs(sum(r.target for r in rows) - 1.5 * sum(r["size"] for r in rows)) < 1e-3
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(empty).isEmpty()


def test_new_shard_takes_only_into_itself(spark, docs, empty):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("clash").alias("shard"))
    both = sharding.with_slot(sharding.with_shard(rows, [1.0, 2.0, 1.0, 0.0])).withColumn("more", sharding.shard_of([F.col("doc_id")], [1.0, 2.0, 1.0, 0.0, 1.0]))
    found = both.collect()
    assert all(r.more in (r.shard, 4) for r in found)
    for shard, share in ((0, 0.25), (1, 0.5), (2, 0.25)):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 5000 - share) < 0.03
    assert sharding.with_slot(sharding.with_shard(docs, [1.0])).count() == docs.count()
    assert sharding.with_shard(empty, [1.0]).isEmpty()


def test_passages_with_edits_are_found(spark, docs, empty):
    items = [(i, prose(50 + i, 15 + 5 * i)) for i in range(8)] + [(90, None), (91, "")]
    rows = []
    for i, text in items[:8]:
        words = text.split()
        words[len(words) // 2] = "edited"
        rows.append((100 + i, f"{prose(200 + i)} {' '.join(words).upper()}. {prose(300 + i)}", "s"))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_passages(docs.union(spark.createDataFrame(rows, SCHEMA)), benchmark).collect()
    assert sorted((r.doc_id - 100, r.item_id, r.edits) for r in found) == [(i, i, 1) for i in range(8)]
    assert decontamination.find_passages(empty, benchmark).isEmpty()
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


@pytest.mark.parametrize("length", [*range(10, 31), 40, 60, 100])
def test_items_of_any_length_are_found_with_a_fifth_changed(length):
    draw = np.random.default_rng(length)
    items = decontamination.Items([(i, " ".join(f"w{x}" for x in draw.integers(0, 10**9, length))) for i in range(100)])
    found = 0
    for number, (_, item) in enumerate(items.items):
        text = draw.integers(1, 2**63, length + 84).astype(np.uint64)
        text[30 : 30 + length] = item
        changed = 30 + draw.choice(length, length // 5, replace=False)
        text[changed] = draw.integers(1, 2**63, len(changed)).astype(np.uint64)
        found += number in {n for n, _ in items.candidates(text, length + 60)}
    assert found >= 90


def test_passages_equal_those_of_a_search_of_every_place(spark):
    """Words changed, dropped and inserted; the search by walks finds what the exact one finds."""
    draw = random.Random(8)
    items = [(i, prose(700 + i, draw.randint(12, 40))) for i in range(30)]
    rows = []
    for i, text in items:
        words = text.split()
        for _ in range(i % 5):
            at = draw.randrange(len(words))
            words[at : at + draw.randint(0, 1)] = draw.choice([[], ["inserted"], ["other"]])
        rows.append((i, f"{prose(800 + i, 50)} {' '.join(words)} {prose(900 + i, 50)}", "s"))
    word = lambda text: pd.util.hash_array(np.array(text.split(), dtype=object), categorize=False)
    best = {(i, n): decontamination.fewest_edits(word(item), word(text))[0] for i, text, _ in rows for n, item in items}
    due = {k: v for k, v in best.items() if v <= 0.2 * len(items[k[1]][1].split())}
    found = decontamination.find_passages(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    found = {(r.doc_id, r.item_id): r.edits for r in found}
    assert set(found) <= set(due) and len(found) >= 0.95 * len(due) and len(due) >= 20
    assert all(found[k] == due[k] for k in found)


def test_fewest_edits_matches_plain_distance():
    draw = np.random.default_rng(3)
    for _ in range(100):
        item, text = draw.integers(0, 4, 6).astype(np.uint64), draw.integers(0, 4, 12).astype(np.uint64)
        row = [0] * 13
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.fewest_edits(item, text)[0] == min(row)


def test_language_models_prefer_the_target(spark, docs, empty):
    rows = [(i, ("red green blue " if i % 2 else "one two three ") * 20, "s") for i in range(40)]
    target = spark.createDataFrame([(i,) for i in range(1, 20, 2)], "doc_id bigint")
    scores = {r.doc_id: r.score for r in language_models.score(spark.createDataFrame(rows, SCHEMA), target).collect()}
    assert max(s for i, s in scores.items() if i % 2) < min(s for i, s in scores.items() if not i % 2)
    assert language_models.score(docs, target).count() == docs.count() and language_models.score(empty, target).isEmpty()


def test_language_models_know_rare_words(spark):
    # Half the texts hold 3,000 frequent words and then words of one of two sets that are rarer than all of those.
    frequent = [(i, " ".join(f"common{j}" for j in range(3000)), "s") for i in range(30)]
    rare = [(100 + i, "common1 " + " ".join(f"{'left' if i % 2 else 'right'}{j}" for j in range(i % 3, 40)), "s") for i in range(20)]
    target = spark.createDataFrame([(i,) for i in range(101, 111, 2)], "doc_id bigint")
    scores = {r.doc_id: r.score for r in language_models.score(spark.createDataFrame(frequent + rare, SCHEMA), target).collect()}
    assert max(scores[i] for i in range(111, 120, 2)) < min(scores[i] for i in range(100, 120, 2)) - 0.5


def test_language_models_match_plain_counts(spark, docs, monkeypatch):
    monkeypatch.setattr(language_models, "SLICE", 20_000)
    rows = [(r.doc_id, ["", *(r.text or "").lower().split()]) for r in docs.collect()]
    target, prior = {0, 2, 9}, language_models.PRIOR
    found = {r.doc_id: r for r in language_models.score(docs, spark.createDataFrame([(i,) for i in target], "doc_id bigint")).collect()}
    distinct = len({w for _, words in rows for w in words})
    for i, words in rows:
        others = [[w for j, w in rows if j != i and (j in target or not only)] for only in (True, False)]
        totals = [sum(map(len, texts)) for texts in others]
        for texts, total, loss in zip(others, totals, (found[i].target_loss, found[i].corpus_loss)):
            single = Counter(w for t in texts for w in t)
            pairs = Counter(p for t in texts for p in zip(t, [*t[1:], ""]))
            share = total / totals[1]
            chance = lambda a, b: (pairs[a, b] + prior * share * (single[b] + share) / (total + share * distinct)) / (single[a] + prior * share)
            expected = [-np.log(chance(a, b)) for a, b in zip(words, words[1:])]
            assert loss is None if not expected else loss == pytest.approx(np.mean(expected))


def test_places_leave_other_columns_alone(spark):
    rows = [(i, i % 2, f"a{i}", f"b{i}", f"c{i}", f"d{i}") for i in range(20)]
    names = ["doc_id", "shard", "_group", "_start", "_by_order", "__by_Bucket"]
    slots = sharding.with_slot(spark.createDataFrame(rows, names))
    assert slots.columns == [*names, "slot"]
    found = slots.collect()
    assert sorted(tuple(r)[:-1] for r in found) == rows
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(2) for i in range(10)]


def test_language_models_send_no_empty_rows():
    texts = pa.table({"doc_id": [1, 2], "text": ["one two three", "two"]})
    counts = language_models._count(texts, pa.table({"target_id": [2]}), 0, 1_000_000)
    # Three words and the edge; four pairs in the first text and two in the second.
    assert counts.filter(pc.equal(counts["kind"], 0)).num_rows == 4 and counts.num_rows == 4 + 6


def test_personal_data(spark, docs, empty):
    # Addresses and numbers made up for the test.
    text = "é mail a.b@c.de_x@y.org 1.2.3.4.5 300.1.1.1 card 4111 1111 1111 1111 +49 (30) 1234567 DE89 3704 0044 0532 0130 00 4111111111111112"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, "7" * 200_000 + "@" * 50_000)], "doc_id bigint, text string"))
    spans = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.personal_data] for r in found.collect()}
    expected = [("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("phone", "+49 (30) 1234567")]
    assert [s for s in spans[1] if s[0] in ("email", "ip", "phone")] == expected
    assert ("iban", "DE89 3704 0044 0532 0130 00") in spans[1] and spans[2] == []
    assert personal_data.find_personal_data(docs).count() == docs.count() and personal_data.find_personal_data(empty).isEmpty()


def test_account_numbers_end_before_the_next_word(spark):
    # Numbers made up for the test.
    text = "BE68 5390 0754 7034 BIC GKCC, AT61 1904 3002 3457 3201 2024"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert [text[s.start : s.end] for s in row.personal_data if s.kind == "iban"] == ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201"]


def test_context_words_hold_for_a_list_of_numbers(spark):
    # Numbers made up for the test.
    text = "tel. 030 1234567, 040 7654321"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert [text[s.start : s.end] for s in row.personal_data if s.kind == "local_phone"] == ["030 1234567", "040 7654321"]


def labelled(n, mark):
    draw = random.Random(9)
    labels = np.array([i % 3 == 0 for i in range(n)]).astype(int)
    return pa.array([prose(1000 + i) + (f" {draw.choice(mark)} {draw.choice(mark)}" if y else "") for i, y in enumerate(labels)]), labels


def test_quality_on_held_out_texts(spark, docs, empty):
    texts, labels = labelled(300, ["###!", "| X9"])
    ends, numbers = quality.indicators(texts)
    model = quality.fit(ends[:201], numbers[: ends[200]], labels[:200])
    assert np.mean((model.scores(*quality.indicators(texts[200:])) >= 0.5) == labels[200:]) > 0.95
    scores = [r.score for r in quality.score(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores) and quality.score(empty, model).isEmpty()


def test_toxicity_on_held_out_texts(spark, docs, empty):
    texts, labels = labelled(600, ["grubbish", "snorfel"])  # insults made up for the test
    model = toxicity.fit(*toxicity.prepared(texts[:450]), labels[:450])
    rows = spark.createDataFrame([(i, texts[i].as_py(), "s") for i in range(450, 600)], SCHEMA)
    found = {r.doc_id: r for r in toxicity.score(rows, model).collect()}
    assert np.mean([(found[i].toxicity >= 0.3) == labels[i] for i in found]) > 0.97
    spans = [texts[i].as_py()[s.start : s.end] for i in found for s in found[i].toxic_spans]
    assert spans and all(re.search("grubbish|snorfel", s) for s in spans)
    assert toxicity.score(docs, model).count() == docs.count() and toxicity.score(empty, model).isEmpty()


def test_toxicity_fit_in_a_task_equals_a_local_one(spark, empty):
    texts, labels = labelled(200, ["grubbish", "snorfel"])  # insults made up for the test
    sample = spark.createDataFrame([(t.as_py(), int(y)) for t, y in zip(texts, labels)], "text string, label int")
    both = [toxicity.fit_on(sample.repartition(n, "text")) for n in (1, 4)]
    assert all((a == b).all() for a, b in zip(toxicity.astuple(both[0]), toxicity.astuple(both[1])))
    assert np.allclose(both[0].line, toxicity.fit(*toxicity.prepared(texts), labels).line, atol=0.3)
    nothing = toxicity.fit_on(sample.limit(0))
    assert all(r.toxicity < 0.3 for r in toxicity.score(sample.limit(5), nothing).collect())


def test_words_of_long_texts_get_the_chances_of_one_chain():
    draw = np.random.default_rng(4)
    model = toxicity.ToxicityModel(np.zeros(1), np.array([-2.0, -1.0, -0.5]), np.zeros(4))
    enter, leave, stay = np.exp(model.steps)
    step = np.array([[1, enter], [leave, stay]])
    sizes = [1, 127, 128, 129, 0, 700]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    leans = draw.normal(0, 2, bounds[-1])
    found = model.marginals(bounds, leans)
    for a, b in zip(bounds[:-1], bounds[1:]):
        push = [np.array([1, np.exp(x)]) for x in leans[a:b]]
        ahead, back = [np.array([1.0, 0.0])], [step[:, 0]]
        for x in push:
            new = (ahead[-1] @ step) * x
            ahead.append(new / new.sum())
        for x in push[:0:-1]:
            new = step @ (x * back[-1])
            back.append(new / new.sum())
        both = [f * g for f, g in zip(ahead[1:], back[::-1])]
        assert np.allclose(found[a:b], [x[1] / x.sum() for x in both])


def test_exact_duplicates_even_if_digests_collide(spark, docs):
    path = work_folder(spark, "test_docs")
    docs.write.parquet(path)
    texts = {r.doc_id: (r.text or "").lower() for r in docs.collect()}
    for digest in (exact_dedup.sha256, lambda text: F.length(text).cast("string")):
        for r in exact_dedup.deduplicate(spark, path, digest=digest).collect():
            same = [i for i, t in texts.items() if t == texts[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))


def test_near_duplicates(spark, docs, empty):
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9, 10: 10}
    assert near_dedup.near_duplicates(empty).isEmpty()
    assert sorted(r.doc_id for r in near_dedup.keep_one(docs).collect()) == [0, 2, 5, 8, 9, 10]


def test_near_copies_among_many_texts_with_one_passage(spark):
    """Every text holds the same passage; groups equal those of a comparison of all pairs."""
    passage, texts = prose(7, 120), []
    for i in range(150):
        texts.append(f"{passage} {prose(2000 + i, 70)}")
        if i % 5 == 0:
            texts.append(f"{texts[-1]} {prose(5000 + i, 12)}")
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    weights = near_dedup.run_weights(rows)
    ends, numbers, _ = near_dedup.runs(pa.array(texts))
    sets = [numbers[a:b] for a, b in zip(ends[:-1], ends[1:])]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_dedup.similarity(sets[a], sets[b], weights) >= 0.8 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(rows).collect()}
    assert [found[i] for i in range(len(texts))] == root and len(set(root)) == 150


def test_similarity_of_draws_follows_weighted_jaccard():
    words = [f"w{i}" for i in range(400)]
    texts = pa.array([" ".join(words[:300]), " ".join(words[60:360])])
    ends, numbers, _ = near_dedup.runs(texts)
    weights = np.ones(near_dedup.WIDTH, np.float32)
    weights[numbers[::3] % near_dedup.WIDTH] = 2.5
    drawn = near_dedup.draws(ends, numbers, weights)
    exact = near_dedup.similarity(np.sort(numbers[: ends[1]]), np.sort(numbers[ends[1] :]), weights)
    assert abs(np.mean(drawn[0] == drawn[1]) - exact) < 0.25


def test_environment_names_the_tokenizer():
    assert os.path.exists(default_tokenizer_file())
