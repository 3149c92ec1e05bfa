"""Hash trees against a plain recursive version."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import merkle
from faultline.session import work_folder

H = lambda text: sha256(text.encode()).hexdigest()


def plain_tree(level):
    """The root, and each leaf's siblings on the way to it."""
    at, siblings = list(range(len(level))), [""] * len(level)
    while len(level) > 1:
        siblings = [s + "".join(x for j, x in enumerate(level) if j // 16 == i // 16 and j != i) for s, i in zip(siblings, at)]
        level, at = [H("".join(level[i : i + 16])) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_addresses_fill_a_block_and_keep_subtrees_together(levels):
    found = [merkle.address(d, np.arange(16**d), levels) for d in range(levels)]
    assert sorted(np.concatenate(found).tolist()) == list(range(merkle.size(levels)))
    if levels == 4:
        lower = np.concatenate([found[2][:16], found[3][:256]])  # under the root's first child
        assert sorted(found[2][:1].tolist() + found[3][:16].tolist()) == list(range(17, 34)) and lower.max() == 17 * 17 - 1


def test_audit_equals_plain_trees(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "SPAN", 16)
    rows = [(i, "hot" if i < 300 else None if i < 317 else f"s{i}é", f"Text {i}" if i % 7 else None) for i in range(330)]
    docs = spark.createDataFrame([*rows, (5, "hot", "Text 5")], "doc_id bigint, source string, text string").repartition(5)
    columns = [F.col("doc_id"), F.col("source"), F.col("text")]
    now = merkle.record_digest([*columns[:2], F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))])
    records = docs.select("doc_id", "source", merkle.record_digest(columns).alias("leaf"), now.alias("now"))
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, source, text in sorted([*rows, (5, "hot", "Text 5")], key=lambda r: r[0]):
        groups[source].append((i, H(part(i) + part(source) + part(text))))
    names = sorted(groups, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = {s: plain_tree([leaf for _, leaf in groups[s]]) for s in names}
    root, tops = plain_tree([trees[s][0] for s in names])
    due = sorted((i, leaf, trees[s][0], root, H(own + top)) for s, top in zip(names, tops) for (i, leaf), own in zip(groups[s], trees[s][1]))
    path = work_folder(spark, "test_manifest")
    found = merkle.audit(records, path).collect()
    assert sorted(tuple(r)[:5] for r in found) == due
    assert all(r.verified == (r.doc_id % 5 != 0 or r.doc_id % 7 == 0) == (r.folded_root == root) for r in found)
    assert merkle.manifest(spark, path).count() == 19 + 1 + 13 + 2 + 2 + 1


def test_audit_of_no_and_of_one_record(spark):
    one = spark.createDataFrame([(1, None, H("a"), H("a"))], "doc_id bigint, source string, leaf string, now string")
    row = merkle.audit(one, work_folder(spark, "test_manifest")).first()
    assert row.root == row.subroot == row.leaf == row.folded_root == H("a") and row.proof_sha256 == H("")
    assert merkle.audit(one.limit(0), work_folder(spark, "test_manifest")).isEmpty()
