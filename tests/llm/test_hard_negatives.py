"""Exact scores and hard negatives against plain Python versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, q string"


@pytest.mark.parametrize("width, most", [(1, 1), (64, 200), (64, 10**6), (4096, 127), (300, 10**5)])
def test_scores_are_exact(width, most):
    draw = np.random.default_rng(width)
    a, b = draw.integers(-most, most + 1, (7, width)), draw.integers(-most, most + 1, (9, width))
    a[0], b[0], b[1] = most, most, -most
    assert (hard_negatives.scores(a, b) == a @ b.T).all()


def test_too_large_components_are_refused():
    with pytest.raises(ValueError):
        hard_negatives.scores(np.full((1, 64), 2**31), np.full((1, 64), 2**31))


def plain(rows, every, positives, negatives):
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], y) for i, v, y in rows]
    out = set()
    for anchor, v, y in rows:
        if anchor % every == 0:
            near = sorted((-sum(map(int.__mul__, v, w)), i, z) for i, w, z in rows if i != anchor)
            for top, positive, _ in [x for x in near if x[2] == y][:positives]:
                hits = [x for x in near if x[2] != y and 30 * -top <= 100 * -x[0] <= 90 * -top][:negatives]
                out |= {(anchor, positive, n, i, -top, -s) for n, (s, i, _) in enumerate(hits, 1)}
    return out


def test_negatives_equal_a_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 9)
    draw = np.random.default_rng(2)
    # Few different components, so that many scores tie.
    rows = [(i, (draw.integers(-2, 4, 6) / 8).tolist(), int(i % 3)) for i in range(150)]
    odd = [(150, None, 1), (160, [0.5, None, 0.0, 0.0, 0.0, 0.0], 1), (170, [float("nan")] * 6, 1), (180, [0.5] * 6, None), (190, [], 1), (200, [float("inf")] * 6, 0)]
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, *odd]], SCHEMA).repartition(3)
    found = [tuple(r) for r in hard_negatives.mine(table, every=10, positives=3, negatives=4).collect()]
    assert set(found) == plain(rows, 10, 3, 4) and len(found) == len(set(found)) > 50
    assert hard_negatives.mine(table.limit(0)).isEmpty()
    assert hard_negatives.mine(table.filter(F.col("vec_id") == 0)).isEmpty()
