"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Vectors become whole numbers. Their inner products are worked out exactly with fast floating-point
matrix products: components are taken modulo several small primes, whose products stay within what
a 32-bit float holds exactly, and the Chinese remainder theorem gives the whole score back. Anchors
meet all rows block by block; each block keeps the best rows only, and these meet again by anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import reliable_checkpoint

SCALE = 256
#: Rows in a block, anchors in a block, and anchors whose scores are worked out at once.
ROWS = 1 << 13
ANCHORS = 1 << 14
AT_ONCE = 256
EXACT = 1 << 24


def primes(width: int, bound: int) -> list[int]:
    """The largest primes that float products of ``width`` components allow, until their product
    tells all whole numbers from -bound to bound apart."""
    n, found, product = 2 * int((EXACT / max(width, 1)) ** 0.5), [], 1
    while product <= 2 * bound:
        while n > 2 and (n % 2 == 0 or any(n % k == 0 for k in range(3, int(n**0.5) + 1, 2))):
            n -= 1
        if n < 3 or product * n >= 1 << 62:
            raise ValueError("the vectors' components are too large or too many")
        found.append(n)
        product *= n
        n -= 1
    return found


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    rest = x % prime
    return rest - prime * (rest > prime // 2)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    most = lambda x: int(np.abs(x).max()) if x.size else 0
    total, product = np.zeros((len(a), len(b)), np.int64), 1
    for prime in primes(a.shape[1], a.shape[1] * most(a) * most(b)):
        left, right = (_centred(x, prime).astype(np.float32) for x in (a, b))
        rest = (left @ right.T).astype(np.int64)
        rest -= total
        rest %= prime
        if product > 1:
            rest *= pow(product, -1, prime)
            rest %= prime
        total += product * rest
        product *= prime
    return np.where(total > product // 2, total - product, total)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and whole-number components of the rows that take part.

    Left out are rows with a null in vec_id, label or vector, an empty vector, or a component that
    is null or not finite. All other vectors must have one length.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fine)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("bigint"))
    return rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), whole.alias("q"))


def _matrix(rows: pa.Table) -> np.ndarray:
    lists = rows.column("q").combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def _by_blocks(rows: DataFrame, anchors: DataFrame, pick, kind: str) -> DataFrame:
    """What ``pick`` takes from each block of rows for each block of anchors.

    ``pick`` gets some anchors as a table, the block's rows by vec_id (ids and labels) and the
    scores, an anchor to a line, and returns a list of tuples.
    """
    counts = [max(1, -(-frame.count() // most)) for frame, most in ((rows, ROWS), (anchors, ANCHORS))]
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumns({"ab": part(counts[1]), "rb": every(counts[0])})
    right = rows.withColumns({"rb": part(counts[0]), "ab": every(counts[1])})
    names = [field.split()[0] for field in kind.split(", ")]

    def compare(some: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and block.num_rows:
            block = block.sort_by("vec_id")
            ids, labels, vectors = block.column("vec_id").to_numpy(), block.column("label").to_numpy(), _matrix(block)
            for at in range(0, some.num_rows, AT_ONCE):
                now = some.slice(at, AT_ONCE)
                found.extend(pick(now, ids, labels, scores(_matrix(now), vectors)))
        columns = zip(*found) if found else [[] for _ in names]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    return left.groupBy("rb", "ab").cogroup(right.groupBy("rb", "ab")).applyInArrow(compare, kind)


def _best(found: DataFrame, by: list[str], score: str, ties: str, most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), ties)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive, the first rows of other labels whose score lies in a window.

    Anchors are the rows whose vec_id is divisible by ``every``; an anchor's positives are the other
    rows of its label with the highest scores. A negative's score lies between ``low`` and ``high``
    per cent of the positive's. Higher scores come first, then smaller ids. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows that repeat a
    vec_id count one by one, and none of them as another row than its anchor.
    """
    rows = reliable_checkpoint(usable(vectors))
    anchors = rows.filter(F.col("vec_id") % every == 0)

    def own_kind(some, ids, labels, found):
        picked = []
        for anchor, label, line in zip(some.column("vec_id").to_pylist(), some.column("label").to_pylist(), found):
            like = np.flatnonzero((labels == label) & (ids != anchor))
            like = like[np.argsort(-line[like], kind="stable")[:positives]]
            picked.extend((anchor, i, s) for i, s in zip(ids[like].tolist(), line[like].tolist()))
        return picked

    near = _by_blocks(rows, anchors, own_kind, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = reliable_checkpoint(_best(near, ["anchor_id"], "positive_score", "positive_id", positives))
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near"))
    windows = windows.select("anchor_id", F.col("near.positive_id").alias("ids"), F.col("near.positive_score").alias("tops"))

    def in_window(some, ids, labels, found):
        picked = []
        lines = zip(*(some.column(c).to_pylist() for c in ("vec_id", "label", "ids", "tops")), found)
        for anchor, label, with_ids, tops, line in lines:
            other = np.flatnonzero(labels != label)
            other = other[np.argsort(-line[other], kind="stable")]
            falling = -line[other]
            for positive, top in zip(with_ids, tops):
                first = np.searchsorted(falling, -(high * top // 100))
                last = np.searchsorted(falling, -(-(-low * top // 100)), side="right")
                hits = other[first : min(last, first + negatives)]
                picked.extend((anchor, positive, top, i, s) for i, s in zip(ids[hits].tolist(), line[hits].tolist()))
        return picked

    asked = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    kind = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = _by_blocks(rows, reliable_checkpoint(asked), in_window, kind)
    found = _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
