"""Near duplicates by weighted similarity of five-word runs.

Runs of five words are weighted by how few documents have them, and consistent weighted sampling
draws a few from each document so that two documents draw the same one as often as their weighted
Jaccard similarity says. Documents that agree on all draws of a band are compared exactly.

Equal texts are compared once. In a band of up to LEADERS + 1 documents every pair is compared. In a
larger one, each is first compared with the one that a hash puts first, which joins most copies of one
text. Where texts of such a band still fall into parts, every pair between two parts is compared: the
band is cut into blocks, and a task works out all similarities of two blocks as a product of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.checkpoints import forget
from faultline.llm.components import connected
from faultline.llm.words import coded_words, hashes, mixed, plain, slices
from faultline.session import reliable_checkpoint

RUN = 5
BANDS = 10
DRAWS = 4
LEADERS = 8
#: Texts of a large band that are compared at once with as many others, and runs taken at a time.
BLOCK = 2048
#: Numbers that runs are counted under, and the share of documents up to which a run is rare.
WIDTH = 1 << 18
RARE = 0.1
_BLOCK = 1 << 12


def runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of five words of each text as 32-bit numbers: bounds, numbers, which are first ones.

    A run that a text repeats gets another number each time, so sets of numbers stand for counted
    runs. A text of fewer words is one run; a text without words has none.
    """
    bounds, codes, words = coded_words(texts)
    if not len(codes):
        return bounds, np.zeros(0, np.uint32), np.zeros(0, bool)
    word = hashes(plain(words))[codes]
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, np.maximum(sizes - RUN + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    doc = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - bounds[:-1], counts)
    padded = np.concatenate([word, np.zeros(RUN, np.uint64)])
    key = np.zeros(len(at), np.uint64)
    last = np.repeat(bounds[1:], counts)
    short = np.repeat(sizes < RUN, counts)
    for k in range(RUN):
        part = padded[at + k]
        if short.any():
            part = np.where(short & (at + k >= last), np.uint64(0), part)
        key = key * np.uint64(0x9E3779B97F4A7C15) + part + np.uint64(1)
    key = mixed(key) >> np.uint64(32)
    order = np.argsort((doc.astype(np.uint64) << np.uint64(32)) | key)
    ranked, of = key[order], doc[order]
    again = np.zeros(len(key), dtype=bool)
    again[1:] = (ranked[1:] == ranked[:-1]) & (of[1:] == of[:-1])
    if again.any():
        place = np.arange(len(key))
        nth = place - np.maximum.accumulate(np.where(again, 0, place))
        ranked = np.where(again, mixed(ranked + (nth.astype(np.uint64) << np.uint64(32))) >> np.uint64(32), ranked)
    return ends, ranked.astype(np.uint32), ~again


def run_weights(docs: DataFrame) -> np.ndarray:
    """The weight of each run by its number modulo WIDTH, from all documents.

    Runs found in up to a share RARE of the documents weigh most, 1 - ln(RARE); one that all have
    weighs 1. Runs that share a number are counted together, which matters little: each number has
    some thousandths of what counts as frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros(WIDTH, dtype=np.int64), 0
        for batch in slices(batches, 0):
            _, numbers, first = runs(batch.column(0))
            sums += np.bincount(numbers[first] % WIDTH, minlength=WIDTH)
            n += len(batch)
        if n:
            blocks = [sums[i : i + _BLOCK].astype("<i8").tobytes() for i in range(0, WIDTH, _BLOCK)]
            columns = [pa.array(range(len(blocks)), pa.int32()), pa.array([n] * len(blocks), pa.int64()), pa.array(blocks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "docs", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, n, sums = None, 0, np.zeros(_BLOCK, dtype=np.int64)
        for batch in batches:
            for i, docs, counts in zip(*(c.to_pylist() for c in batch.columns)):
                block, n = i, n + docs
                sums += np.frombuffer(counts, "<i8")
        columns = [pa.array([block], pa.int32()), pa.array([n], pa.int64()), pa.array([sums.tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["block", "docs", "counts"])

    kind = "block int, docs bigint, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).groupBy("block").applyInArrow(add, kind).toArrow()
    if not len(rows):
        return np.ones(WIDTH, dtype=np.float32)
    rows = rows.sort_by("block")
    n = max(1, rows.column("docs")[0].as_py())
    seen = np.frombuffer(b"".join(rows.column("counts").to_pylist()), "<i8")
    return (1 + np.log(n / np.clip(seen, RARE * n, n))).astype(np.float32)


def draws(ends: np.ndarray, numbers: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """BANDS * DRAWS weighted draws for each text with runs, by improved consistent sampling."""
    full = np.flatnonzero(np.diff(ends))
    out = np.zeros((len(ends) - 1, BANDS * DRAWS), dtype=np.uint64)
    if not len(full):
        return out
    log_weight = np.log(weights[numbers % WIDTH])
    base = mixed(numbers.astype(np.uint64))
    place = np.arange(len(numbers), dtype=np.int64)
    rank = np.empty(len(numbers), dtype=np.int64)
    level = np.empty(len(numbers), dtype=np.float32)
    for k in range(BANDS * DRAWS):
        turn = np.uint64((0x9E3779B97F4A7C15 * (2 * k + 1)) % 2**64)
        for i in range(0, len(numbers), 1 << 15):
            some = slice(i, i + (1 << 15))
            x = base[some] * turn
            x ^= x >> np.uint64(31)
            x *= np.uint64(0xD6E8FEB86659FD93)
            x ^= x >> np.uint64(32)
            unit = (x.view(np.uint16).reshape(-1, 4).astype(np.float32) + np.float32(0.5)) * np.float32(2**-16)
            r = -np.log(unit[:, 0] * unit[:, 1])
            fine = mixed(x).view(np.uint32).reshape(-1, 2).astype(np.float32) * np.float32(2**-32) + np.float32(1e-10)
            c = np.log(-np.log(fine[:, 0] * unit[:, 2]))
            t = np.floor(log_weight[some] / r + unit[:, 3])
            bits = (c - r * (t - unit[:, 3] + 1)).view(np.int32).astype(np.int64)
            rank[some] = (np.where(bits < 0, bits ^ 0x7FFFFFFF, bits) << 32) | place[some]
            level[some] = t
        best = np.minimum.reduceat(rank, ends[:-1][full]) & 0xFFFFFFFF
        out[full, k] = mixed(base[best] + level[best].astype(np.int64).astype(np.uint64))
    return out


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, profile (equal for equal counted runs), total weight and the hash of each band, for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            ends, numbers, _ = runs(batch.column(1))
            drawn = draws(ends, numbers, shared.value)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(numbers.astype(np.uint64) + np.uint64(1)))])
            profile = sums[ends[1:]] - sums[ends[:-1]]
            heavy = np.concatenate([[0.0], np.cumsum(shared.value[numbers % WIDTH], dtype=np.float64)])
            weight = pa.array(heavy[ends[1:]] - heavy[ends[:-1]])
            bands = np.zeros((len(drawn), BANDS), dtype=np.uint64)
            for k in range(DRAWS):
                bands = mixed(bands * np.uint64(31) + drawn[:, k::DRAWS] + np.arange(BANDS, dtype=np.uint64))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(profile.view(np.int64)), weight, lists], ["doc_id", "profile", "weight", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, "doc_id bigint, profile bigint, weight double, bands array<bigint>")


def similarity(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted sets of runs."""
    both = weights[np.intersect1d(a, b, assume_unique=True) % WIDTH].sum(dtype=np.float64)
    total = weights[a % WIDTH].sum(dtype=np.float64) + weights[b % WIDTH].sum(dtype=np.float64) - both
    return both / total if total else 1.0


def _leader_pairs(members: DataFrame, turn: int, most: int, least: float) -> DataFrame:
    """Pairs of each member of a band's group with the group's first ``most`` by hash, or fewer
    where a column of that name says so.

    ``members`` has band, node, root and weight. Pairs that share a root are left out, and those whose
    weights differ so much that their similarity must be below ``least``. The first ones are picked
    within small parts of a group before the whole group, so no task sorts a large group. What a node is compared with is put together over its bands before the pairs are made, so a pair
    that shares several bands comes up once.
    """
    order = F.xxhash64("node", F.lit(turn))
    own = F.col("most") if "most" in members.columns else F.lit(most)
    ranked = members.select("band", "node", "root", "weight", own.alias("most"), order.alias("h"), F.pmod(F.hash("node"), F.lit(64)).alias("part"))
    first = ranked
    for by in (("band", "part"), ("band",)):
        first = first.withColumn("n", F.row_number().over(Window.partitionBy(*by).orderBy("h", "node"))).filter((F.col("n") <= most) & (F.col("n") <= F.col("most"))).drop("n")
    leaders = first.groupBy("band").agg(F.collect_list(F.struct("h", "node", "root", "weight")).alias("leaders"))
    near = lambda x: F.least(x["weight"], "weight") >= F.greatest(x["weight"], "weight") * (least - 0.001)
    other = F.filter("leaders", lambda x: (x["root"] != F.col("root")) & near(x) & (F.struct(x["h"], x["node"]) < F.struct("h", "node")))
    found = ranked.join(leaders, "band").select("node", F.transform(other, lambda x: x["node"]).alias("with")).filter(F.size("with") > 0)
    found = found.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("with"))).alias("with"))
    return found.select(F.col("node").alias("a"), F.explode("with").alias("b"))


def _run_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and runs, the sorted numbers of its runs, for the texts in ``nodes``, which may repeat."""
    wanted = nodes.distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            ends, numbers, _ = runs(batch.column(1))
            sets = [np.unique(numbers[a:b]).astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "runs"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text").join(wanted, "node", "left_semi")
    return reliable_checkpoint(texts.mapInArrow(pack, "node bigint, runs binary").dropDuplicates(["node"]))


def _similar(pairs: DataFrame, sets: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The pairs whose sets of runs are at least that similar."""
    shared = pairs.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [[np.frombuffer(x, "<u4") for x in batch.column(i).to_pylist()] for i in (2, 3)]
            keep = pa.array([similarity(a, b, shared.value) >= least for a, b in zip(*both)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    of = lambda end: sets.select(F.col("node").alias(end), F.col("runs").alias(f"runs_{end}"))
    rows = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "runs_a", "runs_b")
    return reliable_checkpoint(rows.mapInArrow(compare, "a bigint, b bigint"))


def _parted(members: DataFrame) -> DataFrame:
    """The members of bands whose texts have more than one root."""
    split = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    return members.join(split.select("band"), "band", "left_semi")


def _block_pairs(members: DataFrame, least: float) -> DataFrame:
    """The members of each band with every pair of blocks that they are compared in: band, low, up, i, j.

    Similar texts have similar weights, so a band is cut by weight into levels such that only texts of the
    same or of successive levels can be alike, and each level into blocks of about BLOCK texts. ``second``
    marks the texts of the later block; the pair of a block with itself has none.
    """
    step = -np.log(max(least - 0.001, 1e-6))
    members = members.withColumn("level", F.floor(F.log("weight") / step))
    blocks = members.groupBy("band", "level").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n"))
    by = Window.partitionBy("band").orderBy("level")
    beside = lambda place, way: F.when(place("level").over(by) == F.col("level") + way, place("n").over(by)).otherwise(0)
    blocks = blocks.select("*", beside(F.lead, 1).alias("above"), beside(F.lag, -1).alias("below"))
    rows = members.join(blocks, ["band", "level"]).withColumn("own", F.pmod(F.xxhash64("node"), F.col("n")).cast("int"))
    numbers = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    pair = lambda low, up, i, j, second: F.struct(low.alias("low"), F.lit(up).alias("up"), i.alias("i"), j.alias("j"), second.alias("second"))
    own, level = F.col("own"), F.col("level")
    pairs = F.concat(
        F.transform(numbers("n"), lambda x: pair(level, False, F.least(own, x), F.greatest(own, x), own > x)),
        F.transform(numbers("above"), lambda x: pair(level, True, own, x, F.lit(False))),
        F.transform(numbers("below"), lambda x: pair(level - 1, True, x, own, F.lit(True))),
    )
    return rows.select("band", "node", "root", F.inline(pairs))


def _common_weight(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of the runs that each set of ``left`` has in common with each of ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    found, run = np.unique(np.concatenate(sets), return_inverse=True)
    place = [np.full(len(sets), -1), np.full(len(sets), -1)]
    for at, side in zip(place, (left, right)):
        at[side] = np.arange(len(side))
    sides = [at[owner] >= 0 for at in place]
    both = np.logical_and(*[np.bincount(run[some], minlength=len(found)) > 0 for some in sides])
    if left is right:
        both &= np.bincount(run, minlength=len(found)) > 1
    column = np.where(both, np.cumsum(both) - 1, -1)[run]
    weight = weights[found[both] % WIDTH].astype(np.float64)
    common = np.zeros((len(left), len(right)))
    for start in range(0, len(weight), BLOCK):
        here = (column >= start) & (column < start + BLOCK)
        has = []
        for at, some, side in zip(place, sides, (left, right)):
            cells = here & some
            has.append(np.zeros((len(side), min(BLOCK, len(weight) - start))))
            has[-1][at[owner[cells]], column[cells] - start] = 1
        common += (has[0] * weight[start : start + BLOCK]) @ has[1].T
    return common


def _links_between_parts(members: DataFrame, sets: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Similar texts a and b that join all parts (roots) of a band which similar texts connect.

    ``members`` has band, node, root and weight. All pairs of a band are compared, two blocks in a task; of
    the similar ones, a task returns as many as it takes to join their parts.
    """
    shared = members.sparkSession.sparkContext.broadcast(weights)

    def compare(rows: pa.Table) -> pa.Table:
        node, root, second = (rows.column(c).to_numpy() for c in ("node", "root", "second"))
        part, links = np.unique(root, return_inverse=True)[1], []
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        right = right if len(right) else left
        if len(left) and part.any():
            runs_of = [np.frombuffer(x, "<u4") for x in rows.column("runs").to_pylist()]
            weight = np.array([shared.value[x % WIDTH].sum(dtype=np.float64) for x in runs_of])
            common = _common_weight(runs_of, left, right, shared.value)
            near = common >= least * (weight[left][:, None] + weight[right] - common)
            for i in np.flatnonzero(near.any(axis=1)):
                a, others = left[i], right[near[i]]
                while len(others := others[part[others] != part[a]]):
                    links.append((node[a], node[others[0]]))
                    part[part == part[others[0]]] = part[a]
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    rows = _block_pairs(members, least).join(sets, "node")
    return reliable_checkpoint(rows.groupBy("band", "low", "up", "i", "j").applyInArrow(compare, "a bigint, b bigint").distinct())


def _joined(roots: DataFrame, links: DataFrame, known: DataFrame) -> DataFrame:
    """node and root after more links; only the roots that they join are worked out anew.

    ``known`` has node and root of all nodes in ``links``; nodes without a link yet are their own root.
    """
    of = lambda end: known.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
    between = links.join(of("a"), "a").join(of("b"), "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    moved = connected(between.distinct())
    new = moved.select(F.col("node").alias("root"), F.col("root").alias("new"))
    return roots.join(new, "root", "left").select("node", F.coalesce("new", "root").alias("root")).union(moved).distinct()


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row for each document: doc_id, class_id (the smallest doc_id of its group) and links.

    ``links`` counts the similar texts that joined the document's text to its group; in large groups
    these are not all that are similar. Texts without words are alike. Rows without doc_id are left out; rows that repeat one are one document, of
    which any text may be compared.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    weights = run_weights(docs)
    signed = reliable_checkpoint(signatures(docs, weights))
    texts = signed.groupBy("profile").agg(F.min("doc_id").alias("node"), F.min("weight").alias("weight"), F.min_by("bands", "doc_id").alias("bands"))
    members = texts.filter("profile != 0").select("node", "weight", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = reliable_checkpoint(members.join(crowded, "band"))
    sets = _run_sets(docs, members.select("node"))
    leaders = F.when(F.col("size") > LEADERS + 1, 1).otherwise(LEADERS)
    pairs = reliable_checkpoint(_leader_pairs(members.withColumns({"root": F.col("node"), "most": leaders}), 0, LEADERS, least))
    links = _similar(pairs, sets, weights, least)
    roots = connected(links)
    large = members.filter(F.col("size") > LEADERS + 1).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = reliable_checkpoint(_parted(large.select("band", "node", "root", "weight")))
    if not apart.isEmpty():
        more = _links_between_parts(apart, sets, weights, least)
        links = links.union(more)
        roots = reliable_checkpoint(_joined(roots, more, apart.select("node", "root").distinct()))
    forget(apart)
    forget(members, sets)
    counts = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    classes = texts.select("profile", "node").join(roots, "node", "left").join(counts, "node", "left")
    classes = classes.select("profile", F.coalesce("root", "node").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    return signed.select("doc_id", "profile").join(classes, "profile").select("doc_id", "class_id", "links")


def keep_one(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents without near copies of another: of each group the smallest doc_id stays.

    Rows without doc_id stay.
    """
    copies = near_duplicates(docs, least).filter("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
