"""Hash trees over the records of a dataset: a manifest that shows which records have changed.

Every group of records has a tree, and the groups' roots have one more. Nodes have up to FANOUT
children. A tree is cut into aligned blocks of LEVELS levels; the roots of a layer's blocks are the
leaves of the next layer. A block keeps its digests in van Emde Boas order: the upper half of its
levels first, then the subtrees below one after another, each laid out likewise. Where a node lies
follows from arithmetic alone, and a path from leaf to root stays within few pages of any size.

A digest is the SHA-256 of what lies below, as lower-case hex text put together.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.session import reliable_checkpoint

FANOUT = 16
LEVELS = 4
#: Leaves of a full block.
SPAN = FANOUT ** (LEVELS - 1)
STEPS = "array<struct<place:int,siblings:string>>"
BLOCKS = "group string, block bigint, leaves bigint, levels int, nodes binary, root string"


def size(levels: int) -> int:
    """Nodes of a full tree with that many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where nodes lie in a block, given their depth from 0 and their places at that depth."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(depth, index, top)
    inside = FANOUT ** (depth - top)
    return size(top) + index // inside * size(levels - top) + address(depth - top, index % inside, levels - top)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def runs(level: str) -> list[str]:
    """The digests of one level, given as one string, in runs of children of one node."""
    return [level[i : i + 64 * FANOUT] for i in range(0, len(level), 64 * FANOUT)]


def pack(leaves: list[str], levels: int) -> tuple[bytes, str]:
    """A block's digests in their order, and its root."""
    nodes = np.zeros((size(levels), 32), np.uint8)
    level = "".join(leaves)
    for depth in range(levels - 1, -1, -1):
        nodes[address(depth, np.arange(len(level) // 64), levels)] = np.frombuffer(bytes.fromhex(level), np.uint8).reshape(-1, 32)
        if depth:
            level = "".join(map(digest, runs(level)))
    return nodes.tobytes(), level


class Block:
    """A stored block, read level by level from the leaves up."""

    def __init__(self, nodes: bytes, leaves: int, levels: int):
        table = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
        self.runs = []
        for depth in range(levels - 1, 0, -1):
            self.runs.append(runs(table[address(depth, np.arange(leaves), levels)].tobytes().hex()))
            leaves = -(-leaves // FANOUT)

    def steps(self, leaf: int) -> list[tuple[int, str]]:
        """For each level up to the root: the place among its siblings, and these as one string."""
        found = []
        for level in self.runs:
            leaf, place = divmod(leaf, FANOUT)
            found.append((place, level[leaf][: 64 * place] + level[leaf][64 * place + 64 :]))
        return found


def fold(leaf: str, steps: list[tuple[int, str]]) -> str:
    """The root that follows from a leaf and its siblings on the way up."""
    for place, siblings in steps:
        leaf = digest(siblings[: 64 * place] + leaf + siblings[64 * place :])
    return leaf


def record_digest(columns: list[Column]) -> Column:
    """The digest of a record: each value as its length in bytes, a colon and its text; ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def with_place(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add place, from 0 in the order of ``order``, and total, the number of rows, by ``group``.

    Rows are dealt out by range, so a group of any size is numbered by many tasks.
    """
    keys = ["group", *order]
    in_order = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    in_order = reliable_checkpoint(in_order).withColumn("_part", F.shiftright("_at", 33))
    parts = in_order.groupBy("group", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    of = Window.partitionBy("group")
    before = F.sum("_n").over(of.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("group", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(of).alias("total"))
    return in_order.join(parts, ["group", "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _blocks(leaves: DataFrame) -> DataFrame:
    """The blocks over leaves with the columns group, place, total and digest."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total, levels = rows.column("total")[0].as_py(), LEVELS
        if total <= SPAN:
            levels = next(n for n in range(1, LEVELS + 1) if FANOUT ** (n - 1) >= total)
        nodes, root = pack(rows.column("digest").to_pylist(), levels)
        found = {"group": rows.column("group")[0].as_py(), "block": rows.column("block")[0].as_py(), "leaves": rows.num_rows, "levels": levels, "nodes": nodes, "root": root}
        kinds = [("group", pa.string()), ("block", pa.int64()), ("leaves", pa.int64()), ("levels", pa.int32()), ("nodes", pa.binary()), ("root", pa.string())]
        return pa.Table.from_pylist([found], pa.schema(kinds))

    dealt = leaves.select("group", F.floor(F.col("place") / SPAN).alias("block"), "place", "total", "digest")
    return dealt.groupBy("group", "block").applyInArrow(build, BLOCKS)


def write_tree(leaves: DataFrame, path: str) -> tuple[list[DataFrame], DataFrame]:
    """Write the blocks over placed leaves, one folder a layer; return the layers and group and root."""
    spark, layers, roots = leaves.sparkSession, [], None
    while True:
        _blocks(leaves).write.parquet(f"{path}/layer={len(layers)}")
        layer = spark.read.schema(BLOCKS).parquet(f"{path}/layer={len(layers)}")
        layers.append(layer)
        total = F.count(F.lit(1)).over(Window.partitionBy("group"))
        above = layer.select("group", F.col("block").alias("place"), total.alias("total"), F.col("root").alias("digest"))
        done = above.filter("total = 1").select("group", F.col("digest").alias("root"))
        roots = done if roots is None else roots.unionByName(done)
        leaves = above.filter("total > 1")
        if leaves.isEmpty():
            return layers, roots


def _with_steps(nodes: DataFrame, blocks: DataFrame, use, kind: str) -> DataFrame:
    """What ``use`` makes of nodes and their steps to the root; ``blocks`` carry their own steps."""

    def walk(rows: pa.Table, block: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return use(rows, [])
        known = block.to_pylist()[0]
        stored = Block(known["nodes"], known["leaves"], known["levels"])
        above = [(s["place"], s["siblings"]) for s in known["steps"]]
        return use(rows, [stored.steps(place % SPAN) + above for place in rows.column("place").to_pylist()])

    dealt = nodes.withColumn("block", F.floor(F.col("place") / SPAN))
    return dealt.groupBy("group", "block").cogroup(blocks.groupBy("group", "block")).applyInArrow(walk, kind)


def _block_steps(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest layer with each block's steps to the root of all; ``tops`` has them by group."""

    def keep(rows: pa.Table, steps: list) -> pa.Table:
        lists = pa.array([[{"place": p, "siblings": s} for p, s in x] for x in steps], pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())])))
        return pa.table({"group": rows.column("group"), "block": rows.column("place"), "steps": lists})

    known = None
    for layer in reversed(layers):
        single = layer.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("group"))).filter("n = 1").select("group", "block")
        steps = single.join(tops, "group").select("group", "block", "steps")
        if known is not None:
            nodes = layer.select("group", F.col("block").alias("place")).join(known.select("group").distinct(), "group", "left_semi")
            steps = steps.unionByName(_with_steps(nodes, known, keep, f"group string, block bigint, steps {STEPS}"))
        known = reliable_checkpoint(layer.join(steps, ["group", "block"]))
    return known


def audit(records: DataFrame, path: str) -> DataFrame:
    """Write the manifest of ``records`` under ``path`` and check each record against it.

    ``records`` has doc_id, source, leaf (the digest at the time of the manifest) and now (the
    digest today). Returns doc_id, leaf, subroot (of its source), root, proof_sha256 (of all
    siblings on the way to the root), folded_root (what ``now`` and these siblings give) and
    verified. Sources stand in order of their bytes, null first, and records by doc_id; rows that
    repeat one stand together. No records give no rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = with_place(records.select(group.alias("group"), "doc_id", "leaf", "now"), ["doc_id", "leaf"])
    layers, roots = write_tree(leaves.withColumn("digest", F.col("leaf")), f"{path}/records")
    roots = reliable_checkpoint(roots)
    sources = with_place(roots.select(F.lit("").alias("group"), F.col("group").alias("source"), F.col("root").alias("digest")), ["source"])
    upper, top = write_tree(sources, f"{path}/sources")
    end = top.select("group", F.array().cast(STEPS).alias("steps"))

    def by_source(rows: pa.Table, steps: list) -> pa.Table:
        lists = pa.array([[{"place": p, "siblings": s} for p, s in x] for x in steps], pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())])))
        return pa.table({"group": rows.column("source"), "steps": lists})

    tops = _with_steps(sources, _block_steps(upper, end), by_source, f"group string, steps {STEPS}")

    def check(rows: pa.Table, steps: list) -> pa.Table:
        proofs = [digest("".join(s for _, s in x)) for x in steps]
        folded = [fold(now, x) for now, x in zip(rows.column("now").to_pylist(), steps)]
        return pa.table({"doc_id": rows.column("doc_id"), "group": rows.column("group"), "leaf": rows.column("leaf"), "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    kind = f"doc_id {records.schema['doc_id'].dataType.simpleString()}, group string, leaf string, proof_sha256 string, folded_root string"
    checked = _with_steps(leaves, _block_steps(layers, reliable_checkpoint(tops)), check, kind)
    root = F.lit(next((row.root for row in top.select("root").collect()), None)).cast("string").alias("root")
    return checked.join(roots.select("group", F.col("root").alias("subroot"), root), "group").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks of all records' trees: group, block, leaves, levels, nodes, root, layer."""
    return spark.read.parquet(f"{path}/records")
