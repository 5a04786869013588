"""A Merkle tree over a document table: one digest for all of it, and a proof for each row.

Rows are grouped into one tree for each language; the roots of these trees are
the leaves of the last one. Every `FAN` consecutive nodes have a parent, whose
digest is the SHA-256 of theirs, until one node is left.

A parent is hashed by feeding it one child after another. A copy of the hash
state is kept before each child, so a changed child is folded in by resuming
that copy with the new digest and the children to its right; what lies to the
left is never hashed again.

Trees are built in blocks of BLOCK_LEVELS levels, one row for each block, so no
task holds more than FAN ** BLOCK_LEVELS nodes, however long a tree is. Blocks
are solved upwards for their roots, then downwards, where each block hands its
nodes the siblings above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from humus.llm.storage import write_and_read

FAN = 2
BLOCK_LEVELS = 10
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_ABOVE = "array<struct<left:string,right:string>>"
_HANDED = f"tree string, place long, subroot string, above {_ABOVE}"


def document_leaf(**changed: Column) -> Column:
    """The digest of a document row: each field as its number of UTF-8 bytes, a colon and its text, or `-` if null.

    `changed` gives columns to take in place of the row's own, by field name.
    """
    fields = [changed.get(name, F.col(name)).cast("string") for name in LEAF_FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in fields]), 256)


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """`nodes` with `place`, the number from 0 of each row in its `tree` by `order`, and `size`, the tree's rows.

    Rows are cut into ranges, numbered inside their range, and moved on by the rows of earlier ranges.
    """
    n = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = write_and_read(nodes.repartitionByRange(n, "tree", *order).withColumn("part", F.spark_partition_id()), "manifest-ranges")
    counts = ranges.groupBy("tree", "part").count()
    tree = Window.partitionBy("tree")
    before = counts.select("tree", "part", F.sum("count").over(tree).alias("size"), (
        F.sum("count").over(tree.orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return ranges.withColumn("place", place).join(before, ["tree", "part"]).withColumn(
        "place", F.col("place") + F.col("before")).drop("part", "before")


class Block:
    """The levels above some consecutive nodes. For each child, its parent's state before it and the children after it."""

    def __init__(self, nodes: list[str], whole: bool, levels: int) -> None:
        """`whole`: no other block belongs to the tree, so levels end with the first single node."""
        self.levels = []
        while len(self.levels) < levels and not (whole and len(nodes) == 1):
            slots, parents = [], []
            for k in range(0, len(nodes), FAN):
                run, state = nodes[k: k + FAN], hashlib.sha256()
                for i, child in enumerate(run):
                    slots.append((state.copy(), "".join(run[:i]), "".join(run[i + 1:])))
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append(slots)
            nodes = parents
        (self.root,) = nodes

    def path(self, place: int) -> list[tuple[Any, str, str]]:
        """(state, left, right) from node `place` up to the root."""
        return [slots[place // FAN**level] for level, slots in enumerate(self.levels)]


def fold(node: str, path: list[tuple[Any, str, str]]) -> str:
    """The root that `node` leads to: each parent's kept state goes on with the node and what lies to its right."""
    for state, _, right in path:
        state = state.copy()
        state.update((node + right).encode())
        node = state.hexdigest()
    return node


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """One row for each block: its tree, place and tree's size in blocks, and its nodes in order."""
    width = FAN**levels
    return nodes.groupBy("tree", F.expr(f"place div {width}").alias("place")).agg(
        F.expr(f"(max(size) + {width - 1}) div {width}").alias("size"),
        F.array_sort(F.collect_list(F.struct("place", "node", "rest"))).alias("nodes"))


def _roots(levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, nodes = batch.column("size").to_pylist(), batch.column("nodes").to_pylist()
            roots = [Block([x["node"] for x in rows], n == 1, levels).root for n, rows in zip(size, nodes)]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("tree", "place", "size")), pa.array(roots, pa.string())],
                                             ["tree", "place", "size", "node"])
    return run


def _hand_down(levels: int):
    """Give each node of a block all siblings above it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, size, nodes, subroot, above in zip(*(batch.column(x).to_pylist() for x in ("tree", "size", "nodes", "subroot", "above"))):
                block = Block([x["node"] for x in nodes], size == 1, levels)
                paths = [[{"left": left, "right": right} for _, left, right in block.path(i)] + above for i in range(len(nodes))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(nodes), pa.string()), pa.array([x["place"] for x in nodes], pa.int64()),
                     pa.array([subroot] * len(nodes), pa.string()),
                     pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))],
                    ["tree", "place", "subroot", "above"])
    return run


def _prove(levels: int):
    """For each leaf of a block, the digest of its siblings up to the root and the root that its received digest leads to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, nodes, subroot, above in zip(*(batch.column(x).to_pylist() for x in ("size", "nodes", "subroot", "above"))):
                block = Block([x["node"] for x in nodes], size == 1, levels)
                upper = [(hashlib.sha256(x["left"].encode()), x["left"], x["right"]) for x in above]
                higher = "".join(left + right for _, left, right in upper)
                proofs, folded = [], []
                for i, leaf in enumerate(nodes):
                    path = block.path(i)
                    proofs.append(hashlib.sha256(("".join(left + right for _, left, right in path) + higher).encode()).hexdigest())
                    folded.append(fold(leaf["rest"]["received"], path + upper))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["rest"]["doc_id"] for x in nodes], pa.int64()), pa.array([x["node"] for x in nodes]),
                     pa.array([subroot] * len(nodes)), pa.array([fold(block.root, upper)] * len(nodes)), pa.array(proofs), pa.array(folded)],
                    ["doc_id", "leaf", "subroot", "root", "proof", "folded_root"])
    return run


def _climb(nodes: DataFrame, levels: int) -> tuple[DataFrame, list[DataFrame]]:
    """(tree, node) with each tree's root, and the blocks of every height, lowest first."""
    heights = []
    while not heights or not nodes.where("size > 1").isEmpty():
        heights.append(write_and_read(_blocks(nodes, levels), "manifest-blocks"))
        nodes = write_and_read(heights[-1].mapInArrow(_roots(levels), "tree string, place long, size long, node string"), "manifest-roots")
        nodes = nodes.withColumn("rest", F.lit(None).cast("string"))
    return nodes.select("tree", "node"), heights


def _descend(heights: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest blocks, each with what `above` (tree, subroot, above) says of its tree and the siblings inside the tree."""
    above = above.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(heights[1:]):
        above = blocks.join(above, ["tree", "place"]).mapInArrow(_hand_down(levels), _HANDED)
    return heights[0].join(above, ["tree", "place"])


def verify_documents(docs: DataFrame, received: Column | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) for every row of `docs`.

    In each language, rows stand by doc_id, equal ones by digest; languages stand by their UTF-8 bytes, null first.
    subroot is the root of the row's language and root that of the table. proof is the digest of the siblings on the
    way from the row to the root. `received` is the digest of each row as somebody else holds it (see `document_leaf`),
    the row's own by default: folded_root is the root it leads to, and verified tells whether that is the table's.
    A task holds at most FAN ** `levels` nodes of one block.
    Nulls are values of their own, repeated rows are leaves of their own, and an empty table gives an empty result.
    """
    leaf = document_leaf()
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))  # "-" sorts before "="
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("node"),
                         (leaf if received is None else received).alias("received"))
    leaves = numbered(leaves, ["doc_id", "node", "received"]).select(
        "tree", "place", "size", "node", F.struct("doc_id", "received").alias("rest"))
    subroots, heights = _climb(leaves, levels)
    upper = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "node"), ["lang"])
    upper = write_and_read(upper, "manifest-languages")
    root, upper_heights = _climb(upper.select("tree", "place", "size", "node", F.lit(None).cast("string").alias("rest")), levels)
    top = root.select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(_ABOVE).alias("above"))
    over = _descend(upper_heights, top, levels).mapInArrow(_hand_down(levels), _HANDED).select("place", "above")
    over = upper.join(over, "place").select(F.col("lang").alias("tree"), F.col("node").alias("subroot"), "above")
    return _descend(heights, over, levels).mapInArrow(
        _prove(levels), "doc_id long, leaf string, subroot string, root string, proof string, folded_root string").withColumn(
        "verified", F.col("folded_root") == F.col("root"))
