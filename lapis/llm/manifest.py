"""A manifest of a table as a Merkle tree, with a proof for every row.

Each row's digest is a leaf. The rows of a partition make a tree, and the partitions' roots make
another above them, whose root stands for the whole table. A row's proof holds the digests beside its
path, so anyone with the row and its proof can tell whether the row belongs to a table of that root.

Trees are built by appending. Leaves are appended in aligned blocks, each in one task: a leaf's proof
begins when it joins an open subtree and grows whenever that subtree's siblings are complete. Roots of
blocks are then appended to the next tree in the same way, and what their proofs hold is added to
those of all leaves below.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.llm.text import stored

#: Nodes that make one node above them.
FAN_OUT = 8

#: Levels that one task builds: a block has ``FAN_OUT ** LEVELS`` nodes.
LEVELS = 4

PROOF = "array<struct<place:int,others:string>>"


def digest(parts: Iterable[Column | str]) -> Column:
    """SHA-256 in lower-case hexadecimal of values, each with its length in bytes; a null is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in parts]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


class Appender:
    """An append-only tree of a given height, with proofs that grow as siblings are completed."""

    def __init__(self, levels: int, fan_out: int = FAN_OUT):
        self.fan_out, self.proofs, self.open = fan_out, [], [[] for _ in range(levels + 1)]

    def append(self, node: str) -> None:
        """Add a leaf; every run of siblings that it completes becomes a node of the level above."""
        self.proofs.append([])
        self._add(0, node, len(self.proofs) - 1)

    def _add(self, level: int, node: str, first: int) -> None:
        self.open[level].append((node, first))
        if len(self.open[level]) == self.fan_out and level + 1 < len(self.open):
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        ends = [first for _, first in run[1:]] + [len(self.proofs)]
        nodes = [node for node, _ in run]
        for place, ((_, first), end) in enumerate(zip(run, ends)):
            step = place, "".join(nodes[:place] + nodes[place + 1 :])
            for leaf in range(first, end):
                self.proofs[leaf].append(step)
        self._add(level + 1, sha256("".join(nodes).encode()).hexdigest(), run[0][1])

    def close(self) -> str:
        """Complete the runs that are still short, even of one node, and return the top node."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self._complete(level)
        return self.open[-1][0][0]


def _height(nodes: int, most: int) -> int:
    """Levels above so many nodes, until one remains or ``most`` are built."""
    height = 0
    while nodes > 1 and height < most:
        nodes, height = -(-nodes // FAN_OUT), height + 1
    return height


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``_place``, from 0 in the order of each ``_tree``, and ``_size``, that tree's rows.

    Rows are sorted across tasks and counted there; only counts for each task are added up.
    """
    dealt = stored(
        rows.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "sorted",
    )
    parts = dealt.groupBy("_tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("_size"))
    return dealt.join(parts, ["_tree", "_part"]).withColumn("_place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _append(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``_proof`` within their block, and ``_top``, the node that the block becomes."""
    step, levels = pa.struct([("place", pa.int32()), ("others", pa.string())]), LEVELS

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        tree = Appender(_height(block["_size"][0].as_py(), levels))
        for node in block["_node"].to_pylist():
            tree.append(node)
        top = tree.close()
        flat = [s for proof in tree.proofs for s in proof]
        offsets = [0]
        for proof in tree.proofs:
            offsets.append(offsets[-1] + len(proof))
        steps = pa.StructArray.from_arrays([pa.array([p for p, _ in flat], pa.int32()), pa.array([o for _, o in flat], pa.string())], fields=list(step))
        return block.append_column("_proof", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps)).append_column("_top", pa.array([top] * len(block), pa.string()))

    block = F.floor(F.col("_place") / FAN_OUT**LEVELS)
    schema = nodes.select("*", F.lit(None).cast(PROOF).alias("_proof"), F.lit("").alias("_top")).schema
    return nodes.groupBy("_tree", block).applyInArrow(build, schema)


def _tree(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (``_tree``, ``_node`` and more) with ``_proof`` up to their tree's root, ``_top``."""
    block = F.floor(F.col("_place") / FAN_OUT**LEVELS)
    layers = [stored(_append(_numbered(leaves, order)), "nodes")]
    while not layers[-1].filter(F.col("_size") > FAN_OUT**LEVELS).isEmpty():
        tops = layers[-1].filter(F.col("_place") % FAN_OUT**LEVELS == 0)
        size = F.ceil(F.col("_size") / FAN_OUT**LEVELS)
        layers.append(stored(_append(tops.select("_tree", F.col("_top").alias("_node"), block.alias("_place"), size.alias("_size"))), "nodes"))
    above = layers.pop()
    while layers:
        own = layers.pop().withColumn("_block", block)
        more = above.select("_tree", F.col("_place").alias("_block"), F.col("_proof").alias("_more"), F.col("_top").alias("_root"))
        above = own.join(more, ["_tree", "_block"]).withColumns({"_proof": F.concat("_proof", "_more"), "_top": F.col("_root")}).drop("_block", "_more", "_root")
    return above


def build_manifest(rows: DataFrame, leaf: Column, partition: Column, order: Iterable[str], keep: Iterable[Column | str]) -> DataFrame:
    """Columns ``keep`` of every row with ``leaf``, ``subroot``, ``root`` and ``proof``.

    Rows with the same ``partition`` value make a tree in ascending ``order``; nulls are a partition
    too, and come first. Of rows that are equal by ``order``, the smaller leaf comes first. While a
    tree has several nodes, each ``FAN_OUT`` in a row, and what is left at the end, become the digest of
    their digests. The partitions' roots, in the order of their values as UTF-8, make the table's root
    likewise. ``proof`` lists, from the leaf up, each node's ``place`` among its siblings and the
    ``others``, joined. An empty table has no rows, and so no root.
    """
    order = list(order)
    kept = F.struct(*keep).alias("_kept")
    value = partition.cast("string")
    # A letter in front keeps nulls apart from every value, and first.
    tree = F.when(value.isNull(), "0").otherwise(F.concat(F.lit("1"), value))
    places = [F.col(c).alias(f"_by{k}") for k, c in enumerate(order)]
    leaves = rows.select(kept, tree.alias("_tree"), leaf.alias("_node"), *places)
    leaves = _tree(leaves, [*(f"_by{k}" for k in range(len(order))), "_node"])
    roots = leaves.filter("_place = 0").select(F.lit("").alias("_tree"), F.col("_top").alias("_node"), F.col("_tree").alias("_value"))
    roots = _tree(roots, ["_value"]).select(F.col("_value").alias("_tree"), F.col("_proof").alias("_more"), F.col("_top").alias("_root"))
    return leaves.join(roots, "_tree").select(
        "_kept.*", F.col("_node").alias("leaf"), F.col("_top").alias("subroot"), F.col("_root").alias("root"), F.concat("_proof", "_more").alias("proof"),
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof give; it differs from the table's if the row was changed."""
    width = 64
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(
        F.substring(step["others"], F.lit(1), width * step["place"]), node, F.substring(step["others"], width * step["place"] + 1, F.length(step["others"])),
    ), 256))
