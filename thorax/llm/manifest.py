"""A Merkle tree over a dataset, with a witness for every row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thorax.functions.joins import broadcast_if_small
from thorax.functions.ranking import global_position, position
from thorax.session import ship_package, stored

ARITY = 3
# Levels of a block: 729 nodes share a task's group.
BLOCK_LEVELS = 6
BLOCK = ARITY ** BLOCK_LEVELS
STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else the length in UTF-8 bytes,
    a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf digest and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


class Node:
    """A finished subtree. Once its run is complete it knows its siblings' digests
    to the ``left`` and ``right`` and the node ``above``."""

    __slots__ = ("digest", "left", "right", "above")

    def __init__(self, digest: str):
        self.digest, self.above = digest, None


class GrowingTree:
    """A tree that grows at its end by appended nodes.

    Every level has one open run of finished subtrees. The subtree that fills a run
    completes the witnesses of all its siblings by one step and enters the next
    level. Nodes below share that step through ``above``, so a step is kept once
    for a subtree, however many leaves it has.
    """

    def __init__(self) -> None:
        self.runs: list[list[Node]] = []

    def append(self, node: Node, level: int = 0) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append(node)
        if len(self.runs[level]) == ARITY and level < BLOCK_LEVELS:
            self.close(level)

    def close(self, level: int) -> None:
        """End the open run of a level, full or not."""
        run, self.runs[level] = self.runs[level], []
        above = Node(sha256("".join([n.digest for n in run]).encode()).hexdigest())
        for i, node in enumerate(run):
            node.left = "".join([n.digest for n in run[:i]])
            node.right = "".join([n.digest for n in run[i + 1:]])
            node.above = above
        self.append(above, level + 1)

    def finish(self, whole_block: bool) -> str:
        """Close all runs up to the top: the level with one node left, or the full
        height of a block that other blocks stand beside. Returns the top's digest."""
        level = 0
        while level < (BLOCK_LEVELS if whole_block else len(self.runs) - 1) or len(self.runs[level]) > 1:
            if self.runs[level]:
                self.close(level)
            level += 1
        return self.runs[level][0].digest


def grown(table: pa.Table) -> tuple[list[Node], str]:
    """The nodes of one block in order of their places, and the digest of its top."""
    tree = GrowingTree()
    nodes = [Node(d) for d in table["digest"].to_pylist()]
    for node in nodes:
        tree.append(node)
    return nodes, tree.finish(table["nodes"][0].as_py() > BLOCK)


def block_top(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    tree, place = table["tree"][0].as_py(), table["place"][0].as_py() // BLOCK
    return pa.table({"tree": pa.array([tree], pa.int64()), "place": pa.array([place], pa.int64()),
                     "digest": [grown(table)[1]]})


def block_witnesses(table: pa.Table) -> pa.Table:
    """Add the steps from every node of a block to the block's top."""
    table = table.sort_by("place")
    ends, left, right = [0], [], []
    for node in grown(table)[0]:
        while node.above is not None:
            left.append(node.left)
            right.append(node.right)
            node = node.above
        ends.append(len(left))
    steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
    return table.drop_columns(["nodes"]).append_column("inner", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))


def with_witnesses(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Grow one tree per value of ``tree`` over its nodes ``tree, place, digest``
    (places from 0).

    Returns the nodes, whose other columns stay, with their ``witness``, and the
    trees as ``tree, top``. Aligned blocks of nodes grow in parallel; their tops are
    appended to further trees in the same way until one node is left per tree.
    """
    counts = stored(nodes.groupBy("tree").agg(F.count("*").alias("nodes")))
    several = counts.where(F.col("nodes") > BLOCK).limit(1).count() > 0
    sized = nodes.join(broadcast_if_small(counts), "tree").withColumn("block", F.expr(f"place div {BLOCK}"))
    blocks = sized.groupBy("tree", "block")
    tops = stored(sized.select("tree", "block", "place", "digest", "nodes").groupBy("tree", "block").applyInArrow(
        block_top, "tree bigint, place bigint, digest string"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sized.drop("nodes").schema)
    inner = blocks.applyInArrow(block_witnesses, f"{kept}, inner {STEPS}")
    if not several:
        return inner.withColumnRenamed("inner", "witness").drop("block"), tops.select("tree", F.col("digest").alias("top"))
    upper, trees = with_witnesses(tops)
    upper = broadcast_if_small(stored(upper.select("tree", F.col("place").alias("block"), F.col("witness").alias("outer"))))
    joined = inner.join(upper, ["tree", "block"]).withColumn("witness", F.concat("inner", "outer"))
    return joined.drop("block", "inner", "outer"), trees


def dataset_manifest(rows: DataFrame, fields: Sequence[str], group_col: str = "source", id_col: str = "doc_id",
                     received: Column | None = None) -> DataFrame:
    """Digest every row and prove it part of the dataset.

    Rows of a group form one tree in order of their ids, three nodes to a parent;
    the tops of the groups, in order of the group's name with null first, form the
    tree of the dataset. A last run may be shorter, and a lone leaf is a top itself.

    Returns ``id``, ``leaf``, ``subroot`` (top of the group), ``root`` and ``witness``.
    :func:`folded` leads from a leaf and its witness to the root, so a row can be
    checked later without the others. ``received`` is kept if given: the digest of
    the same row in a copy that is to be checked. Rows with equal or null ids are
    leaves of their own, in order of their digests; other columns do not matter. An
    empty table has no rows and no root.
    """
    ship_package(rows.sparkSession)
    received = F.lit(None).cast("string") if received is None else received
    leaves = rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                         leaf_digest(*[F.col(f) for f in fields]).alias("digest"), received.alias("received"))
    groups = global_position(rows.select(F.col(group_col).alias("name")).distinct(), [F.asc_nulls_first("name")], out="tree")
    groups = broadcast_if_small(stored(groups))
    leaves = leaves.join(groups, F.col("group").eqNullSafe(F.col("name"))).drop("group", "name")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(leaves.repartitionByRange(parts, "tree", "id", "digest").withColumn("range", F.spark_partition_id()))
    placed = position(ranged, ["tree"], [F.col("id"), F.col("digest")], F.col("range"), out="place").drop("range")
    proved, subroots = with_witnesses(placed.withColumn("place", F.col("place").cast("long") - 1))
    subroots = stored(subroots)
    tops, root = with_witnesses(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree").cast("long") - 1).alias("place"),
                                                F.col("top").alias("digest")))
    tops = tops.select((F.col("place") + 1).alias("tree"), F.col("digest").alias("subroot"), F.col("witness").alias("outer"),
                       F.lit(0).alias("all")).join(root.select(F.lit(0).alias("all"), F.col("top").alias("root")), "all")
    return proved.join(broadcast_if_small(stored(tops.drop("all"))), "tree").select(
        "id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("witness", "outer").alias("witness"), "received")
