"""Connected components of a large graph of integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thorax.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked node.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and
    links of a node with itself do not matter, and links with a null end are
    ignored. Returns ``node, component`` for nodes with a link to another node,
    the smallest node of a component included.

    Alternates two rewritings that keep components intact: every node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour. The
    graph ends as one star per component after a number of rounds that grows
    with the logarithm of the component size. Neighbours are never gathered in
    one row: minima are aggregated before the shuffle, and the joins that hand
    them back can be split on hot nodes by adaptive execution.
    """
    edges = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _signature(edges)
    while before[0]:
        edges = stored(_to_smallest(_to_smallest(edges, larger=True), larger=False))
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest one; edges run from larger ``a`` to ``b``."""
    if larger:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(smallest, "a")
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").union(smallest).distinct()
