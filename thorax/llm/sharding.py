"""Cutting a corpus into shards of nearly equal size."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thorax.session import stored

BUCKETS = 1 << 16
CELLS = 1 << 12


def cut_points(sizes: Sequence[int], shards: int) -> list[int]:
    """Ends of at most ``shards`` contiguous runs of ``sizes`` whose largest sum
    is as small as possible.

    Binary search finds the smallest capacity under which greedy filling needs
    no more than ``shards`` runs; the runs of that capacity are returned.
    """
    sums = [0, *accumulate(sizes)]

    def fill(capacity: int) -> list[int]:
        ends = [0]
        while ends[-1] < len(sizes) and len(ends) <= shards:
            ends.append(bisect_right(sums, sums[ends[-1]] + capacity) - 1)
        return ends[1:]

    low, high = max([-(-sums[-1] // shards), *sizes], default=0), sums[-1]
    while low < high:
        middle = (low + high) // 2
        filled = fill(middle)
        low, high = (low, middle) if not filled or filled[-1] == len(sizes) else (middle + 1, high)
    return fill(low)


def plan_shards(sizes: dict[int, int], shards: int) -> tuple[list[int], list[int]]:
    """Buckets that fill a shard each, and the first bucket of every shard after
    the first of the others.

    A bucket larger than an equal share of what is left gets a shard of its own;
    the rest is cut in bucket order.
    """
    alone, total = [], sum(sizes.values())
    for bucket, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0]))[:shards - 1]:
        if size * (shards - len(alone)) <= total:
            break
        alone.append(bucket)
        total -= size
    order = sorted(sizes.keys() - set(alone))
    ends = cut_points([sizes[b] for b in order], shards - len(alone))
    return alone, [order[end] for end in ends if end < len(order)]


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to one of ``shards`` shards of nearly equal bytes,
    keeping equal texts together.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus one; a null text
    has none), ``text_crc32``, ``shard`` and ``slot``, the gapless position in
    the shard. Rows are ordered by a hash of the text in 65,536 buckets, the
    atoms of the partition: only their sizes reach the driver, whatever the
    corpus size, and a shard exceeds the best possible size by one bucket at
    most. Null and empty texts count as equal. Repeated rows and null ids get
    slots of their own; an empty table gives an empty result. Columns other than
    the two named are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int").alias("bucket"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit("slot")), F.lit(CELLS)).cast("int").alias("cell")))
    sizes = {r["bucket"]: r["size"] for r in rows.groupBy("bucket").agg(F.sum("size").alias("size")).collect()}
    alone, firsts = plan_shards(sizes, shards)
    shard = F.lit(len(alone))
    for first in firsts:
        shard += (F.col("bucket") >= first).cast("int")
    for i, bucket in enumerate(alone):
        shard = F.when(F.col("bucket") == bucket, i).otherwise(shard)
    sharded = rows.withColumn("shard", shard).drop("bucket")
    # Slots: rows spread over cells by id, so that copies of one text do not meet
    # in one task; a cell starts where the cells before it end.
    cells = sharded.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "cell").orderBy(id_col)
    return (sharded.join(F.broadcast(starts), ["shard", "cell"])
            .select(id_col, "size", "text_crc32", "shard",
                    (F.col("start") + F.row_number().over(within) - 1).alias("slot")))
