"""Exact 1-based ranks and exact first-n selections that scale past one task per
group.

A ``row_number`` over a window partitioned by a low-cardinality key (two
classes, one list) sends each group through a single task. ``position``
computes the same number in three steps:

1. rows are cut into buckets by an order-preserving prefix of the sort key
   (leading hash digits for random orders, id ranges for file order);
2. the small table of counts per (group, bucket) gets a running sum, which
   gives each bucket's offset; adaptive execution broadcasts it when its
   measured size is small and shuffles it otherwise;
3. ``row_number`` runs within (group, bucket) only, and adds the offset.

Each window then sorts one bucket, whose size is the group size divided by
the bucket count, so a group holding a third of all rows is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thorax.functions.hashing import seeded_bucket, seeded_hash
from thorax.functions.joins import broadcast_if_small
from thorax.session import stored


def position(df: DataFrame, group: Sequence[str], order: Sequence[Column], bucket: Column,
             out: str = "pos") -> DataFrame:
    """Add ``out`` = ``row_number`` over ``group`` ordered by ``order``.

    ``bucket`` must be monotone in ``order`` (a coarser version of the sort
    key). Null group values form their own group, as in a window.
    """
    group = list(group)
    b = "__bucket"
    keyed = df.withColumn(b, bucket)
    counts = keyed.groupBy(*group, b).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, b, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__off"))
    join_on = [keyed[c].eqNullSafe(offsets[c]) for c in group + [b]]
    joined = keyed.join(offsets, join_on, "inner").select(keyed["*"], offsets["__off"])
    within = Window.partitionBy(*[joined[c] for c in group], joined[b]).orderBy(*order)
    return (joined.withColumn(out, F.col("__off") + F.row_number().over(within))
            .drop(b, "__off"))


def random_position(df: DataFrame, group: Sequence[str], key: str, salt: str, seed: int,
                    out: str = "pos", digits: int = 4) -> DataFrame:
    """1-based rank in the seeded random order of ``key`` within ``group``.

    ``digits`` leading hex digits of the hash make 16^digits buckets (65,536
    by default: about 150,000 rows per bucket at 10^10 rows). Ties of the
    hash (never in practice) are broken by the key itself.
    """
    h = seeded_hash(key, salt, seed)
    return position(df, group, [h, F.col(key)], seeded_bucket(key, salt, seed, digits), out)


def id_position(df: DataFrame, group: Sequence[str], key: str, bucket: int | Column,
                out: str = "pos") -> DataFrame:
    """1-based rank by an integer ``key`` (file order) within ``group``.

    ``bucket`` is a column made by :func:`id_buckets`, or the id range of one
    bucket where ids are known to be spread evenly.
    """
    if isinstance(bucket, int):
        bucket = F.floor(F.col(key) / F.lit(bucket))
    return position(df, group, [F.col(key)], bucket, out)


def id_buckets(df: DataFrame, key: str, rows_per_bucket: int = 100_000, segments: int = 64) -> Column:
    """Buckets of an integer ``key``, monotone in it, of about equal row counts.

    A quantile sketch cuts the ids into ``segments`` of equal row counts, so an
    outlying id changes one segment only. Segments of a large table are cut
    further into equal id ranges of about ``rows_per_bucket`` rows. One
    aggregate job returns the bounds; null ids come first, as in a sort.
    """
    shares = [i / segments for i in range(1, segments)]
    row = df.agg(F.percentile_approx(key, shares).alias("q"), F.min(key).alias("lo"), F.max(key).alias("hi"),
                 F.count(key).alias("n")).first()
    if not row["n"]:
        return F.lit(0)
    lows = sorted({row["lo"], *row["q"]})
    segment = _segment(F.col(key), lows, 0, len(lows))
    parts = -(-row["n"] // (segments * rows_per_bucket))
    if parts > 1:
        widths = [max(1, -(-(b - a) // parts)) for a, b in zip(lows, [*lows[1:], row["hi"] + 1])]
        low, width = (F.array(*[F.lit(v).cast("long") for v in values])[segment] for values in (lows, widths))
        segment = segment * parts + F.floor((F.col(key) - low) / width)
    return F.when(F.col(key).isNotNull(), segment)


def _segment(key: Column, lows: Sequence[int], start: int, end: int) -> Column:
    """Index of the last of the ascending ``lows[start:end]`` that is at most ``key``, by bisection."""
    if end - start == 1:
        return F.lit(start)
    middle = (start + end) // 2
    return F.when(key < F.lit(lows[middle]), _segment(key, lows, start, middle)).otherwise(
        _segment(key, lows, middle, end))


def share_of_first(df: DataFrame, group: Sequence[str], limits: DataFrame, order: Sequence[Column], bucket: Column,
                   weight: Column | None = None, out: str = "share") -> DataFrame:
    """Add how much of each row's ``weight`` lies within the first ``limit`` of
    its group, in the given order.

    ``limits`` holds one row per group: the ``group`` columns and ``limit``. Rows
    of groups without a limit are dropped. With the default weight of 1, ``out``
    is 1 for the first ``limit`` rows of a group and 0 for the rest.

    Weights are added up per bucket (monotone in ``order``) to find the one
    bucket of a group in which its limit falls. Only the rows of that bucket are
    shuffled and sorted; a filter on the bucket decides all others where they are.
    """
    weight = F.lit(1) if weight is None else weight
    rows = df.withColumn("__bucket", bucket).withColumn("__weight", weight.cast("long"))
    names = [f"__group{i}" for i in range(len(group))]
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(group, names)], F.lit(True))
    running = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    sums = (rows.groupBy(*group, "__bucket").agg(F.sum("__weight").alias("__sum"))
            .withColumn("__through", F.sum("__sum").over(running)))
    wanted = limits.select(*[F.col(c).alias(n) for c, n in zip(group, names)], F.col("limit").alias("__limit"))
    beyond = F.col("__through") > F.col("__limit")
    cuts = stored(wanted.join(sums, same, "left").groupBy(*names).agg(
        F.min(F.when(beyond, F.col("__bucket"))).alias("__cut"),
        F.max(F.when(beyond, F.col("__limit") - F.col("__through") + F.col("__sum"))).alias("__rest")))
    joined = rows.join(broadcast_if_small(cuts), same).drop(*names)
    cut = (F.col("__bucket") == F.col("__cut")) & (F.col("__rest") > 0)
    clear = joined.where(~F.coalesce(cut, F.lit(False))).withColumn(out, F.when(
        F.col("__cut").isNull() | (F.col("__bucket") < F.col("__cut")), F.col("__weight")).otherwise(F.lit(0)))
    before = Window.partitionBy(*group, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("__rest") - F.coalesce(F.sum("__weight").over(before), F.lit(0))
    edge = joined.where(cut).withColumn(out, F.greatest(F.lit(0), F.least(F.col("__weight"), left)))
    return clear.unionByName(edge).drop("__bucket", "__weight", "__cut", "__rest")


def random_share_of_first(df: DataFrame, group: Sequence[str], limits: DataFrame, key: str, salt: str, seed: int,
                          digits: int = 4, out: str = "share") -> DataFrame:
    """:func:`share_of_first` in the seeded random order of ``key``: 1 for
    exactly ``limit`` random rows of each group, 0 for the others."""
    order = [seeded_hash(key, salt, seed), F.col(key)]
    return share_of_first(df, group, limits, order, seeded_bucket(key, salt, seed, digits), out=out)


def global_position(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                    out: str = "pos") -> DataFrame:
    """1-based position of every row in one global order, without a window
    over the whole table.

    Rows are range-partitioned by the order (Spark samples the bounds, so
    partitions are balanced even when most rows share a prefix); the
    partition id is then a bucket that is monotone in the order, and
    :func:`position` turns per-bucket counts into offsets.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("__range", F.spark_partition_id())
    # Spark may sample other bounds when a plan is computed again, so the rows are
    # stored with their partition before they are counted and numbered.
    return position(stored(ranged), [], order, F.col("__range"), out).drop("__range")
