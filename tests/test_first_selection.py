"""Exact draws and quantile buckets against plain windows over small made-up rows."""

import random

from pyspark.sql import functions as F

from thorax.functions.joins import broadcast_if_small
from thorax.functions.ranking import id_buckets, id_position, random_position, random_share_of_first, share_of_first

ROWS = [(i, ("a", "b", None)[i % 7 % 3], random.Random(i).randrange(9)) for i in range(400)]


def table(spark):
    return spark.createDataFrame(ROWS, "k bigint, g string, w int").repartition(5)


def test_random_draw_keeps_the_rows_that_a_full_ranking_keeps(spark):
    df = table(spark)
    limits = spark.createDataFrame([("a", 10), ("b", 0), (None, 5000)], "g string, limit bigint")
    want = {r.k for r in random_position(df, ["g"], "k", "s", 3).collect()
            if r.pos <= {"a": 10, "b": 0, None: 5000}[r.g]}
    for digits in (1, 4):
        got = random_share_of_first(df, ["g"], limits, "k", "s", 3, digits=digits).collect()
        assert len(got) == len(ROWS) and {r.k for r in got if r.share} == want


def test_weights_fill_a_limit_exactly(spark):
    limits = spark.createDataFrame([("a", 101), ("b", 37)], "g string, limit bigint")
    got = share_of_first(table(spark), ["g"], limits, [F.col("k")], F.floor(F.col("k") / 50), F.col("w")).collect()
    want, left = {}, {"a": 101, "b": 37}
    for k, g, w in ROWS:
        if g:
            want[k] = min(w, left[g])
            left[g] -= want[k]
    assert {r.k: r.share for r in got} == want


def test_only_the_bucket_of_the_cut_is_sorted(spark):
    df = table(spark)
    drawn = random_share_of_first(df, [], spark.createDataFrame([(100,)], "limit bigint"), "k", "s", 3)
    assert drawn.where("share = 1").count() == 100
    plan = drawn._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") == 1 and "__bucket" in plan.split("Window")[1]


def test_an_outlying_id_does_not_crowd_a_bucket(spark):
    keys = [*range(1000), 10 ** 15, -10 ** 12, None]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    for rows_per_bucket in (100_000, 4):
        buckets = df.select("k", id_buckets(df, "k", rows_per_bucket).alias("b"))
        assert max(r["count"] for r in buckets.groupBy("b").count().collect()) <= 1000 / 64 + 2
        got = id_position(df, [], "k", id_buckets(df, "k", rows_per_bucket)).collect()
        assert [r.k for r in sorted(got, key=lambda r: r.pos)] == sorted(keys, key=lambda k: (k is not None, k))
    assert id_position(df.limit(0), [], "k", id_buckets(df.limit(0), "k")).count() == 0


def test_broadcast_is_decided_by_size(spark):
    df = spark.createDataFrame([("x" * 1000, [1.0] * 50, [("a", b"bb")])] * 20,
                               "t string, v array<double>, s array<struct<a:string,b:binary>>")
    hinted = lambda limit: "broadcast" in broadcast_if_small(df, limit)._jdf.queryExecution().logical().toString().lower()
    assert hinted(40_000) and not hinted(20_000)
