"""Exact sizes, repeatability and partition independence of sampling, and
the bucketed rank against a plain row_number."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from thorax.functions.ranking import id_position, random_position


def _scans(spark, n_pos=37, n_neg=23, extra=None):
    rows = [(i, "pool", f"p{i // 2}", f"{i}.png", "positive", "a") for i in range(1, n_pos + 1)]
    rows += [(1000 + i, "pool", f"q{i}", f"n{i}.png", " Negative ", None) for i in range(n_neg)]
    rows += [(5000, "pool", None, "x.png", None, "a"), (5001, "pool", "z", "y.png", "viral", "b")]
    rows += extra or []
    return spark.createDataFrame(rows, "scan_id long, list_name string, patient_id string, filename string, "
                                       "class string, source string")


def test_position_equals_row_number_with_skew_and_null_groups(spark):
    rows = [(i, "hot" if i % 10 else ("cold" if i % 20 else None)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "k long, g string").repartition(7)
    got = id_position(df, ["g"], "k", 37).select("k", "pos")
    want = df.select("k", F.row_number().over(Window.partitionBy("g").orderBy("k")).alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_random_position_is_a_permutation_independent_of_partitioning(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "k").withColumn("g", F.col("k") % 3)
    a = {r["k"]: r["pos"] for r in random_position(df.repartition(1), ["g"], "k", "s", 7).collect()}
    b = {r["k"]: r["pos"] for r in random_position(df.repartition(9), ["g"], "k", "s", 7).collect()}
    assert a == b
    for g in range(3):
        ps = sorted(p for k, p in a.items() if k % 3 == g)
        assert ps == list(range(1, len(ps) + 1))


def test_global_position_equals_row_number_on_skewed_values(spark):
    from thorax.functions.ranking import global_position
    rows = [(f"v{i % 997:04d}" if i % 3 else None if i % 7 == 0 else f"u{i}", 1 + (i % 5 == 0) * (i % 4))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "value string, n long").dropDuplicates(["value"])
    order = [F.desc("n"), F.asc_nulls_last("value")]
    got = global_position(df, order, partitions=7).select("value", "pos")
    want = df.select("value", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
