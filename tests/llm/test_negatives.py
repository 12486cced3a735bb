"""Hard negatives against brute force. All vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from thorax.llm import negatives

SCHEMA = "vec_id bigint, label string, embedding array<float>, score string, anchor int"


def brute(rows, every):
    valid = [(i, y, [max(-2 ** 22, min(2 ** 22, math.floor(256 * x))) for x in v]) for i, y, v, *_ in rows
             if None not in (i, y, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, label, v in [r for r in valid if r[0] % every == 0]:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, y) for i, y, w in valid if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            inside = [(n, t) for t, n, y in scored if y != label and -50 * s <= -100 * t <= -95 * s][:3]
            found += [(a, p, k + 1, n, -s, -t) for k, (n, t) in enumerate(inside)]
    return sorted(found)


def vectors(seed, n, labels):
    rng = random.Random(seed)
    centre = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(3)]
    return [(i, rng.choice(labels), [c + rng.gauss(0, 0.7) for c in rng.choice(centre)], "x", 0) for i in range(n)]


@pytest.mark.parametrize("pairs_at_once, rows_per_block", [(1 << 21, 32_768), (50, 20)])
def test_negatives_equal_brute_force(spark, monkeypatch, pairs_at_once, rows_per_block):
    monkeypatch.setattr(negatives, "PAIRS_AT_ONCE", pairs_at_once)
    monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", rows_per_block)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", rows_per_block)
    rows = vectors(1, 300, "abc") + [(400, None, [1.0] * 8, "x", 0), (401, "a", None, "x", 0), (402, "a", [None] * 8, "x", 0),
                                     (403, "b", [math.nan] * 8, "x", 0), (404, "b", [math.inf] * 8, "x", 0),
                                     (405, "b", [], "x", 0), (410, "c", [3.0], "x", 0), (None, "a", [1.0] * 8, "x", 0),
                                     (420, "b", [1e30] + [0.0] * 7, "x", 0), (430, "d", [1.0] * 8, "x", 0)]
    rows += [(500 + i, "ab"[i % 2], [0.5] * 8, "x", 0) for i in range(40)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 10)


def test_scores_of_zero_keep_negatives_with_smaller_ids(spark):
    rows = [(10, "a", [1.0, 0.0], "", 0), (5, "b", [0.0, 1.0], "", 0), (7, "a", [0.0, 1.0], "", 0), (8, "b", [0.0, 2.0], "", 0)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 10).collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in got] == [(7, 1, 5), (7, 2, 8)]


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame(vectors(2, 60, "ab") * 2, SCHEMA)
    got = negatives.hard_negatives(rows, F.col("vec_id") % 20 == 0).collect()
    assert {r.anchor_id for r in got} <= {0, 20, 40} and all(r.anchor_id != r.positive_id for r in got)
    assert len({(r.anchor_id, r.positive_id, r["rank"], r.negative_id) for r in got}) > 9
    assert negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
