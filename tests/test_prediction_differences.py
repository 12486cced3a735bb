"""Differences between prediction sets, worked out by hand on made-up rows."""

import datetime

from thorax.operators.metrics import compare_prediction_sets

SCHEMA = "pred_id bigint, run string, tag string, scan_id bigint, y_pred int, written_at timestamp_ntz"


def predictions(spark, *rows):
    day = lambda d: datetime.datetime(2024, 1, d)
    return spark.createDataFrame([(i, run, tag, scan, y, day(d)) for i, (run, tag, scan, y, d) in enumerate(rows)], SCHEMA)


def test_counts_of_two_sets(spark):
    table = predictions(
        spark,
        ("r", "best", 1, 0, 1), ("r", "final", 1, 0, 1),        # equal
        ("r", "best", 63, 1, 1), ("r", "final", 63, 0, 1),      # differ, last bit of a word
        ("r", "best", 64, 1, 1), ("r", "final", 64, 1, 1),      # equal, first bit of the next
        ("r", "best", 65, 0, 1), ("r", "final", 65, 1, 1),      # differ, but delivered again as equal
        ("r", "best", 65, 1, 2),
        ("r", "best", -5, 1, 1), ("r", "best", 900, 0, 1),      # only in the first set
        ("r", "final", 7, 0, 1), ("r", "final", 8, None, 1),    # only in the second; the null is no prediction
        ("s", "best", 1, 1, 1))                                 # a run with one set has no pair
    got = [tuple(r) for r in compare_prediction_sets(table).collect()]
    assert got == [("r", "best", "r", "final", 4, 1, 2, 1)]


def test_chosen_pairs_across_runs(spark):
    table = predictions(spark, ("r", "t", 1, 0, 1), ("s", "t", 1, 1, 1), ("s", "t", 2, 1, 1))
    pairs = spark.createDataFrame([("r", "t", "s", "t"), ("s", "t", "s", "t"), ("r", "t", "gone", "t")],
                                  "run_a string, tag_a string, run_b string, tag_b string")
    got = sorted(tuple(r) for r in compare_prediction_sets(table, pairs).collect())
    assert got == [("r", "t", "gone", "t", 0, 0, 1, 0), ("r", "t", "s", "t", 1, 1, 0, 1), ("s", "t", "s", "t", 2, 0, 0, 0)]
