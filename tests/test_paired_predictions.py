"""Pairing of prediction sets with the labels that they should predict."""

from thorax.operators.metrics import align_predictions


def test_missing_predictions_follow_without_a_shuffle_of_all_pairs(spark):
    scans = spark.createDataFrame([(i, "valid" if i < 6 else "pool", "positive" if i % 2 else "negative") for i in range(8)],
                                  "scan_id long, list_name string, class string")
    runs = spark.createDataFrame([("a", "valid"), ("b", "pool")], "run string, eval_list string")
    made = [("a", "best", 1, 1), ("a", "best", 7, 0), ("a", "last", 90, 1), ("b", None, 7, 1), ("c", "best", 0, 0)]
    predictions = spark.createDataFrame([(k, *row) for k, row in enumerate(made)],
                                        "pred_id long, run string, tag string, scan_id long, y_pred int").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' AS written_at")
    found = align_predictions(predictions, scans, runs)
    rows = {tuple(r) for r in found.collect()}
    assert rows == {
        ("a", "best", 1, 1, 1, "paired"), ("a", "best", 7, 1, 0, "paired"), ("a", "last", 90, None, 1, "no_label"),
        ("b", None, 7, 1, 1, "paired"), ("c", "best", 0, 0, 0, "paired"),
        *{("a", "best", i, i % 2, None, "no_prediction") for i in (0, 2, 3, 4, 5)},
        *{("a", "last", i, i % 2, None, "no_prediction") for i in range(6)},
        *{("b", None, i, i % 2, None, "no_prediction") for i in (6, 7)}}
    assert "FullOuter" not in found._jdf.queryExecution().optimizedPlan().toString()
