"""Choosing checkpoints, hard images and decision regions on small hand-made tables."""

import math

from pyspark.sql import functions as F
from thorax.operators import metrics as E
from thorax.operators import models as MD

PREDICTIONS = "pred_id long, run string, tag string, scan_id long, y_pred int, written_at timestamp_ntz"


def predictions(spark, rows):
    stamped = [(i, run, tag, scan, y, f"2024-01-{day:02d} 00:00:00") for i, (run, tag, scan, y, day) in enumerate(rows)]
    schema = PREDICTIONS.replace("timestamp_ntz", "string")
    return spark.createDataFrame(stamped, schema).withColumn("written_at", F.to_timestamp_ntz("written_at"))


def test_misread_scans_counts_sets_by_their_latest_prediction(spark):
    scans = spark.createDataFrame(
        [(1, "a.png", None, " Positive"), (2, "b.png", "s", "negative"), (3, "c.png", "s", "viral"), (4, "d.png", "s", "negative")],
        "scan_id long, filename string, source string, class string")
    found = E.misread_scans(predictions(spark, [
        ("r", "best", 1, 1, 1), ("r", "best", 1, 0, 2),  # the later one is wrong
        ("r", "final", 1, 1, 1), ("r", "final", 2, 1, 1), ("r", "final", 2, None, 2),  # no prediction any more
        ("q", "final", 2, 0, 1), ("q", "final", 3, 1, 1)]), scans)
    assert sorted(map(tuple, found.collect())) == [(1, "a.png", None, 1, 2, 1, 0.5), (2, "b.png", "s", 0, 1, 0, 0.0)]


def test_regions_take_any_density(spark):
    cells = MD.grid(spark, 3, 0.0, 2.0, 10.0, 20.0)
    assert [tuple(r) for r in cells.orderBy("i", "j").collect()][:4] == [
        (0, 0, 0.0, 10.0), (0, 1, 0.0, 15.0), (0, 2, 0.0, 20.0), (1, 0, 1.0, 10.0)]

    def step(x, y, fitted):
        return F.when(x >= fitted["from"], F.lit(fitted["height"]))

    found = MD.assign_by_density(cells, {0: {"from": 1, "height": 0.5}, 1: {"from": 2, "height": 0.5}}, density=step)
    assert {(r["i"], r["cls"], r["density"]) for r in found.collect()} == {(0, 0, 0.0), (1, 1, 0.5), (2, 1, 0.5)}


def test_normal_density_at_its_mean_and_without_spread(spark):
    unit = {"mx": 1.0, "my": 2.0, "vxx": 1.0, "vyy": 4.0, "vxy": 0.0}
    flat = {**unit, "vyy": 0.0}
    point = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    row = MD.assign_by_density(point, {0: flat, 1: unit}).first()
    assert row["cls"] == 2 and math.isclose(row["density"], 1 / (4 * math.pi))
    assert MD.assign_by_density(point, {0: flat}).first()["cls"] == 0
