"""Checkpoint rule, metrics and log parsing on small hand-built inputs."""

import random

import pytest
from thorax.operators import metrics as E
from thorax.sources import logs as L
from thorax.sources import manifests as SM

HIST = "run string, epoch int, train_acc double, test_acc double"


def _brute_rule(rows, patience):
    """The monitoring loop as a trainer runs it, epoch by epoch."""
    best, since, out, stopped, winner = 0.0, 0, {}, False, None
    for epoch, train, test in rows:
        if stopped:
            out[epoch] = dict(saved=False, promoted=False, stop=False, after_stop=True)
            continue
        saved = test > best
        promoted = saved and test < train
        if promoted:
            best, winner = test, epoch
        since = 0 if saved else since + 1
        stop = patience is not None and since > patience
        out[epoch] = dict(saved=saved, promoted=promoted, stop=stop, after_stop=False, since_saved=since)
        stopped = stop
    for e in out:
        out[e]["winner"] = e == winner
    return out


def _pairs(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame([("r", "t", i, y, p) for i, (y, p) in enumerate(rows)],
                                 "run string, tag string, scan_id long, y int, y_pred int")


def test_published_report_numbers(spark):
    pairs = _pairs(spark, 200, 0, 2, 198)
    m = E.binary_metrics(pairs).first()
    assert m["accuracy"] == pytest.approx(0.995)
    assert m["precision"] == pytest.approx(1.0) and m["recall"] == pytest.approx(0.99)
    assert m["f1"] == pytest.approx(0.994975, abs=1e-6)
    scores = {r["orientation"]: r["score"] for r in E.weighted_score(pairs).collect()}
    assert scores["default"] == pytest.approx(15.920198, abs=1e-6)
    assert scores["trainer"] == pytest.approx(15.920495, abs=1e-6)


def test_all_zero_predictions_have_null_precision(spark):
    m = E.binary_metrics(_pairs(spark, 5, 0, 4, 0)).first()
    assert m["precision"] is None and m["f1"] is None and m["recall"] == 0.0
    report = {r["label"]: r for r in E.classification_report(_pairs(spark, 5, 0, 4, 0)).collect()}
    assert report["1"]["precision"] == 0.0 and report["accuracy"]["support"] == 9
    cm = E.confusion_matrix(_pairs(spark, 5, 0, 4, 0)).collect()
    assert len(cm) == 4 and sum(r["n"] for r in cm) == 9


def test_top_class_ties_go_to_the_lowest_index(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5], 0), (2, [0.2, 0.8], 0), (3, [0.9, 0.1], None)],
                               "pred_id long, scores array<double>, y_pred int")
    got = {r["pred_id"]: r for r in E.top_class(df).collect()}
    assert got[1]["top"] == 0 and got[1]["agrees"] is True
    assert got[2]["top"] == 1 and got[2]["agrees"] is False
    assert got[3]["agrees"] is None


def test_epoch_loss_weighs_batches_equally(spark):
    rows = [("r", "t", i, 1, [0.0, 1.0] if i < 50 else [1.0, 0.0]) for i in range(60)]
    df = spark.createDataFrame(rows, "run string, tag string, scan_id long, y int, scores array<double>")
    got = E.epoch_loss(df, 50).first()
    assert got["n"] == 60
    assert got["loss"] == pytest.approx((-1.0 + 0.0) / 2)
    assert got["loss_by_row"] == pytest.approx(-50 / 60)


LOG = [
    "[2024-07-06 01:09:06.704830]: CONFIG: run=x arch=r34",
    "    optimizer: sgd",
    "",
    "[2024-07-06 01:14:44.996635]:     epoch 1 > Training: [LOSS: -0.5437 | ACC: 0.6144] | Testing: "
    "[LOSS: -0.4920 | ACC: 0.5750] Ellapsed: 291.84 s | rate:44.45449",
    "[2024-07-06 01:20:00.000000]:     epoch 2 > Training: [LOSS: -0.6 | ACC: 0.7] | Testing: [LOSS: -0.5 | ACC: 0.6] "
    "Ellapsed: 290 s | rate:44",
    "[2024-07-06 02:00:00.000000]: > interrupted, resuming from last checkpoint",
    "[2024-07-06 02:10:00.500000]:     epoch 2 > Training: [LOSS: -0.61 | ACC: 0.71] | Testing: [LOSS: -0.51 | ACC: 0.61] "
    "Ellapsed: 295.5 s | rate:43.1",
    "[2024-07-06 02:15:00.000000]:     epoch 3 > Training: [LOSS: -0.7 | ACC: 0.8] | Testing: [LO",
]


def test_logs_last_occurrence_wins_and_cut_lines_are_ignored(spark):
    df = spark.createDataFrame([("x", i + 1, line) for i, line in enumerate(LOG)], "run string, line_no int, line string")
    got = {r["epoch"]: r for r in L.logs_to_history(df).collect()}
    assert sorted(got) == [1, 2]
    assert got[2]["train_acc"] == 0.71 and got[2]["test_time"] == 43.1 and got[2]["train_time"] == 295.5
    assert str(got[1]["ts"]) == "2024-07-06 01:14:44.996635"
    counts = L.unparsed_counts(df).first()
    assert counts["summaries"] == 3 and counts["unparsed"] == 4


# Made-up list lines for the test, with every kind of defect.
LINES = ["p1 a.png positive src", "p2 b.png negative src\r", "", "   ", "p3 c.png Positive src",
         "p4 d.png positive", "p5  e.png positive src", "p6\tf.png positive src", "007 ü.png negative src",
         "p8 g.png positive src extra"]


def test_manifest_line_statuses(spark):
    df = spark.createDataFrame([(i, "l.txt", i, line) for i, line in enumerate(LINES)],
                               "line_id long, list_file string, line_no int, line string")
    got = {r["line_id"]: r for r in SM.parse_manifest_lines(df).collect()}
    assert [got[i]["status"] for i in range(len(LINES))] == [
        "ok", "ok", "empty", "empty", "bad_class", "field_count", "field_count", "field_count", "ok", "field_count"]
    assert got[1]["source"] == "src" and got[1]["y"] == 0
    assert got[8]["patient_id"] == "007" and got[8]["filename"] == "ü.png"
    assert got[4]["filename"] is None and got[4]["y"] is None


def test_strict_label_encoding_fails_on_unknown_class(spark):
    from thorax.operators import manifest as M
    # Made-up list lines for the test: one with an unknown class word.
    scans = spark.createDataFrame([(1, "pool", "positive"), (2, "pool", "viral")],
                                  "scan_id long, list_name string, class string")
    with pytest.raises(Exception, match="unknown class for scan 2"):
        M.encode_labels_strict(scans).collect()
    encoded, rejected = M.encode_labels(scans)
    assert [r["scan_id"] for r in encoded.collect()] == [1]
    assert [(r["scan_id"], r["reason"]) for r in rejected.collect()] == [(2, "unknown class")]
