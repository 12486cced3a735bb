"""Streaming merge, model jobs and image operators through Spark."""

import datetime
import os
import tempfile

import numpy as np
import pytest

from thorax.functions import png
from thorax.operators import images as I
from thorax.operators import models as MD
from thorax.sources import images as SI
from thorax.streaming import predictions as SP

T0 = datetime.datetime(2024, 1, 1)


def _deliveries():
    rows = []
    pid = 0
    for scan in range(1, 41):
        for copy in range(1 + scan % 3):  # re-deliveries with later timestamps
            pid += 1
            rows.append((pid, "r", "best", scan, (scan + copy) % 2 if scan != 7 else None, [0.4, 0.6],
                         T0 + datetime.timedelta(minutes=scan + 10 * copy)))
    rows.append((pid + 1, "r", "best", 3, 1, [0.1, 0.9], T0 + datetime.timedelta(minutes=3 + 20)))  # tie on time
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, SP.PREDICTION_SCHEMA)


def _brute_latest(rows):
    best = {}
    for r in rows:
        k = (r[1], r[2], r[3])
        if k not in best or (r[6], r[0]) > (best[k][6], best[k][0]):
            best[k] = r
    return {k: (v[0], v[4]) for k, v in best.items()}


def test_upsert_is_the_same_for_any_batching_and_replay(spark):
    rows = _deliveries()
    want = _brute_latest(rows)
    for order in ([0, 1, 2], [2, 1, 0, 2, 0]):
        table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
        for b in order:
            SP.upsert_into(spark, table, _df(spark, [r for i, r in enumerate(rows) if i % 3 == b]), f"b{b}")
        got = {(r["run"], r["tag"], r["scan_id"]): (r["pred_id"], r["y_pred"])
               for r in SP.read_latest(spark, table).collect()}
        assert got == want


def test_stream_restart_neither_loses_nor_double_counts(spark):
    rows = _deliveries()
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, state, sink = (os.path.join(base, x) for x in ("src", "state", "sink"))
    _df(spark, rows[:50]).write.parquet(os.path.join(src, "a"))
    SP.stream_effective_predictions(spark, src + "/*", state, sink).awaitTermination()
    _df(spark, rows[50:]).write.parquet(os.path.join(src, "b"))
    SP.stream_effective_predictions(spark, src + "/*", state, sink).awaitTermination()  # restart
    got = {(r["run"], r["tag"], r["scan_id"]): (r["pred_id"], r["y_pred"]) for r in SP.read_latest(spark, sink).collect()}
    assert got == _brute_latest(rows)


def test_linear_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 4)).astype(np.float32)
    w = rng.normal(size=(2, 4))
    b = [0.1, -0.2]
    df = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(20)], "scan_id long, embedding array<float>")
    got = {r["scan_id"]: r for r in MD.score_linear(df, MD.LinearModel(w.tolist(), b)).collect()}
    z = x.astype(np.float64) @ w.T + np.array(b)
    p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
    for i in range(20):
        assert got[i]["scores"] == pytest.approx(p[i].tolist())
        assert got[i]["y_pred"] == int(p[i, 1] > p[i, 0])


def test_softmax_training_matches_numpy_gradient_descent(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 3))
    y = (x[:, 0] + 0.3 * rng.normal(size=40) > 0).astype(int)
    train = np.arange(40) < 30
    df = spark.createDataFrame([([float(v) for v in x[i]], int(y[i]), bool(train[i])) for i in range(40)],
                               "x array<double>, y int, train boolean")
    state = MD.train_softmax(df, epochs=3, lr=0.5, patience=None, dim=3)
    w = np.zeros((2, 3))
    bias = np.zeros(2)
    for _ in range(3):
        z = x[train] @ w.T + bias
        p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
        g = p - np.eye(2)[y[train]]
        w -= 0.5 * g.T @ x[train] / train.sum()
        bias -= 0.5 * g.mean(axis=0)
    assert np.allclose(state.weights, w) and np.allclose(state.bias, bias)
    assert [r.epoch for r in state.records] == [1, 2, 3]


def test_ellipse_axes_match_eigen_decomposition(spark):
    params = spark.createDataFrame([(0, 10, 0.0, 0.0, 2.0, 1.0, 0.6)],
                                   "y int, n long, mx double, my double, vxx double, vyy double, vxy double")
    row = MD.class_ellipses(params, 1).first()
    vals, vecs = np.linalg.eigh(np.array([[2.0, 0.6], [0.6, 1.0]]))
    assert row["axis_major"] == pytest.approx(2 * np.sqrt(vals[1]))
    assert row["axis_minor"] == pytest.approx(2 * np.sqrt(vals[0]))
    v = vecs[:, 1]
    angle = np.degrees(np.arctan2(v[1], v[0]))
    angle = angle - 180 if angle > 90 else angle + 180 if angle <= -90 else angle
    assert row["angle_deg"] == pytest.approx(angle)


def _image_table(spark):
    """Small non-square images with three different channels, one grey, one broken."""
    rows = []
    for i, (h, w) in enumerate([(8, 13), (12, 9), (5, 5)]):
        r, c = np.mgrid[0:h, 0:w]
        px = np.stack([(31 * i + 17 * r * r + 29 * c + 7 * r * c + 53 * ch) % 256 for ch in range(3)], axis=2)
        rows.append((i, f"/x/{i}.png", png.encode(px.astype(np.uint8))))
    rows.append((3, "/x/3.png", png.encode(np.arange(30, dtype=np.uint8).reshape(5, 6))))
    rows.append((4, "/x/4.png", b"\x89PNG\r\n\x1a\nbroken"))
    return spark.createDataFrame(rows, "file_id long, path string, content binary")


def _pixels(img):
    return np.frombuffer(img["data"], dtype=np.uint8).reshape(img["height"], img["width"], 3)


def test_read_images_and_rejects(spark):
    files = _image_table(spark)
    images, rejected = SI.read_images(files)
    got = {r["file_id"]: r for r in images.collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert np.array_equal(_pixels(got[3]["image"])[:, :, 2], np.arange(30).reshape(5, 6))
    assert [(r["file_id"], r["reason"]) for r in rejected.collect()] == [(4, "truncated")]


def test_channel_histogram_matches_numpy(spark):
    images = SI.readable_images(_image_table(spark))
    base = [_pixels(r["image"]) for r in images.collect()]
    got = {(r["channel"], r["bin"]): r["n"] for r in I.channel_histogram(images.repartition(3)).collect()}
    assert len(got) == 768
    for c in range(3):
        levels = np.concatenate([b[:, :, c].ravel() for b in base]).astype(np.float64)
        v = 2 * levels / 255 - 1
        bins = np.minimum(255, np.floor((v + 1) * 128)).astype(int)
        want = np.bincount(bins, minlength=256)
        assert [got[(c, b)] for b in range(256)] == want.tolist()


def test_epoch_loss_takes_a_row_loss(spark):
    from thorax.operators import metrics as E
    rows = [("r", "t", i, 1, [0.5, 0.5]) for i in range(4)]
    df = spark.createDataFrame(rows, "run string, tag string, scan_id long, y int, scores array<double>")
    got = E.epoch_loss(df, 2, row_loss=E.log_loss).first()
    assert got["loss"] == pytest.approx(np.log(2))
