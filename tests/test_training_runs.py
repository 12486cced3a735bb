"""Monitored training of several runs against a plain NumPy version."""

import shutil

import numpy as np
import pytest

from thorax.plans import models

RUNS = [("007", 0.5, 4, None), ("b", 0.5, 2, 9), ("c", 0.1, 4, 0)]


@pytest.fixture
def tables(spark, tmp_path):
    rng = np.random.default_rng(5)
    scans, feats = [], []
    for i in range(60):
        y = i % 2
        name = "pool" if i < 40 else "valid" if i < 55 else "competition"
        scans.append((i, name, f"{i}.png", None if name == "competition" else ("positive" if y else "negative")))
        feats.append((i, i, "2024-01-01", (rng.normal(size=32) + 0.4 * y).tolist()))
    spark.createDataFrame(scans, "scan_id long, list_name string, filename string, class string").write.parquet(
        str(tmp_path / "scans.parquet"))
    (spark.createDataFrame(feats, "feature_id long, scan_id long, at string, embedding array<float>")
     .selectExpr("feature_id", "scan_id", "to_timestamp_ntz(at) AS extracted_at", "embedding")
     .write.parquet(str(tmp_path / "features.parquet")))
    spark.createDataFrame(RUNS, "run string, learning_rate double, max_epochs int, patience int").write.parquet(
        str(tmp_path / "runs.parquet"))
    x, y = np.array([f[3] for f in feats], dtype=np.float32).astype(float), np.arange(60) % 2
    return str(tmp_path), x, y


def plain_history(x, y, rate, epochs, patience):
    w, b, best, waited, out = np.zeros((2, 32)), np.zeros(2), 0.0, 0, []

    def figures(part):
        z = x[part] @ w.T + b
        p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
        return p, -np.log(p[np.arange(len(p)), y[part]]).mean(), ((p[:, 1] > p[:, 0]) == y[part]).mean()

    for epoch in range(1, epochs + 1):
        p, train_loss, train_acc = figures(slice(0, 40))
        pull = p - np.eye(2)[y[:40]]
        w, b = w - rate * pull.T @ x[:40] / 40, b - rate * pull.mean(axis=0)
        _, test_loss, test_acc = figures(slice(40, 55))
        saved = test_acc > best
        promoted = saved and test_acc < train_acc
        best = test_acc if promoted else best
        waited = 0 if saved else waited + 1
        out.append((epoch, train_loss, train_acc, test_loss, test_acc, saved, promoted))
        if patience is not None and waited > patience:
            break
    return out


def test_each_run_trains_by_its_own_settings_and_resumes(spark, tables, tmp_path):
    root, x, y = tables
    whole, part = str(tmp_path / "whole"), str(tmp_path / "part")
    rows = sorted(map(tuple, models.train_and_monitor(spark, root, whole).collect()))
    for run, rate, epochs, patience in RUNS:
        got, want = [r[1:] for r in rows if r[0] == run], plain_history(x, y, rate, epochs, patience)
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[:5] == pytest.approx(w[:5]) and g[5:7] == w[5:7]
        promoted = [g[0] for g in got if g[6]]
        assert [g[0] for g in got if g[7]] == promoted[-1:]
    # A job that was stopped after two epochs ends like the unbroken one.
    for k in range(3):
        (tmp_path / "part" / "steps").mkdir(parents=True, exist_ok=True)
        shutil.copy(f"{whole}/steps/{k}.json", f"{part}/steps/{k}.json")
    assert sorted(map(tuple, models.train_and_monitor(spark, root, part).collect())) == rows
    heads = spark.read.parquet(f"{part}/heads")
    assert heads.where("kind = 'final'").count() == 2 * len(RUNS)
    # Runs that share a model share its predictions for the five competition scans.
    winners = heads.where("kind = 'winner'").select("learning_rate", "epoch").distinct()
    predicted = spark.read.parquet(f"{part}/competition_predictions")
    assert predicted.count() == predicted.join(winners, ["learning_rate", "epoch"]).count() == 5 * winners.count()


def test_a_rate_stops_with_its_last_run():
    from thorax.operators.models import trains_on
    flat = [(0.9, 0.5)] * 4
    assert trains_on(flat[:3], 10, 2) and not trains_on(flat, 10, 2) and trains_on(flat, 10, None) and not trains_on(flat, 4, None)
    assert trains_on([(0.4, 0.5)] * 9, 10, 0)  # saved but never promoted: every epoch beats the best of zero


def test_training_rows_are_packed_into_few_blocks(spark, monkeypatch):
    from thorax.operators import models as operators
    rng = np.random.default_rng(8)
    x, y = rng.normal(size=(50, 3)), np.arange(50) % 2
    data = spark.createDataFrame([(v.tolist(), int(k), i < 35) for i, (v, k) in enumerate(zip(x, y))],
                                 "x array<double>, y int, train boolean").coalesce(1)
    monkeypatch.setattr(operators, "BLOCK_ROWS", 20)
    blocks = operators.packed_rows(data, 3).collect()
    assert [len(b.y) // 8 for b in blocks] == [20, 20, 10]
    for name, kind, want in (("x", np.float64, x.ravel()), ("y", np.float64, y), ("train", bool, np.arange(50) < 35)):
        assert np.array_equal(np.frombuffer(b"".join(b[name] for b in blocks), kind), want)
