"""Model jobs on feature tables: linear scoring, Gaussian class densities,
covariance ellipses, MLlib classifier heads and a monitored softmax trainer.

Model parameters (a few weight vectors) are the only values that reach the
driver; rows never do. Scoring is a JVM-side expression (``zip_with`` and
``aggregate``) inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def dot(vec: Column | str, weights: Sequence[float] | Column) -> Column:
    """Dot product of an array column with a literal (or array column)."""
    v = F.col(vec) if isinstance(vec, str) else vec
    w = F.lit([float(x) for x in weights]) if not isinstance(weights, Column) else weights
    return F.aggregate(F.zip_with(v, w, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda acc, x: acc + x)


@dataclass
class LinearModel:
    """A linear two-class head: logits z_k = bias[k] + weights[k] . x."""
    weights: list[list[float]]
    bias: list[float]
    name: str = "model"

    def logits(self, x: Column | str) -> list[Column]:
        return [F.lit(b) + dot(x, w) for w, b in zip(self.weights, self.bias)]


def load_linear_models(model_weights: DataFrame, names: Sequence[str] | None = None) -> dict[str, LinearModel]:
    """Read linear heads from a ``model, class_index, weights, bias`` table.

    For a few models picked by name; to apply all models of a table, pass the
    table to :func:`score_many`."""
    df = model_weights.dropDuplicates(["model", "class_index"])
    if names is not None:
        df = df.where(F.col("model").isin(list(names)))
    rows = df.collect()
    models: dict[str, dict[int, tuple[list[float], float]]] = {}
    for r in rows:
        models.setdefault(r["model"], {})[int(r["class_index"])] = (list(r["weights"]), float(r["bias"]))
    out = {}
    for name, classes in models.items():
        ks = sorted(classes)
        out[name] = LinearModel([classes[k][0] for k in ks], [classes[k][1] for k in ks], name)
    return out


def softmax2(z0: Column, z1: Column) -> tuple[Column, Column]:
    """Two-class softmax, shifted by the larger logit for stability."""
    m = F.greatest(z0, z1)
    e0, e1 = F.exp(z0 - m), F.exp(z1 - m)
    return e0 / (e0 + e1), e1 / (e0 + e1)


def score_linear(features: DataFrame, model: LinearModel, x: str = "embedding") -> DataFrame:
    """Adds ``scores`` (class probabilities), ``y_pred`` (larger score,
    class 0 on ties) and ``p`` (that score). Row-local: results do not
    depend on partitioning or batching."""
    z0, z1 = model.logits(x)
    s0, s1 = softmax2(z0, z1)
    scored = features.withColumn("__s", F.array(s0, s1))
    y_pred = F.when(F.col("__s")[1] > F.col("__s")[0], F.lit(1)).otherwise(F.lit(0))
    return (scored.withColumn("scores", F.col("__s")).withColumn("y_pred", y_pred)
            .withColumn("p", F.col("scores")[F.col("y_pred")]).drop("__s"))


def score_many(features: DataFrame, model_weights: DataFrame, x: str = "embedding") -> DataFrame:
    """Every row scored by every linear head of a ``model, class_index,
    weights, bias`` table, with ``model, p0, p1, y_pred``.

    The heads stay a table of any length: one row per model meets every
    feature row, and the larger logit decides."""
    of = lambda c, k: F.max_by(c, F.when(F.col("class_index") == k, 1))
    heads = model_weights.groupBy("model").agg(of("weights", 0).alias("__w0"), of("bias", 0).alias("__b0"),
                                               of("weights", 1).alias("__w1"), of("bias", 1).alias("__b1"))
    scored = features.crossJoin(heads).withColumn("__z0", F.col("__b0") + dot(x, F.col("__w0"))).withColumn(
        "__z1", F.col("__b1") + dot(x, F.col("__w1")))
    p0, p1 = softmax2(F.col("__z0"), F.col("__z1"))
    return (scored.withColumns({"p0": p0, "p1": p1, "y_pred": (F.col("__z1") > F.col("__z0")).cast("int")})
            .drop("__w0", "__b0", "__w1", "__b1", "__z0", "__z1"))


def score_with(features: DataFrame, load_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
               x: str = "embedding") -> DataFrame:
    """Score rows with any model: adds ``scores`` and ``y_pred``, the class of
    the largest score (the first on ties).

    ``load_model`` is called once per task and returns a function from a matrix
    of feature rows to a matrix of class scores. Rows without a vector get null.
    """
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for vectors in batches:
            known = vectors.notna()
            scores = iter(np.asarray(model(np.stack(vectors[known].tolist())), dtype=float) if known.any() else ())
            yield pd.Series([next(scores) if k else None for k in known], dtype=object)

    scored = features.withColumn("scores", F.pandas_udf(predict, "array<double>")(F.col(x)))
    return scored.withColumn("y_pred", (F.array_position("scores", F.array_max("scores")) - 1).cast("int"))


# ---------------------------------------------------------------- densities

def gaussian_params(points: DataFrame, by: str = "y", x: str = "x", y: str = "y_coord") -> DataFrame:
    """Per class: mean, sample variances and covariance of two coordinates."""
    return points.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_samp(x).alias("vxx"), F.var_samp(y).alias("vyy"), F.covar_samp(x, y).alias("vxy"))


def gaussian_density(x: Column, y: Column, mx: float, my: float, vxx: float, vyy: float, vxy: float) -> Column:
    """Bivariate normal density; 0 for a degenerate covariance."""
    if None in (mx, my, vxx, vyy, vxy):
        return F.lit(None).cast("double")
    det = vxx * vyy - vxy * vxy
    if not det > 0:
        return F.lit(0.0)
    dx, dy = x - F.lit(mx), y - F.lit(my)
    q = (dx * dx * F.lit(vyy) - F.lit(2 * vxy) * dx * dy + dy * dy * F.lit(vxx)) / F.lit(det)
    return F.exp(F.lit(-0.5) * q) / F.lit(2 * math.pi * math.sqrt(det))


# The density of a class at (x, y), given the fitted values of the class.
Density = Callable[[Column, Column, dict], Column]


def normal_density(x: Column, y: Column, fitted: dict) -> Column:
    """The bivariate normal density with the mean and covariance of the class."""
    return gaussian_density(x, y, *[fitted[c] for c in ("mx", "my", "vxx", "vyy", "vxy")])


def assign_by_density(points: DataFrame, params: dict[int, dict], x: str = "x", y: str = "y",
                      density: Density = normal_density) -> DataFrame:
    """For every point the 1-based class with the highest density (first
    wins ties) and that density; class 0 when no density is positive.
    ``params`` maps class label -> mean and covariance (collected from
    :func:`gaussian_params`, one row per class), which ``density`` gets."""
    known = [F.coalesce(F.nanvl(density(F.col(x), F.col(y), params[k]), F.lit(0.0)), F.lit(0.0))
             for k in sorted(params)]
    scored = points.withColumn("__d", F.array(*known))
    best = F.greatest(F.array_max("__d"), F.lit(0.0))
    cls = F.when(best > 0, F.array_position("__d", best)).otherwise(F.lit(0)).cast("int")
    return scored.select(*points.columns, cls.alias("cls"), best.alias("density"))


def grid(spark: SparkSession, n: int, xmin: float, xmax: float, ymin: float, ymax: float) -> DataFrame:
    """``i, j, x, y``: n x n evenly spaced points, the limits included."""
    cell = spark.range(n * n).select(F.floor(F.col("id") / n).cast("int").alias("i"),
                                     (F.col("id") % n).cast("int").alias("j"))
    steps = max(n - 1, 1)

    def at(index: str, low: float, high: float) -> Column:
        return F.lit(low) + F.col(index) * F.lit(None if low is None else high - low) / steps

    return cell.select("i", "j", at("i", xmin, xmax).cast("double").alias("x"),
                       at("j", ymin, ymax).cast("double").alias("y"))


def class_ellipses(params: DataFrame, n_contours: int = 3) -> DataFrame:
    """Centre, axes 2k sqrt(lambda) and tilt (degrees in (-90, 90]) of the
    k-sigma ellipses of each class covariance, k = 1..n_contours."""
    a, c, b = F.col("vxx"), F.col("vyy"), F.col("vxy")
    half = (a + c) / 2
    root = F.sqrt(F.pow((a - c) / 2, 2) + b * b)
    l1, l2 = half + root, F.greatest(half - root, F.lit(0.0))
    angle = F.degrees(F.atan2(2 * b, a - c) / 2)
    k = F.explode(F.sequence(F.lit(1), F.lit(n_contours))).alias("k")
    return params.select("y", k, F.col("mx").alias("cx"), F.col("my").alias("cy"), l1.alias("l1"), l2.alias("l2"),
                         angle.alias("angle_deg"), "n").select(
        "y", "k", "cx", "cy", (2 * F.col("k") * F.sqrt("l1")).alias("axis_major"),
        (2 * F.col("k") * F.sqrt("l2")).alias("axis_minor"), "angle_deg", "n")


# ---------------------------------------------------------- MLlib heads

def to_vector(col: str = "embedding", out: str = "features") -> Column:
    from pyspark.ml.functions import array_to_vector
    return array_to_vector(F.col(col).cast("array<double>")).alias(out)


def fit_mlp_head(train: DataFrame, hidden: Sequence[int] = (16,), dim: int = 32, seed: int = 42,
                 max_iter: int = 200):
    """A one-hidden-layer perceptron (MLlib, L-BFGS over a distributed
    gradient) on standardised features. ``train`` has ``features, label``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StandardScaler

    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    mlp = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=[dim, *hidden, 2],
                                         seed=seed, maxIter=max_iter, blockSize=128)
    return Pipeline(stages=[scaler, mlp]).fit(train)


def save_and_reload(model, path: str):
    """Persist a pipeline model and load it back (as a scoring job would)."""
    from pyspark.ml import PipelineModel
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def positive_probability(predicted: DataFrame) -> DataFrame:
    """``p1`` from MLlib's probability vector and ``y_pred = p1 > 0.5``."""
    from pyspark.ml.functions import vector_to_array
    p1 = vector_to_array(F.col("probability"))[1]
    return predicted.withColumn("p1", p1).withColumn("y_pred", (F.col("p1") > 0.5).cast("int"))


# ------------------------------------------------- monitored softmax training

@dataclass
class EpochRecord:
    epoch: int
    train_loss: float
    train_acc: float
    test_loss: float | None = None
    test_acc: float | None = None
    saved: bool = False
    promoted: bool = False
    winner: bool = False


@dataclass
class TrainState:
    """Everything needed to resume training after the last finished epoch."""
    weights: list[list[float]]
    bias: list[float]
    records: list[EpochRecord] = field(default_factory=list)
    best: float = 0.0
    since_saved: int = 0
    stopped: bool = False
    winner_weights: list[list[float]] | None = None
    winner_bias: list[float] | None = None


def _sums(xs, y, train, weights, bias):
    """Sums over some rows: counts, losses and hits of both splits, and the gradient
    over training rows."""
    z = xs @ np.asarray(weights, dtype=np.float64).T + np.asarray(bias, dtype=np.float64)
    e = np.exp(z - z.max(axis=1, keepdims=True, initial=-np.inf))
    p = e / e.sum(axis=1, keepdims=True)
    loss = -np.log(np.maximum(np.where(y == 1, p[:, 1], p[:, 0]), 1e-300))
    correct = (p[:, 1] > p[:, 0]) == y
    r = (p[:, 1] - y)[train]
    return np.r_[train.sum(), loss[train].sum(), correct[train].sum(), (~train).sum(), loss[~train].sum(),
                 correct[~train].sum(), r.sum(), r @ xs[train]]


# Rows that are packed together: 8,192 vectors of 32 values take 2 MB.
BLOCK_ROWS = 1 << 13


def packed_rows(data: DataFrame, dim: int) -> DataFrame:
    """Rows of ``x`` (array of ``dim`` doubles), ``y`` and ``train`` as blocks of up to
    ``BLOCK_ROWS``, each column in one binary.

    Training reads all rows once an epoch. Python takes a block as it is, whereas
    arrays would be converted value by value every time."""
    from thorax.session import ship_package

    ship_package(data.sparkSession)

    def pack(batches):
        import pyarrow as pa

        waiting: list[tuple[np.ndarray, ...]] = []

        def block():
            columns = [np.concatenate(c).tobytes() for c in zip(*waiting)]
            return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["x", "y", "train"])

        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                if waiting and sum(len(y) for _, y, _ in waiting) + part.num_rows > BLOCK_ROWS:
                    yield block()
                    waiting = []
                waiting.append((np.asarray(part.column("x").flatten(), dtype=np.float64).reshape(-1, dim),
                                np.asarray(part.column("y"), dtype=np.float64), np.asarray(part.column("train")).astype(bool)))
        if waiting:
            yield block()

    return data.select("x", "y", "train").mapInArrow(pack, "x binary, y binary, train binary")


def _partial_stats(models: list[tuple[list[list[float]], list[float]]], dim: int):
    """Per partition and model: the sums over all its rows."""
    def run(batches):
        import pyarrow as pa

        sums = np.zeros((len(models), 7 + dim))
        for batch in batches:
            for x, y, train in zip(*batch.columns):
                xs = np.frombuffer(x.as_buffer(), np.float64).reshape(-1, dim)
                labels, chosen = np.frombuffer(y.as_buffer(), np.float64), np.frombuffer(train.as_buffer(), bool)
                sums += [_sums(xs, labels, chosen, *model) for model in models]
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], ["sums"])

    return run


STAT_NAMES = ("n_tr", "loss_tr", "acc_tr", "n_te", "loss_te", "acc_te", "g_b")


def _many_stats(blocks: DataFrame, models: Sequence[LinearModel], dim: int) -> list[dict]:
    """One job for all models over :func:`packed_rows`: each partition reduces its
    rows with NumPy (a matrix product for the gradient) to a few sums per model.
    Only these reach the driver, which adds them up: a shuffle of so few values
    would take longer than a pass over the rows."""
    partials = blocks.mapInArrow(_partial_stats([(m.weights, m.bias) for m in models], dim), "sums array<double>")
    names = list(STAT_NAMES) + [f"g{j}" for j in range(dim)]
    sums = np.zeros(len(models) * len(names))
    for part in partials.collect():
        sums += part["sums"]
    return [dict(zip(names, own)) for own in sums.reshape(len(models), -1).tolist()]


def _epoch_stats(blocks: DataFrame, model: LinearModel, dim: int) -> dict:
    return _many_stats(blocks, [model], dim)[0]


def train_softmax(data: DataFrame, epochs: int, lr: float, patience: int | None, dim: int = 32,
                  state: TrainState | None = None,
                  on_epoch: Callable[[TrainState], None] | None = None) -> TrainState:
    """Full-batch gradient descent on mean cross-entropy of a two-class
    softmax, from zero weights, with the monitoring rule of
    :mod:`thorax.operators.checkpoints` applied after every epoch.

    ``data`` holds ``x`` (array of ``dim`` doubles), ``y`` and ``train``
    (boolean: training row, else validation); it is read once. Each
    training pass also measures the previous epoch's weights on validation
    rows, so an epoch costs one job. Training metrics are measured during
    the pass (before the step), validation metrics after it.
    ``on_epoch`` runs after each finished epoch (to store a resumable state).
    """
    if state is None:
        state = TrainState(weights=[[0.0] * dim, [0.0] * dim], bias=[0.0, 0.0])
    if len(state.records) >= epochs:
        return state
    blocks = packed_rows(data, dim).persist()
    try:
        _train_epochs(blocks, state, epochs, lr, patience, dim, on_epoch)
    finally:
        blocks.unpersist()
    return state


def _train_epochs(blocks: DataFrame, state: TrainState, epochs: int, lr: float, patience: int | None, dim: int,
                  on_epoch: Callable[[TrainState], None] | None) -> None:
    """Take the steps of :func:`train_softmax` that ``state`` still lacks."""
    pending: EpochRecord | None = None
    for epoch in range(len(state.records) + 1, epochs + 2):
        if state.stopped:
            break
        model = LinearModel(state.weights, state.bias)
        stats = _epoch_stats(blocks, model, dim)
        if pending is not None:
            _finish_epoch(state, pending, stats, patience)
            if on_epoch:
                on_epoch(state)
            if state.stopped or epoch > epochs:
                break
        n = max(stats["n_tr"], 1)
        pending = EpochRecord(epoch, stats["loss_tr"] / n, stats["acc_tr"] / n)
        g = [stats[f"g{j}"] / n for j in range(dim)]
        gb = stats["g_b"] / n
        # Class 1 descends along the residual; class 0 along its negative.
        state.weights = [[w + lr * gj for w, gj in zip(state.weights[0], g)],
                         [w - lr * gj for w, gj in zip(state.weights[1], g)]]
        state.bias = [state.bias[0] + lr * gb, state.bias[1] - lr * gb]


def _finish_epoch(state: TrainState, rec: EpochRecord, stats: dict, patience: int | None) -> None:
    n = max(stats["n_te"], 1)
    rec.test_loss = stats["loss_te"] / n if stats["n_te"] else None
    rec.test_acc = stats["acc_te"] / n if stats["n_te"] else None
    acc = rec.test_acc if rec.test_acc is not None else 0.0
    rec.saved = acc > state.best
    rec.promoted = rec.saved and acc < rec.train_acc
    if rec.promoted:
        state.best = acc
        state.winner_weights = [list(w) for w in state.weights]
        state.winner_bias = list(state.bias)
        for r in state.records:
            r.winner = False
        rec.winner = True
    state.since_saved = 0 if rec.saved else state.since_saved + 1
    state.records.append(rec)
    if patience is not None and state.since_saved > patience:
        state.stopped = True


def trains_on(epochs: Sequence[tuple[float, float]], max_epochs: int, patience: int | None) -> bool:
    """Whether a run goes on after some epochs, given as training and validation
    accuracy: it has epochs left, and its patience is not used up."""
    best, since = 0.0, 0
    for train_acc, test_acc in epochs:
        since = 0 if test_acc > best else since + 1
        if patience is not None and since > patience:
            return False
        if best < test_acc < train_acc:
            best = test_acc
    return len(epochs) < max_epochs


def next_step(before: list[dict] | None, runs: dict[float, list[tuple[int, int | None]]],
              epochs: dict[float, list[tuple[float, float]]], dim: int) -> list[dict]:
    """The learning rates that still train, with the weights they have now."""
    last = {s["learning_rate"]: s for s in before} if before is not None else None
    step = []
    for rate in sorted(runs if last is None else last):
        if last is None:
            step.append({"learning_rate": rate, "weights": [[0.0] * dim, [0.0] * dim], "bias": [0.0, 0.0]})
        elif any(trains_on(epochs[rate], *run) for run in runs[rate]):
            step.append({"learning_rate": rate, "weights": last[rate]["next"][0], "bias": last[rate]["next"][1]})
    return step


def epochs_of(steps: list[list[dict]]) -> dict[float, list[tuple[float, float]]]:
    """Per learning rate the accuracies of its finished epochs: training before each
    step, validation after it."""
    found: dict[float, list[tuple[float, float]]] = {s["learning_rate"]: [] for s in steps[0]} if steps else {}
    for before, after in zip(steps, steps[1:]):
        train = {s["learning_rate"]: s["train_acc"] for s in before}
        for s in after:
            found[s["learning_rate"]].append((train[s["learning_rate"]] or 0.0, s["test_acc"] or 0.0))
    return found


def train_rates(data: DataFrame, runs: dict[float, list[tuple[int, int | None]]], steps: list[list[dict]], dim: int = 32,
                on_step: Callable[[int, list[dict]], None] | None = None) -> list[list[dict]]:
    """Train the softmax of :func:`train_softmax` at several learning rates side by
    side; ``runs`` holds per rate the epochs and the patience of its runs.

    Everything that starts from zero with the same rate takes the same way, so
    any number of runs needs one training per rate. It ends when the last run of
    the rate has stopped. Entry k of the result holds, per rate, the weights after
    k epochs with their loss and accuracy on training and validation rows, and the
    next weights. ``steps`` are entries of an earlier call to go on from; ``on_step``
    gets each new one."""
    steps = list(steps)
    blocks = packed_rows(data, dim).persist()
    try:
        _train_steps(blocks, runs, steps, dim, on_step)
    finally:
        blocks.unpersist()
    return steps


def _train_steps(blocks: DataFrame, runs: dict[float, list[tuple[int, int | None]]], steps: list[list[dict]], dim: int,
                 on_step: Callable[[int, list[dict]], None] | None) -> None:
    """Add the steps of :func:`train_rates` that ``steps`` still lacks."""
    while step := next_step(steps[-1] if steps else None, runs, epochs_of(steps), dim):
        found = _many_stats(blocks, [LinearModel(s["weights"], s["bias"]) for s in step], dim)
        for s, stats in zip(step, found):
            n, m = stats["n_tr"] or None, stats["n_te"] or None
            s.update({"train_loss": n and stats["loss_tr"] / n, "train_acc": n and stats["acc_tr"] / n,
                      "test_loss": m and stats["loss_te"] / m, "test_acc": m and stats["acc_te"] / m})
            pull = s["learning_rate"] / (n or 1)
            change = pull * np.array([stats[f"g{j}"] for j in range(dim)])
            s["next"] = ([(np.array(s["weights"][0]) + change).tolist(), (np.array(s["weights"][1]) - change).tolist()],
                         [s["bias"][0] + pull * stats["g_b"], s["bias"][1] - pull * stats["g_b"]])
        steps.append(step)
        if on_step:
            on_step(len(steps) - 1, step)
