"""Model jobs over the feature tables: scoring with stored linear heads,
per-list evaluation, density assignment, covariance ellipses, classifier
heads on frozen features, monitored training and feature extraction."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thorax.functions.dedupe import latest_features
from thorax.functions.labels import label_of, labelled, scan_labels
from thorax.operators import metrics as E
from thorax.operators import models as MD
from thorax.operators.checkpoints import select_checkpoints
from thorax.session import new_work_dir, read_small_text, shared_dir, write_small_text
from thorax.tables import read_table


def _features(spark: SparkSession, root: str) -> DataFrame:
    return latest_features(read_table(spark, root, "features"))


def score_table(spark: SparkSession, root: str, model: str = "linear-head-a",
                load_model: Callable | None = None) -> DataFrame:
    """Class probabilities and predicted class of every kept feature row.

    They come from the stored head ``model``, or from any model that ``load_model``
    returns; see :func:`thorax.operators.models.score_with`."""
    if load_model is not None:
        return MD.score_with(_features(spark, root), load_model).select(
            "scan_id", "scores", "y_pred", F.array_max("scores").alias("p"))
    heads = MD.load_linear_models(read_table(spark, root, "model_weights"), [model])
    if model not in heads:
        raise ValueError(f"no model named {model!r}")
    return MD.score_linear(_features(spark, root), heads[model]).select("scan_id", "scores", "y_pred", "p")


def evaluate_datasets_predictions(spark: SparkSession, root: str, out_dir: str | None = None,
                                  load_models: Mapping[str, Callable] | None = None) -> DataFrame:
    """The prediction of every stored head for every scan with a feature
    vector, with the scan's label where it has one.

    ``load_models`` are models of your own by name, which are used instead of the
    stored heads. The predictions are stored under ``out_dir`` by list and model."""
    out_dir = out_dir or new_work_dir(spark, "evaluate_datasets")
    scans = read_table(spark, root, "scans").select("scan_id", "list_name", label_of().alias("y"))
    features = _features(spark, root).join(scans, "scan_id")
    if load_models:
        scored = reduce(DataFrame.unionByName, [
            MD.score_with(features, load).withColumns({"model": F.lit(name), "p1": F.col("scores")[1]})
            for name, load in load_models.items()])
    else:
        scored = MD.score_many(features, read_table(spark, root, "model_weights"))
    rows = scored.select("list_name", "model", "scan_id", "y", "p1", "y_pred")
    rows.write.mode("overwrite").partitionBy("list_name", "model").parquet(f"{out_dir}/predictions")
    return spark.read.schema(rows.schema).parquet(f"{out_dir}/predictions").select(*rows.columns)


def evaluate_datasets(spark: SparkSession, root: str, out_dir: str | None = None,
                      load_models: Mapping[str, Callable] | None = None) -> DataFrame:
    """Score every list with every stored head, or with ``load_models``, and report
    per (list, model).

    Stores the predictions (see :func:`evaluate_datasets_predictions`) and the
    scans that have no usable feature vector under ``out_dir`` (default: a
    fresh folder under the shared folder)."""
    out_dir = out_dir or new_work_dir(spark, "evaluate_datasets")
    scans = read_table(spark, root, "scans")
    (scans.join(_features(spark, root).select("scan_id"), "scan_id", "left_anti")
     .select("scan_id", "list_name", "filename").write.mode("overwrite").parquet(f"{out_dir}/without_features"))
    predicted = evaluate_datasets_predictions(spark, root, out_dir, load_models)
    return E.classification_report(predicted.where(F.col("y").isNotNull()), ("list_name", "model"))


def _points(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("scan_id", F.col("embedding")[0].cast("double").alias("x"),
                                         F.col("embedding")[1].cast("double").alias("y"))


def _labelled_points(points: DataFrame, scans: DataFrame, list_name: str | None) -> DataFrame:
    lab = labelled(scans.select("scan_id", "list_name", "class"), out="label")
    if list_name is not None:
        lab = lab.where(F.col("list_name") == list_name)
    return points.withColumnRenamed("y", "y_coord").join(
        lab.select("scan_id", F.col("label").alias("y")), "scan_id")


def _class_params(points: DataFrame) -> dict[int, dict]:
    """Label -> mean and covariance of its points; None for a label without points."""
    fitted = {r["y"]: r.asDict() for r in MD.gaussian_params(points).collect()}
    return {k: fitted.get(k, dict.fromkeys(("n", "mx", "my", "vxx", "vyy", "vxy"))) for k in (0, 1)}


def assign_by_density(spark: SparkSession, root: str, list_name: str = "pool",
                      density: MD.Density = MD.normal_density) -> DataFrame:
    """Class of highest density for every feature point, by default under
    normal densities fitted on the labelled pool."""
    points = _points(spark, root)
    params = _class_params(_labelled_points(points, read_table(spark, root, "scans"), list_name))
    return MD.assign_by_density(points, params, density=density).select("scan_id", "x", "y", "cls", "density")


def decision_regions(spark: SparkSession, root: str, n: int = 500, density: MD.Density = MD.normal_density,
                     limits: tuple[float, float, float, float] | None = None) -> DataFrame:
    """The likeliest class at each point of an ``n`` x ``n`` grid over the first
    two feature values. ``limits`` are xmin, xmax, ymin and ymax (default: those
    of the labelled pool points)."""
    points = _labelled_points(_points(spark, root), read_table(spark, root, "scans"), "pool").persist()
    try:
        params = _class_params(points)
        if limits is None:
            limits = tuple(points.agg(F.min("x"), F.max("x"), F.min("y_coord"), F.max("y_coord")).first())
    finally:
        points.unpersist()
    return MD.assign_by_density(MD.grid(spark, n, *limits), params, density=density)


def class_ellipses(spark: SparkSession, root: str, n_contours: int = 3) -> DataFrame:
    """k-sigma ellipses of each class over labelled points of every list."""
    points = _labelled_points(_points(spark, root), read_table(spark, root, "scans"), None)
    return MD.class_ellipses(MD.gaussian_params(points), n_contours)


def _labelled_vectors(spark: SparkSession, root: str) -> DataFrame:
    scans = read_table(spark, root, "scans")
    lab = labelled(scans.select("scan_id", "list_name", "class"), out="label")
    return _features(spark, root).join(lab.select("scan_id", "list_name", "label"), "scan_id")


def fit_feature_head(spark: SparkSession, root: str, model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Fit a one-hidden-layer head on the labelled pool, save it, reload it
    and predict every validation scan that has a feature vector."""
    model_dir = model_dir or new_work_dir(spark, "fit_feature_head")
    train = _labelled_vectors(spark, root).where(F.col("list_name") == "pool").select(
        MD.to_vector(), F.col("label").cast("double").alias("label"))
    fitted = MD.fit_mlp_head(train, seed=seed)
    reloaded = MD.save_and_reload(fitted, f"{model_dir}/model")
    scans = read_table(spark, root, "scans")
    valid = _features(spark, root).join(scans.where(F.col("list_name") == "valid").select("scan_id"), "scan_id")
    out = MD.positive_probability(reloaded.transform(valid.select("scan_id", MD.to_vector())))
    return out.select("scan_id", "y_pred", "p1")


def train_frozen_head(spark: SparkSession, root: str, model_dir: str | None = None, seed: int = 7,
                      hidden: int = 8) -> DataFrame:
    """Fit a one-hidden-layer head on frozen features of every labelled
    pool scan, save and reload it, and score every scan with a feature
    vector; ``y`` is the truth where known."""
    model_dir = model_dir or new_work_dir(spark, "train_frozen_head")
    data = _labelled_vectors(spark, root)
    fitted = MD.fit_mlp_head(data.where(F.col("list_name") == "pool").select(
        MD.to_vector(), F.col("label").cast("double").alias("label")), hidden=(hidden,), seed=seed)
    reloaded = MD.save_and_reload(fitted, f"{model_dir}/model")
    scans = read_table(spark, root, "scans")
    feats = _features(spark, root).join(scans.select("scan_id", "list_name"), "scan_id")
    out = MD.positive_probability(reloaded.transform(feats.select("scan_id", "list_name", MD.to_vector())))
    return out.join(scan_labels(scans), "scan_id", "left").select("scan_id", "list_name", "y", "y_pred", "p1")


STEP_SCHEMA = ("learning_rate double, epoch int, train_loss double, train_acc double, test_loss double, "
               "test_acc double, weights array<array<double>>, bias array<double>")


def train_and_monitor(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train a two-class softmax on feature vectors for every run, with the run's
    learning rate, epochs and patience (pool trains, validation validates), and
    return each run's history up to its early stop.

    Under ``out_dir`` (default: a shared folder named after the content of the
    tables): the weights after every epoch, from which a stopped job goes on;
    the history; each run's winner and final model; and the winners' predictions for
    the competition list. Runs whose winners have the same learning rate and epoch
    share one model, so predictions are stored once per rate and epoch; ``heads``
    says which of them are a run's."""
    if out_dir is None:
        content = tuple(read_table(spark, root, table).agg(
            F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first() for table in ("scans", "features", "runs"))
        ident = hashlib.md5(f"{root}|{content}".encode()).hexdigest()[:12]
        out_dir = f"{shared_dir(spark)}/thorax/train_and_monitor/{ident}"
    scans, feats = read_table(spark, root, "scans"), _features(spark, root)
    runs = read_table(spark, root, "runs").select("run", "learning_rate", "max_epochs", "patience")
    lab = labelled(scans.select("scan_id", "list_name", "class")).where(F.col("list_name").isin("pool", "valid"))
    data = feats.join(lab, "scan_id").select(F.col("embedding").cast("array<double>").alias("x"), "y",
                                             (F.col("list_name") == "pool").alias("train"))
    settings: dict[float, list[tuple[int, int | None]]] = {}
    for r in runs.select("learning_rate", "max_epochs", "patience").distinct().collect():
        settings.setdefault(r["learning_rate"], []).append((r["max_epochs"], r["patience"]))
    done = []
    while saved := read_small_text(f"{out_dir}/steps/{len(done)}.json"):
        done.append(json.loads(saved))
    steps = MD.train_rates(data, settings, done,
                           on_step=lambda k, step: write_small_text(f"{out_dir}/steps/{k}.json", json.dumps(step)))
    rows = []
    for epoch in range(1, len(steps)):
        before = {s["learning_rate"]: s for s in steps[epoch - 1]}
        rows += [(s["learning_rate"], epoch, before[s["learning_rate"]]["train_loss"],
                  before[s["learning_rate"]]["train_acc"], s["test_loss"], s["test_acc"], s["weights"], s["bias"])
                 for s in steps[epoch]]
    trained = spark.createDataFrame(rows, STEP_SCHEMA)

    figures = ["train_loss", "train_acc", "test_loss", "test_acc"]
    by_run = trained.join(runs, "learning_rate").where(F.col("epoch") <= F.col("max_epochs"))
    marks = select_checkpoints(by_run, runs).where(~F.col("after_stop")).select(
        "run", "epoch", "saved", "promoted", "winner")
    history = by_run.select("run", "epoch", *figures).join(marks, ["run", "epoch"])
    history.write.mode("overwrite").parquet(f"{out_dir}/history")
    history = spark.read.schema(history.schema).parquet(f"{out_dir}/history")

    last = history.groupBy("run").agg(F.max("epoch").alias("epoch")).withColumn("kind", F.lit("final"))
    chosen = last.unionByName(history.where("winner").select("run", "epoch", F.lit("winner").alias("kind")))
    heads = chosen.join(by_run, ["run", "epoch"]).select(
        "run", "kind", "learning_rate", "epoch", F.posexplode(F.arrays_zip("weights", "bias")).alias("class_index", "head")
    ).select(F.col("run").alias("model"), "kind", "class_index", "head.weights", "head.bias", "learning_rate", "epoch")
    heads.write.mode("overwrite").parquet(f"{out_dir}/heads")
    winners = spark.read.schema(heads.schema).parquet(f"{out_dir}/heads").where(F.col("kind") == "winner").select(
        F.struct("learning_rate", "epoch").alias("model"), "class_index", "weights", "bias")
    competition = feats.join(scans.where(F.col("list_name") == "competition").select("scan_id"), "scan_id")
    (MD.score_many(competition, winners).select("model.*", F.lit("best").alias("tag"), "scan_id", "y_pred",
                                                F.array("p0", "p1").alias("scores"))
     .write.mode("overwrite").parquet(f"{out_dir}/competition_predictions"))
    return history.select("run", "epoch", *figures, "saved", "promoted", "winner")


def pooling_network():
    """A fixed feature network: a 4 x 4 grid of mean luminance (16 values)
    and a 16-bin luminance histogram (16 values), all in [0, 1]."""
    import numpy as np

    def predict(images: np.ndarray) -> np.ndarray:
        out = np.zeros((len(images), 32), dtype=np.float32)
        for i, (h, w, data) in enumerate(images):
            px = np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), 3).astype(np.float32)
            lum = (0.299 * px[:, :, 0] + 0.587 * px[:, :, 1] + 0.114 * px[:, :, 2]) / 255.0
            rows = np.array_split(np.arange(lum.shape[0]), 4)
            cols = np.array_split(np.arange(lum.shape[1]), 4)
            grid = [lum[np.ix_(r, c)].mean() if len(r) and len(c) else 0.0 for r in rows for c in cols]
            hist = np.histogram(lum, bins=16, range=(0.0, 1.0))[0] / lum.size
            out[i] = np.concatenate([grid, hist])
        return out

    return predict


def image_features(images: DataFrame, keep: tuple[str, ...], make_network=pooling_network,
                   batch_size: int = 64) -> DataFrame:
    """The ``keep`` columns and the feature vector ``embedding`` of each image.

    ``make_network`` returns a function from an object array of ``(height,
    width, data)`` to ``float32[n, d]``; it is built once per Python worker by
    ``predict_batch_udf``."""
    import numpy as np
    from pyspark.ml.functions import predict_batch_udf

    from thorax.session import ship_package

    ship_package(images.sparkSession)

    def make_predict_fn():
        net = make_network()

        def predict(h, w, data):
            return net(np.array(list(zip(h, w, data)), dtype=object))

        return predict

    features = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                                 input_tensor_shapes=[[], [], []])
    return images.select(*keep, features(F.col("image.height"), F.col("image.width"),
                                         F.col("image.data")).alias("embedding"))


def extract_image_features(spark: SparkSession, root: str, make_network=None, batch_size: int = 64) -> DataFrame:
    """Run a fixed network (default: a pooling network) once over every readable
    image and keep its feature vector; see :func:`image_features`."""
    from thorax.plans.images import _images

    return image_features(_images(spark, root), ("file_id",), make_network or pooling_network, batch_size)


# Reference SQL (DuckDB dialect, tables as views by name) for the jobs above.

LATEST_FEATURES = """
feats AS (
    SELECT scan_id, embedding FROM (
        SELECT *, row_number() OVER (PARTITION BY scan_id ORDER BY extracted_at DESC, feature_id DESC) AS rn
        FROM features) WHERE rn = 1 AND embedding IS NOT NULL AND len(embedding) = 32
)"""

SCORE_TABLE_SQL = f"""
WITH {LATEST_FEATURES},
w AS (SELECT class_index, any_value(weights) AS weights, any_value(bias) AS bias FROM model_weights
      WHERE model = 'linear-head-a' GROUP BY class_index),
z AS (SELECT f.scan_id,
             (SELECT bias FROM w WHERE class_index = 0) + list_inner_product(f.embedding::DOUBLE[],
                 (SELECT weights FROM w WHERE class_index = 0)) AS z0,
             (SELECT bias FROM w WHERE class_index = 1) + list_inner_product(f.embedding::DOUBLE[],
                 (SELECT weights FROM w WHERE class_index = 1)) AS z1
      FROM feats f),
s AS (SELECT scan_id, exp(z0 - greatest(z0, z1)) / (exp(z0 - greatest(z0, z1)) + exp(z1 - greatest(z0, z1))) AS s0,
             exp(z1 - greatest(z0, z1)) / (exp(z0 - greatest(z0, z1)) + exp(z1 - greatest(z0, z1))) AS s1 FROM z)
SELECT scan_id, [s0, s1] AS scores, CASE WHEN s1 > s0 THEN 1 ELSE 0 END AS y_pred,
       CASE WHEN s1 > s0 THEN s1 ELSE s0 END AS p FROM s"""

CLASS_PARAMS = f"""{LATEST_FEATURES},
labels AS (
    SELECT scan_id, list_name, y FROM (
        SELECT scan_id, list_name,
               CASE lower(trim(class)) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS y FROM scans
    ) WHERE y IS NOT NULL
),
pts AS (SELECT f.scan_id, f.embedding[1]::DOUBLE AS x, f.embedding[2]::DOUBLE AS yc FROM feats f)"""

CLASS_ELLIPSES_SQL = f"""
WITH {CLASS_PARAMS},
p AS (SELECT l.y, count(*) AS n, avg(x) AS cx, avg(yc) AS cy, var_samp(x) AS a, var_samp(yc) AS c,
             covar_samp(x, yc) AS b FROM pts JOIN labels l USING (scan_id) GROUP BY l.y),
e AS (SELECT *, (a + c) / 2 + sqrt(pow((a - c) / 2, 2) + b * b) AS l1,
             greatest((a + c) / 2 - sqrt(pow((a - c) / 2, 2) + b * b), 0) AS l2,
             degrees(atan2(2 * b, a - c) / 2) AS angle_deg FROM p)
SELECT y, k, cx, cy, 2 * k * sqrt(l1) AS axis_major, 2 * k * sqrt(l2) AS axis_minor, angle_deg, n
FROM e, (SELECT unnest([1, 2, 3]) AS k)"""

ASSIGN_BY_DENSITY_SQL = f"""
WITH {CLASS_PARAMS},
p AS (SELECT l.y, avg(x) AS mx, avg(yc) AS my, var_samp(x) AS a, var_samp(yc) AS c, covar_samp(x, yc) AS b
      FROM pts JOIN labels l USING (scan_id) WHERE l.list_name = 'pool' GROUP BY l.y),
d AS (SELECT pts.scan_id, pts.x, pts.yc, p.y AS cls,
             CASE WHEN p.a * p.c - p.b * p.b > 0 THEN
                 exp(-0.5 * ((pts.x - p.mx) * (pts.x - p.mx) * p.c - 2 * p.b * (pts.x - p.mx) * (pts.yc - p.my)
                             + (pts.yc - p.my) * (pts.yc - p.my) * p.a) / (p.a * p.c - p.b * p.b))
                 / (2 * pi() * sqrt(p.a * p.c - p.b * p.b)) ELSE 0 END AS density
      FROM pts, p),
best AS (SELECT scan_id, any_value(x) AS x, any_value(yc) AS y, max(density) AS density FROM d GROUP BY scan_id)
SELECT b.scan_id, b.x, b.y,
       CASE WHEN b.density > 0 THEN (SELECT min(d.cls) FROM d WHERE d.scan_id = b.scan_id AND d.density = b.density) + 1
            ELSE 0 END::INTEGER AS cls,
       CASE WHEN b.density > 0 THEN b.density ELSE 0 END AS density
FROM best b"""

EVALUATE_DATASETS_SQL = f"""
WITH {LATEST_FEATURES},
heads AS (SELECT model, class_index, any_value(weights) AS weights, any_value(bias) AS bias
          FROM model_weights GROUP BY model, class_index),
z AS (SELECT f.scan_id, h0.model, h0.bias + list_inner_product(f.embedding::DOUBLE[], h0.weights) AS z0,
             h1.bias + list_inner_product(f.embedding::DOUBLE[], h1.weights) AS z1
      FROM feats f JOIN heads h0 ON h0.class_index = 0 JOIN heads h1 ON h1.model = h0.model AND h1.class_index = 1),
scored AS (SELECT scan_id, model,
                  CASE WHEN exp(z1 - greatest(z0, z1)) > exp(z0 - greatest(z0, z1)) THEN 1 ELSE 0 END AS y_pred FROM z),
labels AS (
    SELECT scan_id, list_name, y FROM (
        SELECT scan_id, list_name,
               CASE lower(trim(class)) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS y FROM scans
    ) WHERE y IS NOT NULL
),
counts AS (SELECT l.list_name, s.model, count(*) FILTER (WHERE y = 0 AND y_pred = 0) AS tn,
                  count(*) FILTER (WHERE y = 0 AND y_pred = 1) AS fp, count(*) FILTER (WHERE y = 1 AND y_pred = 0) AS fn,
                  count(*) FILTER (WHERE y = 1 AND y_pred = 1) AS tp
           FROM scored s JOIN labels l USING (scan_id) GROUP BY l.list_name, s.model),
c AS (SELECT list_name, model, tn + fp + fn + tp AS n, tp + fn AS s1, tn + fp AS s0,
             coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
             coalesce((tp + tn)::DOUBLE / nullif(tn + fp + fn + tp, 0), 0) AS acc FROM counts),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0
      FROM c)
SELECT list_name, model, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT list_name, model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT list_name, model, 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT list_name, model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT list_name, model, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n
          FROM f"""

EVALUATE_DATASETS_PREDICTIONS_SQL = f"""
WITH {LATEST_FEATURES},
heads AS (SELECT model, class_index, any_value(weights) AS weights, any_value(bias) AS bias
          FROM model_weights GROUP BY model, class_index),
z AS (SELECT s.list_name, h0.model, f.scan_id,
             CASE lower(trim(s.class)) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS y,
             h0.bias + list_inner_product(f.embedding::DOUBLE[], h0.weights) AS z0,
             h1.bias + list_inner_product(f.embedding::DOUBLE[], h1.weights) AS z1
      FROM feats f JOIN scans s USING (scan_id)
      JOIN heads h0 ON h0.class_index = 0 JOIN heads h1 ON h1.model = h0.model AND h1.class_index = 1)
SELECT list_name, model, scan_id, y, 1 / (1 + exp(z0 - z1)) AS p1, (z1 > z0)::INTEGER AS y_pred FROM z"""

DECISION_REGIONS_SQL = f"""
WITH {CLASS_PARAMS},
pool AS (SELECT l.y, x, yc FROM pts JOIN labels l USING (scan_id) WHERE l.list_name = 'pool'),
p AS (SELECT y, avg(x) AS mx, avg(yc) AS my, var_samp(x) AS a, var_samp(yc) AS c, covar_samp(x, yc) AS b
      FROM pool GROUP BY y),
box AS (SELECT min(x) AS x0, max(x) AS x1, min(yc) AS y0, max(yc) AS y1 FROM pool),
grid AS (SELECT i::INTEGER AS i, j::INTEGER AS j, x0 + i * (x1 - x0) / 499 AS x, y0 + j * (y1 - y0) / 499 AS y
         FROM box, range(500) t(i), range(500) u(j)),
d AS (SELECT i, j, grid.x, grid.y, p.y AS label,
             exp(-0.5 * ((grid.x - mx) * (grid.x - mx) * c - 2 * b * (grid.x - mx) * (grid.y - my)
                         + (grid.y - my) * (grid.y - my) * a) / (a * c - b * b))
             / (2 * pi() * sqrt(a * c - b * b)) AS density
      FROM grid, p WHERE a * c - b * b > 0)
SELECT i, j, any_value(x) AS x, any_value(y) AS y,
       CASE WHEN max(density) > 0 THEN arg_max(label + 1, density) ELSE 0 END::INTEGER AS cls, max(density) AS density
FROM d GROUP BY i, j"""
