"""Model jobs that start from image files: scoring every listed image with any
model, and training a classifier on the features of a fixed network."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thorax.functions.labels import class_name_of, label_of, labelled
from thorax.operators import images as I
from thorax.operators import metrics as E
from thorax.operators import models as MD
from thorax.operators import sampling as S
from thorax.operators.manifest import file_name
from thorax.plans.images import image_session
from thorax.plans.io import decode_at, lay_out_by_class, readable_paths
from thorax.plans.models import image_features, pooling_network
from thorax.session import new_work_dir
from thorax.tables import read_table


def mean_value_model() -> Callable[[np.ndarray], np.ndarray]:
    """A model without training: the brighter an image, the likelier class 1."""
    return lambda tensors: 1 / (1 + np.exp(-2 * tensors.mean(axis=(1, 2, 3), dtype=np.float64)))


def score_images(spark: SparkSession, root: str, load_model: Callable = mean_value_model, size: int = 320,
                 out_dir: str | None = None) -> DataFrame:
    """Score the image of every list line with a model and compare with the labels.

    ``load_model`` is called once per task; see :func:`thorax.operators.images.score_images`.
    Under ``out_dir``: the predictions, the accuracy and the confusion matrix per
    list, and the lines that were not scored."""
    out_dir = out_dir or new_work_dir(spark, "score_images")
    image_session(spark)
    scans = read_table(spark, root, "scans").select("scan_id", "list_name", "filename", label_of().alias("y"))
    files = read_table(spark, root, "scan_files").select("path", "content")
    prepared = I.preprocess_images(decode_at(files, readable_paths(files, scans)), size, key="filename")
    scored = I.score_images(prepared, load_model).select("filename", "p1")
    scored.write.mode("overwrite").parquet(f"{out_dir}/scores")
    names = files.select(file_name("path").alias("filename"), F.lit(True).alias("present")).distinct()
    known = names.join(spark.read.schema(scored.schema).parquet(f"{out_dir}/scores"), "filename", "left")
    status = (F.when(F.col("p1").isNotNull(), "scored").when(F.col("present"), "unreadable").otherwise("missing"))
    rows = scans.join(known, "filename", "left").select(
        "scan_id", "list_name", "filename", "y", status.alias("status"), "p1", (F.col("p1") > 0.5).cast("int").alias("y_pred"))
    rows.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    rows = spark.read.schema(rows.schema).parquet(f"{out_dir}/predictions")
    pairs = rows.where(F.col("y").isNotNull() & F.col("y_pred").isNotNull())
    E.binary_metrics(pairs, ("list_name",)).write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    E.confusion_matrix(pairs, ("list_name",)).write.mode("overwrite").parquet(f"{out_dir}/confusion")
    rows.where(F.col("status") != "scored").write.mode("overwrite").parquet(f"{out_dir}/not_scored")
    return rows


def draw_splits(usable: DataFrame, sources: tuple[str, ...], holdout: float, seed: int) -> DataFrame:
    """``split`` for usable labelled lines: as many random pool lines of
    ``sources`` per class as the rarer class has, a share of them ``val`` and
    the rest ``train``; all validation lines are ``test``."""
    pool = usable.where((F.col("list_name") == "pool") & F.col("source").isin(*sources))
    sizes = {r["y"]: r["count"] for r in pool.groupBy("y").count().collect()}
    n = min(sizes.get(0, 0), sizes.get(1, 0))
    if n == 0:
        raise S.SampleSizeError(f"the sources {', '.join(sources)} lack images of one class")
    drawn = S.draw_per_class(pool, {0: n, 1: n}, "undersample", seed)
    split = S.holdout_split(drawn, holdout, seed).replace("valid", "val", ["split"])
    return split.unionByName(usable.where(F.col("list_name") == "valid").withColumn("split", F.lit("test")))


def train_from_images(spark: SparkSession, root: str, sources: tuple[str, ...] = ("lakeview", "ricbank"),
                      holdout: float = 0.05, seed: int = 42, make_network: Callable = pooling_network,
                      epochs: int = 30, lr: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """Train a classifier from raw images and score every line it was trained,
    validated or tested on.

    A fixed network turns each readable image into one feature vector, on which
    a softmax is trained. Under ``out_dir``: the features, the images by split
    and class, loss and accuracy per epoch, the classifier, which is read back
    before it predicts, and the test accuracy."""
    out_dir = out_dir or new_work_dir(spark, "train_from_images")
    image_session(spark)
    lines = labelled(read_table(spark, root, "scans").select("scan_id", "list_name", "filename", "source", "class")).where(
        (F.col("list_name") == "valid") | ((F.col("list_name") == "pool") & F.col("source").isin(*sources)))
    files = read_table(spark, root, "scan_files").select("path", "content")
    wanted = readable_paths(files, lines).withColumn("file", F.col("path"))
    image_features(decode_at(files, wanted), ("filename", "file"), make_network).write.mode("overwrite").parquet(
        f"{out_dir}/features")
    features = spark.read.parquet(f"{out_dir}/features")

    usable = lines.join(features.select("filename", F.col("file").alias("path")), "filename")
    draw_splits(usable, sources, holdout, seed).write.mode("overwrite").parquet(f"{out_dir}/lines")
    drawn = spark.read.parquet(f"{out_dir}/lines")
    lay_out_by_class(files, drawn.select("split", class_name_of().alias("class"), "filename", "path").distinct(),
                     f"{out_dir}/images")

    vectors = drawn.join(features.select("filename", "embedding"), "filename")
    data = vectors.where(F.col("split") != "test").select(
        F.col("embedding").cast("array<double>").alias("x"), "y", (F.col("split") == "train").alias("train")).persist()
    try:
        state = MD.train_softmax(data, epochs, lr, patience=None, dim=len(data.first()["x"]))
    finally:
        data.unpersist()
    history = [(r.epoch, r.train_loss, r.train_acc, r.test_loss, r.test_acc) for r in state.records]
    spark.createDataFrame(history, "epoch int, train_loss double, train_acc double, val_loss double, val_acc double"
                          ).write.mode("overwrite").parquet(f"{out_dir}/history")
    head = [("images", k, state.weights[k], state.bias[k]) for k in (0, 1)]
    spark.createDataFrame(head, "model string, class_index int, weights array<double>, bias double").write.mode(
        "overwrite").parquet(f"{out_dir}/classifier")

    reloaded = MD.load_linear_models(spark.read.parquet(f"{out_dir}/classifier"))["images"]
    p1 = F.col("scores")[1]
    rows = MD.score_linear(vectors, reloaded).select("scan_id", "split", "y", p1.alias("p1"),
                                                     (p1 > 0.5).cast("int").alias("y_pred"))
    E.binary_metrics(rows.where(F.col("split") == "test"), ("split",)).write.mode("overwrite").parquet(f"{out_dir}/test")
    return rows
