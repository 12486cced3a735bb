"""Incremental prediction delivery: a keyed merge and live metrics.

Deliveries can repeat (re-sent rows), arrive late, and be replayed after a
failure. The effective row of a key (run, tag, scan_id) is the one with the
latest ``written_at``, ties to the larger ``pred_id``. Picking it is a
maximum, which is associative, commutative and idempotent, so the merged
table is the same for any batching, order or replay of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thorax.functions.dedupe import PREDICTION_KEY, latest_by
from thorax.functions.labels import scan_labels

ORDER = ("written_at", "pred_id")
TARGET_COLUMNS = ("run", "tag", "scan_id", "pred_id", "y_pred", "scores", "written_at")


def merge_latest(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The target with a batch merged in: per key the latest row of both."""
    rows = batch.select(*TARGET_COLUMNS)
    if target is not None:
        rows = target.select(*TARGET_COLUMNS).unionByName(rows)
    return latest_by(rows, PREDICTION_KEY, ORDER).select(*TARGET_COLUMNS)


def upsert_into(spark: SparkSession, table_dir: str, batch: DataFrame, name: str) -> None:
    """Add a batch to a keyed table, as the folder ``name`` of its own.

    Earlier batches are never read or rewritten; :func:`read_latest` picks the
    effective rows. Replaying a batch under its name replaces the folder with
    the same rows, so a stop at any point loses and repeats nothing once the
    batch has been replayed.
    """
    batch.select(*TARGET_COLUMNS).write.mode("overwrite").parquet(f"{table_dir}/{name}")


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The effective row per key over all batches of a keyed table."""
    schema = T.StructType([PREDICTION_SCHEMA[c] for c in TARGET_COLUMNS])
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table_dir)
    return latest_by(rows, PREDICTION_KEY, ORDER).select(*TARGET_COLUMNS)


def confusion_from_effective(effective: DataFrame, labels: DataFrame) -> DataFrame:
    """tn, fp, fn, tp, n and accuracy per (run, tag) over effective rows
    with a valid prediction and a labelled scan."""
    pairs = effective.where(F.col("y_pred").isin(0, 1)).join(labels, "scan_id")
    y, p = F.col("y"), F.col("y_pred")
    agg = pairs.groupBy("run", "tag").agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return agg.select("run", "tag", "tn", "fp", "fn", "tp", n.alias("n"),
                      F.try_divide((F.col("tn") + F.col("tp")).cast("double"), n).alias("accuracy"))


PREDICTION_SCHEMA = T.StructType([
    T.StructField("pred_id", T.LongType()), T.StructField("run", T.StringType()),
    T.StructField("tag", T.StringType()), T.StructField("scan_id", T.LongType()),
    T.StructField("y_pred", T.IntegerType()), T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("written_at", T.TimestampNTZType()),
])


def stream_effective_predictions(spark: SparkSession, source_dir: str, state_dir: str, sink_table: str,
                                 max_files_per_trigger: int = 1):
    """Start a streaming query over Parquet deliveries in ``source_dir``.

    Each micro-batch is written once to a folder of ``sink_table`` named after
    its number, and :func:`read_latest` gives the effective row per key. No
    state store grows with every key ever seen (a watermark would bound one,
    but would drop late deliveries). The checkpoint in ``state_dir`` records
    source offsets; a restart replays at most the last batch into its own
    folder, so rows are neither lost nor counted twice.
    Returns the running query (``availableNow``: it stops when caught up).
    """
    stream = (spark.readStream.schema(PREDICTION_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_into(batch.sparkSession, sink_table, batch, f"batch-{batch_id}")

    return (stream.writeStream.option("checkpointLocation", state_dir).foreachBatch(apply)
            .trigger(availableNow=True).start())


def live_metrics(spark: SparkSession, sink_table: str, scans: DataFrame) -> DataFrame:
    """Current confusion counts from the merged table."""
    return confusion_from_effective(read_latest(spark, sink_table), scan_labels(scans))
