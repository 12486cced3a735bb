"""Following trainer logs while runs train.

Each micro-batch of log lines is reduced to its epoch summaries and stored
once; the state of a run is worked out from its summaries when it is read, so
lines may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thorax.functions.dedupe import latest_by
from thorax.operators.checkpoints import select_checkpoints
from thorax.sources.logs import parse_summaries

LOG_SCHEMA = "log_id long, run string, line_no int, line string"
SUMMARY_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()), T.StructField("epoch", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("log_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("train_acc", T.DoubleType()),
    T.StructField("test_acc", T.DoubleType()),
])


def follow_logs(spark: SparkSession, source: str, state_dir: str, table: str,
                files_per_batch: int = 100) -> StreamingQuery:
    """Start a query that adds the epoch summaries of new Parquet log files to
    ``table`` and stops when it has caught up.

    A batch owns the folder of its number: after a restart the last batch is
    written again in place, so no line is lost or counted twice."""
    lines = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def store(batch: DataFrame, number: int) -> None:
        found = parse_summaries(batch, keep=("run", "line_no", "log_id"))
        found.select(*SUMMARY_SCHEMA.names).write.mode("overwrite").parquet(f"{table}/batch-{number}")

    return (lines.writeStream.option("checkpointLocation", state_dir).foreachBatch(store)
            .trigger(availableNow=True).start())


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """All epoch summaries stored so far."""
    return spark.read.schema(SUMMARY_SCHEMA).option("recursiveFileLookup", "true").parquet(table)


def run_status(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: last epoch and its time, best checkpoint and early stop.

    An epoch logged again after a restart counts by its last line."""
    epochs = latest_by(summaries, ["run", "epoch"], ("line_no", "log_id"))
    marked = select_checkpoints(epochs, runs).groupBy("run").agg(
        F.max(F.when(F.col("winner"), F.col("epoch"))).alias("winner_epoch"),
        F.max(F.when(F.col("winner"), F.col("test_acc"))).alias("winner_acc"),
        F.max(F.when(F.col("stop"), F.col("epoch"))).alias("stop_epoch"))
    last = epochs.groupBy("run").agg(F.max("epoch").alias("last_epoch"), F.max_by("ts", "epoch").alias("last_at"))
    return last.join(marked, "run").select("run", "last_epoch", "last_at", "winner_epoch", "winner_acc", "stop_epoch")
