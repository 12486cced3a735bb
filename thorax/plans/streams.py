"""Streaming and incremental jobs over prediction deliveries and trainer logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thorax.functions.hashing import seeded_bucket
from thorax.session import new_work_dir, shared_dir
from thorax.sources.logs import SUMMARY
from thorax.streaming import predictions as SP
from thorax.streaming import runs as SR
from thorax.tables import read_table


def _deliveries(spark: SparkSession, root: str, out_dir: str, files: int) -> str:
    """Stage the predictions table as ``files`` Parquet deliveries in
    ``written_at`` order (each file a time slice), the way a scoring service
    would drop them into a landing folder."""
    preds = read_table(spark, root, "predictions")
    landing = f"{out_dir}/landing"
    ordered = preds.repartitionByRange(files, "written_at", "pred_id").sortWithinPartitions("written_at", "pred_id")
    ordered.write.mode("overwrite").parquet(landing)
    return landing


def stream_prediction_metrics(spark: SparkSession, root: str, out_dir: str | None = None,
                              files: int = 8) -> DataFrame:
    """Run the prediction stream over staged deliveries to completion and
    return the current confusion counts per (run, tag)."""
    out_dir = out_dir or new_work_dir(spark, "stream_prediction_metrics")
    shared_dir(spark)
    landing = _deliveries(spark, root, out_dir, files)
    query = SP.stream_effective_predictions(spark, landing, f"{out_dir}/checkpoint", f"{out_dir}/effective")
    query.awaitTermination()
    return SP.live_metrics(spark, f"{out_dir}/effective", read_table(spark, root, "scans"))


def upsert_predictions(spark: SparkSession, root: str, out_dir: str | None = None, batches: int = 4,
                       seed: int = 42) -> DataFrame:
    """Merge the delivered predictions into a keyed table in ``batches``
    arbitrary batches (a seeded hash of pred_id picks each row's batch),
    applied in reverse order and with the first batch replayed at the end,
    and return the table."""
    out_dir = out_dir or new_work_dir(spark, "upsert_predictions")
    shared_dir(spark)
    preds = read_table(spark, root, "predictions")
    slot = F.pmod(seeded_bucket("pred_id", "upsert", seed, 4), F.lit(batches))
    table = f"{out_dir}/table"
    order = list(range(batches - 1, -1, -1)) + [batches - 1]
    for b in order:
        SP.upsert_into(spark, table, preds.where(slot == b), f"batch-{b}")
    return SP.read_latest(spark, table)


def stream_run_status(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Follow the trainer logs as a stream and return where each run stands.

    Called again with the same ``out_dir``, it reads only new log files."""
    out_dir = out_dir or new_work_dir(spark, "stream_run_status")
    # A stream reads folders and patterns, not a single file.
    logs = f"{root.rstrip('/')}/run_logs*.parquet"
    SR.follow_logs(spark, logs, f"{out_dir}/checkpoint", f"{out_dir}/summaries").awaitTermination()
    return SR.run_status(SR.read_summaries(spark, f"{out_dir}/summaries"), read_table(spark, root, "runs"))


STREAM_RUN_STATUS_SQL = """
WITH parsed AS (
    SELECT run, line_no, log_id, regexp_extract(line, '{pattern}', 2)::INTEGER AS epoch,
           regexp_extract(line, '{pattern}', 1)::TIMESTAMP AS ts, regexp_extract(line, '{pattern}', 4)::DOUBLE AS b,
           regexp_extract(line, '{pattern}', 6)::DOUBLE AS d
    FROM run_logs WHERE regexp_matches(line, '{pattern}')
),
e AS (SELECT *, row_number() OVER (PARTITION BY run ORDER BY epoch) AS pos FROM (
          SELECT *, row_number() OVER (PARTITION BY run, epoch ORDER BY line_no DESC, log_id DESC) AS rn FROM parsed)
      WHERE rn = 1),
s AS (SELECT *, d > coalesce(max(CASE WHEN d < b THEN d END) OVER (
          PARTITION BY run ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS saved FROM e),
w AS (SELECT *, pos - coalesce(max(CASE WHEN saved THEN pos END) OVER (PARTITION BY run ORDER BY epoch), 0) AS waited
      FROM s),
stops AS (SELECT run, min(epoch) AS stop_epoch FROM w JOIN runs USING (run) WHERE waited > patience GROUP BY run),
won AS (SELECT run, max(epoch) AS winner_epoch, arg_max(d, epoch) AS winner_acc FROM w LEFT JOIN stops USING (run)
        WHERE saved AND d < b AND epoch <= coalesce(stop_epoch, epoch) GROUP BY run)
SELECT run, max(epoch) AS last_epoch, arg_max(ts, epoch) AS last_at, any_value(winner_epoch), any_value(winner_acc),
       any_value(stop_epoch)
FROM e LEFT JOIN won USING (run) LEFT JOIN stops USING (run) GROUP BY run""".replace(
    "{pattern}", SUMMARY.replace("'", "''"))
