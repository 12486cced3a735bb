"""Loading the catalogue tables of one dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("scans", "scan_files", "features", "model_weights", "runs", "epoch_history",
          "train_steps", "run_logs", "predictions", "manifest_lines")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
