"""Parsing trainer logs into epoch-history rows.

A summary line looks like::

    [2024-07-06 01:14:44.996635]:     epoch 1 > Training: [LOSS: -0.5437 | ACC: 0.6144] | Testing: [LOSS: -0.4920 | ACC: 0.5750] Ellapsed: 291.84 s | rate:44.45449

``Ellapsed`` is training seconds and ``rate`` is validation seconds (not a
learning rate). Only complete summary lines count: blank lines, continuation
lines of a configuration dump, and a cut-off last line do not match. After a
restart an epoch is logged again; the last occurrence wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NUM = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"
SUMMARY = (r"^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)\]:\s+epoch ([0-9]+) > "
           r"Training: \[LOSS: " + _NUM + r" \| ACC: " + _NUM + r"\] \| Testing: \[LOSS: " + _NUM +
           r" \| ACC: " + _NUM + r"\] Ellapsed: " + _NUM + r" s \| rate:" + _NUM + r"\s*$")

HISTORY_FIELDS = (("ts", 1), ("epoch", 2), ("train_loss", 3), ("train_acc", 4), ("test_loss", 5),
                  ("test_acc", 6), ("train_time", 7), ("test_time", 8))


def parse_summaries(lines: DataFrame, keep: tuple[str, ...] = ("run", "line_no")) -> DataFrame:
    """The ``keep`` columns and the parsed fields of every complete summary line."""
    matched = lines.where(F.col("line").rlike(SUMMARY))

    def grp(i: int):
        return F.regexp_extract("line", SUMMARY, i)

    return matched.select(
        *keep, F.to_timestamp_ntz(grp(1)).alias("ts"), grp(2).cast("int").alias("epoch"),
        *[grp(i).cast("double").alias(name) for name, i in HISTORY_FIELDS[2:]])


def logs_to_history(lines: DataFrame) -> DataFrame:
    """One row per (run, epoch): the last summary of that epoch by line number."""
    s = parse_summaries(lines)
    cols = ["ts", "train_loss", "train_acc", "train_time", "test_loss", "test_acc", "test_time"]
    last = s.groupBy("run", "epoch").agg(F.max_by(F.struct(*cols), F.col("line_no")).alias("w"))
    return last.select("run", "epoch", *[F.col(f"w.{c}").alias(c) for c in cols])


def unparsed_counts(lines: DataFrame) -> DataFrame:
    """Per run: all lines, summary lines, and non-blank lines that are not
    summaries (headers, progress, continuation and cut-off lines)."""
    is_summary = F.col("line").rlike(SUMMARY)
    blank = F.trim(F.col("line")) == ""
    return lines.groupBy("run").agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_summary).alias("summaries"),
                                    F.count_if(~is_summary & ~blank).alias("unparsed"))


def read_log_files(spark: SparkSession, paths: str | list[str], run_pattern: str = r"([^/]+)/[^/]+$") -> DataFrame:
    """Raw trainer log files as ``run, line_no, line``: the run is taken from
    the path (by default the parent folder name) and lines are numbered from
    1 within each file. Each file is read whole (logs are per run and
    bounded)."""
    whole = spark.read.text(paths, wholetext=True).select(
        F.url_decode(F.col("_metadata.file_path")).alias("file"), "value")
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return (whole.where("value <> ''")
            .select(F.regexp_extract("file", run_pattern, 1).alias("run"), F.posexplode(lines).alias("i", "line"))
            .select("run", (F.col("i") + 1).cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line")))
