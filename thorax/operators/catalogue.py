"""Matching file listings to image lists, and profiling decoded images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thorax.operators.manifest import file_name


def catalogue_files(scans: DataFrame, decoded: DataFrame) -> DataFrame:
    """Classify every name seen in the lists or the listing.

    ``decoded`` holds ``path, readable, height, width`` per file (see
    :func:`thorax.sources.images.probe_files`). Per name: the
    number of list lines and files, the smallest path, its size when
    readable, and a status: matched, unreadable, missing or unlisted.
    """
    lines = scans.groupBy("filename").agg(F.count(F.lit(1)).alias("n_lines"))
    files = decoded.select(file_name("path").alias("filename"), "path", "readable",
                           F.col("height").alias("h"), F.col("width").alias("w"))
    per_name = files.groupBy("filename").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min_by(F.struct("path", "readable", "h", "w"), F.col("path")).alias("f"))
    j = lines.join(per_name, "filename", "full")
    readable = F.coalesce(F.col("f.readable"), F.lit(False))
    status = (F.when(F.col("n_lines").isNull(), F.lit("unlisted"))
              .when(F.col("n_files").isNull(), F.lit("missing"))
              .when(readable, F.lit("matched")).otherwise(F.lit("unreadable")))
    return j.select("filename", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"), F.col("f.path").alias("path"),
                    F.when(readable, F.col("f.h")).cast("int").alias("height"),
                    F.when(readable, F.col("f.w")).cast("int").alias("width"), status.alias("status"))


def first_line_by_name(scans: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per filename, the chosen columns of its smallest scan_id."""
    picked = F.min_by(F.struct(*columns), F.col("scan_id"))
    return scans.groupBy("filename").agg(picked.alias("__f")).select(
        "filename", *[F.col(f"__f.{c}").alias(c) for c in columns])


def image_dimension_profile(scans: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per (source, kind): file count, smallest and largest short and long
    sides, landscape count and bytes. ``decoded`` holds ``path, length,
    readable, stored_channels, height, width``; a file's source is that of
    its first list line (NULL when unlisted)."""
    src = first_line_by_name(scans, ("source",))
    files = decoded.select(file_name("path").alias("filename"), "length", "readable", "stored_channels",
                           F.col("height").alias("h"), F.col("width").alias("w"))
    j = files.join(src, "filename", "left")
    kind = (F.when(~F.col("readable"), F.lit("unreadable"))
            .when(F.col("stored_channels") == 1, F.lit("gray")).otherwise(F.lit("rgb")))
    return j.groupBy("source", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.least("h", "w")).cast("int").alias("min_side"),
        F.max(F.greatest("h", "w")).cast("int").alias("max_side"),
        F.count_if(F.col("w") > F.col("h")).alias("landscape"), F.sum("length").cast("long").alias("bytes"))


def match_files(files: DataFrame, scans: DataFrame) -> DataFrame:
    """Files of a listing that a list names (by last path segment, exact),
    with the class of the list line: a semi join for the set, an inner join
    on the distinct (filename, class) pairs for the class."""
    named = files.withColumn("filename", file_name("path"))
    classes = scans.select("filename", "class").distinct()
    return named.join(classes, "filename")


def audit_files(scans: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """List lines with no file (anti join), and per list the lines present
    and missing."""
    names = files.select(file_name("path").alias("filename")).distinct()
    missing = scans.join(names, "filename", "left_anti")
    summary = (scans.join(names.withColumn("__present", F.lit(True)), "filename", "left")
               .groupBy("list_name").agg(F.count_if(F.col("__present").isNotNull()).alias("present"),
                                         F.count_if(F.col("__present").isNull()).alias("missing")))
    return missing, summary
