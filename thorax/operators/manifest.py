"""Manifest projections, filters, label encoding, paths and set operations.

A manifest is a DataFrame with one row per image-list line: ``scan_id``
(line identity, in file order), ``list_name``, ``patient_id``, ``filename``,
``class`` and ``source``. Every function here is a narrow transformation
(no shuffle) unless stated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thorax.functions.labels import class_name_of, clean_class, label_of

MANIFEST_COLUMNS = ("scan_id", "list_name", "patient_id", "filename", "class", "source")


def project_manifest(scans: DataFrame) -> DataFrame:
    """Keep the image-facing columns; drop the patient id and list name."""
    return scans.select("scan_id", "filename", "class", "source")


def filter_sources(scans: DataFrame, sources: Iterable[str]) -> DataFrame:
    """Rows whose source equals one of ``sources`` exactly (nulls never match).

    The ``IN`` predicate is pushed into the Parquet scan.
    """
    return scans.where(F.col("source").isin(list(sources)))


def select_stratum(scans: DataFrame, cls: str, source: str | None = None) -> DataFrame:
    """Rows of one class (compared after cleaning), optionally of one source."""
    cond = clean_class("class") == F.lit(cls.strip().lower())
    if source is not None:
        cond = cond & (F.col("source") == F.lit(source))
    return scans.where(cond)


def encode_labels(scans: DataFrame, lists: Sequence[str] = ("pool", "valid")) -> tuple[DataFrame, DataFrame]:
    """Map class words to labels and back.

    Returns ``(encoded, rejected)``: ``scan_id, y, class_name`` for lines with
    a known class, and the lines of the chosen lists whose class is anything
    else (null included) with a reason.
    """
    chosen = scans.where(F.col("list_name").isin(list(lists))).withColumn("y", label_of("class"))
    encoded = chosen.where(F.col("y").isNotNull()).select("scan_id", "y", class_name_of("y").alias("class_name"))
    rejected = (chosen.where(F.col("y").isNull())
                .select("scan_id", "list_name", "class",
                        F.when(F.col("class").isNull(), F.lit("null class"))
                        .otherwise(F.lit("unknown class")).alias("reason")))
    return encoded, rejected


def encode_labels_strict(scans: DataFrame, lists: Sequence[str] = ("pool", "valid")) -> DataFrame:
    """As :func:`encode_labels`, but the job fails on the first unknown class.

    The check is an expression evaluated on the executors (``raise_error``),
    so no rows travel to the driver.
    """
    chosen = scans.where(F.col("list_name").isin(list(lists)))
    y = label_of("class")
    checked = F.when(y.isNull(), F.raise_error(F.concat(
        F.lit("unknown class for scan "), F.col("scan_id").cast("string"), F.lit(": "),
        F.coalesce(F.col("class"), F.lit("NULL"))))).otherwise(y)
    return chosen.select("scan_id", checked.cast("int").alias("y")).select(
        "scan_id", "y", class_name_of("y").alias("class_name"))


def resolve_paths(scans: DataFrame, root: str = "/mnt/cxr", variant: str = "raw") -> DataFrame:
    """Absolute image path ``root/folder/filename``; the folder is the list
    name for the raw variant and ``<variant>-<list>`` otherwise."""
    folder = F.col("list_name") if variant == "raw" else F.concat(F.lit(f"{variant}-"), F.col("list_name"))
    return scans.select("scan_id", "filename",
                        F.concat_ws("/", F.lit(root.rstrip("/")), folder, F.col("filename")).alias("path"))


def augment_manifest(scans: DataFrame, prefix: str = "aug_") -> DataFrame:
    """Every row plus a twin whose filename carries the augmentation prefix."""
    twin = F.explode(F.array(F.lit(False), F.lit(True))).alias("augmented")
    out = scans.select("scan_id", twin, "patient_id", "filename", "class", "source")
    return out.withColumn("filename", F.when(F.col("augmented"), F.concat(F.lit(prefix), F.col("filename")))
                          .otherwise(F.col("filename")))


def concat_manifests(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def union_selections(scans: DataFrame, *selections: DataFrame, key: str = "scan_id") -> DataFrame:
    """Rows whose key is in any selection, each once (a semi join on the
    distinct union of keys, so rows are never duplicated)."""
    keys = selections[0].select(key)
    for s in selections[1:]:
        keys = keys.unionByName(s.select(key))
    return scans.join(keys.distinct(), key, "left_semi")


def label_by_category(files: DataFrame, root: str = "/mnt/cxr/sorted", target: str = "positive") -> DataFrame:
    """Files under ``root/<split>/<category>/<name>``: y = 1 for the target category."""
    pattern = "^" + regex_quote(root.rstrip("/")) + "/[^/]+/([^/]+)/[^/]+$"
    cat = F.regexp_extract("path", pattern, 1)
    return (files.where(F.col("path").rlike(pattern))
            .select("path", cat.alias("category"))
            .withColumn("y", (F.col("category") == F.lit(target)).cast("int")))


def derive_output_paths(files: DataFrame, suffix: str = "_reduced") -> DataFrame:
    """Filename and the sibling cache folder of each file's own directory."""
    name = F.substring_index("path", "/", -1)
    directory = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    cache_dir = F.concat(directory, F.lit(suffix))
    return files.select("file_id", name.alias("filename"), cache_dir.alias("cache_dir"),
                        F.concat(cache_dir, F.lit("/"), name).alias("cache_path"))


def file_name(path: Column | str = "path") -> Column:
    """Last path segment."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def regex_quote(text: str) -> str:
    """``text`` with regular-expression metacharacters escaped."""
    out = []
    for ch in text:
        out.append("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch)
    return "".join(out)
