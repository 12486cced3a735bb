"""Class words and 0/1 labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Canonical class words and their labels.
POSITIVE = "positive"
NEGATIVE = "negative"
CLASS_TO_LABEL = {NEGATIVE: 0, POSITIVE: 1}


def clean_class(cls: Column | str) -> Column:
    """Class word trimmed of spaces and lower-cased."""
    c = F.col(cls) if isinstance(cls, str) else cls
    return F.lower(F.trim(c))


def label_of(cls: Column | str = "class") -> Column:
    """1 for positive, 0 for negative (after cleaning), NULL for anything else."""
    c = clean_class(cls)
    return (F.when(c == F.lit(POSITIVE), F.lit(1))
            .when(c == F.lit(NEGATIVE), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def class_name_of(y: Column | str = "y") -> Column:
    """Inverse of :func:`label_of`: the canonical word for a 0/1 label."""
    c = F.col(y) if isinstance(y, str) else y
    return (F.when(c == 1, F.lit(POSITIVE))
            .when(c == 0, F.lit(NEGATIVE))
            .otherwise(F.lit(None).cast("string")))


def with_label(df: DataFrame, cls: str = "class", out: str = "y") -> DataFrame:
    return df.withColumn(out, label_of(cls))


def labelled(df: DataFrame, cls: str = "class", out: str = "y") -> DataFrame:
    """Rows whose class cleans to positive or negative, with the label column."""
    return with_label(df, cls, out).where(F.col(out).isNotNull())


def scan_labels(scans: DataFrame) -> DataFrame:
    """``scan_id, y`` for labelled scan lines (one row per scan line)."""
    return labelled(scans.select("scan_id", "class")).select("scan_id", "y")
