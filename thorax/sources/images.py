"""Decoding image files held as bytes (a binary-file listing or a table)
into the pixel struct ``struct<height, width, channels, data>``, row-major
RGB, grey copied to all three channels.

Decoding runs in an Arrow-batched pandas UDF (zlib and NumPy in the task);
rows stay where they are, so it adds no shuffle. Unreadable files are kept
with a reason until the caller splits them off.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thorax.functions import png
from thorax.session import ship_package

IMAGE_TYPE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

DECODED_TYPE = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("stored_channels", T.IntegerType()),
    T.StructField("image", IMAGE_TYPE),
])

# Arrow batch size for image jobs: wide rows, so far fewer than the default.
IMAGE_BATCH_ROWS = 64


def _decode_batch(content: pd.Series) -> pd.DataFrame:
    readable, reason, stored, images = [], [], [], []
    for data in content:
        try:
            px, ch = png.decode(data)
        except png.PngError as exc:
            readable.append(False)
            reason.append(str(exc))
            stored.append(None)
            images.append(None)
            continue
        h, w = px.shape[:2]
        readable.append(True)
        reason.append(None)
        stored.append(ch)
        images.append({"height": h, "width": w, "channels": 3, "data": px.tobytes()})
    return pd.DataFrame({"readable": readable, "reason": reason, "stored_channels": stored, "image": images})


decode_png = F.pandas_udf(_decode_batch, DECODED_TYPE)

PROBED_TYPE = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("stored_channels", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
])


def _probe_batch(content: pd.Series) -> pd.DataFrame:
    out = []
    for data in content:
        try:
            px, ch = png.decode(data)
            out.append((True, None, ch, px.shape[0], px.shape[1]))
        except png.PngError as exc:
            out.append((False, str(exc), None, None, None))
    return pd.DataFrame(out, columns=[f.name for f in PROBED_TYPE.fields])


probe_png = F.pandas_udf(_probe_batch, PROBED_TYPE)


def probe_files(files: DataFrame, keep: tuple[str, ...] = ("file_id", "path")) -> DataFrame:
    """Every file with readability, reason, stored channels and size. The
    file is fully decoded (that is what readable means) but no pixels are
    returned, so only a few numbers per file leave Python."""
    ship_package(files.sparkSession)
    d = files.select(*keep, probe_png(F.col("content")).alias("__p"))
    return d.select(*keep, "__p.readable", "__p.reason", "__p.stored_channels", "__p.height", "__p.width")


def decode_column(content: Column | str = "content") -> Column:
    """``struct<readable, reason, stored_channels, image>`` for PNG bytes."""
    return decode_png(F.col(content) if isinstance(content, str) else content)


def decode_files(files: DataFrame, keep: tuple[str, ...] = ("file_id", "path")) -> DataFrame:
    """Every file with its decoding outcome: ``keep`` columns, readable,
    reason, stored_channels, image. Only the key columns and the bytes are
    sent to Python."""
    ship_package(files.sparkSession)
    d = files.select(*keep, decode_column("content").alias("__d"))
    return d.select(*keep, "__d.readable", "__d.reason", "__d.stored_channels", "__d.image")


def read_images(files: DataFrame, suffix_ci: str = ".png") -> tuple[DataFrame, DataFrame]:
    """Decode listed files whose path ends with ``suffix_ci`` (any case).

    Returns ``(images, rejected)``: ``file_id, path, image`` for readable
    files, and ``file_id, path, reason`` for the others. Both come from the
    same decoded frame; persist it when using both.
    """
    chosen = files.where(F.lower(F.col("path")).endswith(suffix_ci.lower()))
    decoded = decode_files(chosen)
    images = decoded.where(F.col("readable")).select("file_id", "path", "image")
    rejected = decoded.where(~F.col("readable")).select("file_id", "path", "reason")
    return images, rejected


def readable_images(files: DataFrame) -> DataFrame:
    """``file_id, image`` of every readable PNG in a listing."""
    return decode_files(files, ("file_id",)).where(F.col("readable")).select("file_id", "image")


def list_files(spark: SparkSession, directory: str, suffix: str = ".png") -> DataFrame:
    """Files directly inside ``directory`` whose names end with ``suffix``
    (case-sensitive), as Spark's binary-file source lists them, without
    reading their content (it is not selected)."""
    df = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
          .option("recursiveFileLookup", False).load(directory))
    return df.select("path", F.substring_index("path", "/", -1).alias("filename"), "length",
                     F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"))


def read_binary_files(spark: SparkSession, directory: str, suffix: str = ".png", recursive: bool = True) -> DataFrame:
    """A file listing with bytes, shaped like the ``scan_files`` table."""
    df = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
          .option("recursiveFileLookup", recursive).load(directory))
    return df.select(F.xxhash64("path").alias("file_id"), "path",
                     F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                     "length", "content")
