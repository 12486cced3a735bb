"""Reading image lists: four space-separated fields per line, no header.

``parse_manifest_lines`` validates delivered lines (any source of
``list_file, line_no, line``) with column expressions only;
``read_manifest_text`` reads the text files themselves, keeping each line's
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thorax.functions.ranking import position

# Class words accepted, as written, in a delivered list.
CLASS_WORDS = ("positive", "negative")

MANIFEST_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("source", T.StringType()),
])


def parse_manifest_lines(lines: DataFrame, keys: tuple[str, ...] = ("line_id", "list_file", "line_no")) -> DataFrame:
    """Typed rows and a status per line, which ``keys`` identify.

    A line is ``ok`` when, without one trailing carriage return, it splits on
    single spaces into exactly four non-empty fields and the class is
    exactly ``positive`` or ``negative``. Otherwise the status says why:
    ``empty``, ``field_count`` or ``bad_class``; the fields are then NULL.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    parts = F.split(text, " ", -1)
    four = (F.size(parts) == 4) & F.forall(parts, lambda p: F.length(p) > 0)
    cls = F.element_at(parts, 3)
    status = (F.when(F.regexp_replace(text, "^\\s+|\\s+$", "") == "", F.lit("empty"))
              .when(~four, F.lit("field_count"))
              .when(~cls.isin(*CLASS_WORDS), F.lit("bad_class"))
              .otherwise(F.lit("ok")))
    staged = lines.select(*keys, parts.alias("__p"), status.alias("status"))
    ok = F.col("status") == "ok"

    def field(i: int):
        return F.when(ok, F.element_at("__p", i))

    return staged.select(
        *keys, field(1).alias("patient_id"), field(2).alias("filename"),
        field(3).alias("class"), field(4).alias("source"),
        F.when(ok, F.when(F.element_at("__p", 3) == "positive", 1).otherwise(0)).cast("int").alias("y"),
        "status")


def read_manifest_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of image-list files with ``list_file``, 1-based ``line_no`` and
    ``line_id`` (a stable hash of file and line number).

    Spark's line reader does not number lines, so each file is read whole
    and split; a file must fit in one task (image lists are small text
    files; very large lists should be delivered as tables with a key).
    """
    whole = spark.read.text(paths, wholetext=True).select(
        F.url_decode(F.col("_metadata.file_path")).alias("list_file"), "value")
    exploded = whole.select("list_file", F.posexplode(F.split("value", "\n")).alias("i", "line"))
    # A final newline leaves an empty last element that is not a line.
    last = F.max("i").over(Window.partitionBy("list_file"))
    numbered = exploded.withColumn("__last", last).where(~((F.col("i") == F.col("__last")) & (F.col("line") == "")))
    return numbered.select(F.xxhash64("list_file", "i").alias("line_id"), "list_file",
                           (F.col("i") + 1).cast("int").alias("line_no"), "line")


def read_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``list_file, line_no, line`` of the text files ``<folder>/list_file=<name>/``,
    with 1-based line numbers that count every line.

    Only a line feed ends a line. Large files are read in blocks: lines are
    numbered within their block and shifted by the lines of the blocks before
    it. Each list must be one file."""
    lines = (spark.read.schema("value string, list_file string").option("lineSep", "\n").text(folder)
             .select("list_file", F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("__block"),
                     F.monotonically_increasing_id().alias("__row")))
    return position(lines, ["list_file"], [F.col("__row")], F.col("__block"), out="line_no").select(
        "list_file", "line_no", "line")


def read_manifest(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headerless four-field lists through the CSV reader with a declared
    schema; malformed lines land in ``_corrupt_record``."""
    schema = T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())])
    return (spark.read.schema(schema).option("sep", " ").option("header", False)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").csv(paths))


def read_prediction_files(spark: SparkSession, root: str) -> DataFrame:
    """Prediction files ``root/<run>/<tag>.txt`` (one 0/1 per line, names
    percent-encoded) as ``run, tag, row_id, y_pred``; ``row_id`` is the
    1-based line position. A value that is not an integer gives a NULL
    ``y_pred``. Each file is read whole, so a file must fit in one task."""
    decode = F.url_decode
    whole = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True).select(
        F.url_decode(F.col("_metadata.file_path")).alias("file"), "value")
    parts = whole.select(
        decode(F.regexp_extract("file", "/([^/]+)/[^/]+\\.txt$", 1)).alias("run"),
        decode(F.regexp_extract("file", "/([^/]+)\\.txt$", 1)).alias("tag"),
        F.posexplode(F.split("value", "\n")).alias("i", "v"))
    return parts.where(F.col("v") != "").select(
        "run", "tag", (F.col("i") + 1).cast("long").alias("row_id"), F.col("v").try_cast("int").alias("y_pred"))
