"""Cleans a corpus of documents and packs it for training.

Each stage works on what the one before it kept; the last returns token
sequences, all others documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thorax.llm import decontamination, jobs, packing, passages, quality, simhash
from thorax.session import new_work_dir, stored
from thorax.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality model accepts."""
    scored = quality.score_quality(docs, jobs.quality_model(spark, root), out="__score")
    return scored.where(F.col("__score") >= jobs.QUALITY_THRESHOLD).drop("__score")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near duplicates.

    Documents without an id stay, as nothing tells them apart from each other, and
    so do all rows that repeat the id that is kept."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    found = stored(passages.repeated_passages(docs))
    return with_length(passages.without_passages(docs, found))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Documents are dropped by id: all rows of an id go together, and those without
    an id stay."""
    found = decontamination.find_passages(docs, read_table(spark, root, "benchmark"), slop=0)
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return packing.pack(docs)


def with_length(docs: DataFrame) -> DataFrame:
    """Documents whose column ``n_chars``, if any, fits their text again."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of a folder.

    Every stage is written as Parquet to the shared folder and read again, so a
    stage never repeats the work of those before it.
    """
    docs = read_table(spark, root, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, root)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
