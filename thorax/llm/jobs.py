"""The operators of this package applied to the tables of one folder.

Every job takes ``(spark, tables_dir)``, reads whole tables and returns one row
per document, page, vector or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thorax.functions.ranking import global_position
from thorax.llm import (decontamination, mixing, packing, passages, quality, sharding, simhash, url_rules, vectors,
                        web_text)
from thorax.tables import read_table

QUALITY_THRESHOLD = 0.7


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Assign every document to one of eight shards of nearly equal bytes."""
    rows = sharding.shard_by_bytes(read_table(spark, root, "documents"), shards=8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and group those with close fingerprints."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find the benchmark items that stand in each document."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    pieces = packing.pack(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every page."""
    return (web_text.extract_text(read_table(spark, root, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Block or allow every page by its url."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(read_table(spark, root, "pages"), rules)


def held_out(doc_id: Column) -> Column:
    """Whether the labels of a document are kept out of training (one in four)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, root: str) -> quality.RuleModel:
    """Quality rules fitted on the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return quality.fit_rules(read_table(spark, root, "documents"), labels, "quality")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document."""
    scored = quality.score_quality(read_table(spark, root, "documents"), quality_model(spark, root))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Find the passages that documents repeat from earlier ones."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


SOURCE_WEIGHTS = (3, 1, 2)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix the sources of all documents to 1.5 times their words, none more than
    twice. Sources in order of their names, null last, weigh 3, 1, 2 and so on."""
    docs = read_table(spark, root, "documents")
    ranked = global_position(docs.select("source").distinct(), [F.asc_nulls_last("source")], out="place")
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("place") - 1) % len(SOURCE_WEIGHTS))
    mix = mixing.mix_sources(docs, ranked.select("source", weight.alias("weight")), total_share=1.5, max_epochs=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken")
