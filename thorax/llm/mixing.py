"""Mixing sources to target weights with a limit on repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thorax.functions.joins import broadcast_if_small
from thorax.functions.ranking import share_of_first
from thorax.session import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_level(sources: DataFrame, total: float) -> float:
    """The words per unit of weight at which sources, each up to its ``cap``, add
    up to ``total``.

    Sources that their share would lift above their cap are clamped there, and
    what they leave over is dealt to the others by weight, until no source is
    above its cap. Only two sums per round reach the driver. The level is
    infinite where all sources together hold too little.
    """
    level, before = 0.0, -1
    while True:
        clamped = F.col("cap") < F.col("weight") * level
        row = sources.agg(F.count_if(clamped).alias("clamped"),
                          F.sum(F.when(clamped, F.col("cap")).otherwise(0)).alias("full"),
                          F.sum(F.when(clamped, 0).otherwise(F.col("weight"))).alias("open")).first()
        if not row["open"]:
            return float("inf")
        if row["clamped"] == before:
            return level
        level, before = (total - row["full"]) / row["open"], row["clamped"]


def source_targets(sizes: DataFrame, weights: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``: shares of ``total`` words by the
    ``weight`` of each source, at most ``max_epochs`` times its size.

    Sources without a weight (missing, null or not above 0) get no words."""
    names = weights.select(F.col("source").alias("__source"), F.col("weight").cast("double").alias("weight"))
    joined = sizes.join(names, F.col("source").eqNullSafe(F.col("__source")), "left")
    weight = F.when((F.col("weight") > 0) & (F.col("source_size") > 0), F.col("weight")).otherwise(0.0)
    caps = stored(joined.select("source", "source_size", weight.alias("weight"),
                                F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0).alias("cap")))
    level = water_level(caps, total)
    filled = F.col("cap") if level == float("inf") else F.least(F.col("cap"), F.col("weight") * level)
    return caps.select("source", "source_size", filled.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, total_share: float = 1.0, max_epochs: float = 2.0, seed: int = 42,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Say how many words of each document a weighted mix of sources takes.

    The mix has ``total_share`` times the words of all documents. ``weights``
    holds ``source, weight``, one row per source; null is a source too. No source
    is repeated more than ``max_epochs`` times: the rest of its share goes to the
    other sources by weight.

    Returns all documents with ``size`` (words), ``source_size``, ``target`` (words
    that the mix wants of its source) and ``taken``; columns of these names are
    replaced. Every document is repeated as often as its source's target holds
    the source as a whole. One more copy goes to documents in a seeded random
    order until the target is reached; of the last one, only its first words are
    taken. So each source meets its target to the word, reruns agree, and rows
    that repeat an id count as documents of their own. Documents without words
    and sources without a weight give 0; an empty table gives an empty result.

    Sums per source and bucket of the random order decide nearly all documents by
    a filter; only the one bucket per source that its target cuts is sorted.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), F.col(text_col))
    rows = docs.drop("size", "source_size", "target", "taken").withColumns(
        {"size": word_count(F.col(text_col)), "__key": key, "__source": F.col(source_col)})
    sizes = stored(rows.groupBy(F.col("__source").alias("source")).agg(F.sum("size").alias("source_size")))
    total = total_share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    targets = source_targets(sizes, weights, total, max_epochs)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = targets.withColumn("__whole", whole).withColumn(
        "limit", F.round(F.col("target") - F.col("__whole") * F.col("source_size")).cast("long"))
    limits = targets.select(F.col("source").alias("__source"), "limit")
    shared = share_of_first(rows, ["__source"], limits, [F.col("__key"), F.col("size")],
                            F.shiftright("__key", 64 - BUCKET_BITS), F.col("size"), out="__share")
    found = broadcast_if_small(targets.select(F.col("source").alias("__of"), "source_size", "target", "__whole"))
    return (shared.join(found, F.col("__source").eqNullSafe(F.col("__of")))
            .withColumn("taken", F.col("__whole") * F.col("size") + F.col("__share"))
            .drop("__key", "__source", "__share", "__of", "__whole"))


def mixed_texts(mix: DataFrame, text_col: str = "text") -> DataFrame:
    """The texts of a mix: one row per whole copy of a document, and one with its
    first words, one space apart, where only a part of it is taken. ``copy`` counts
    them from 1."""
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mix.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    words = F.filter(F.split(text_col, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    first_words = F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")
    return rows.withColumn(text_col, F.when(left >= F.col("size"), F.col(text_col)).otherwise(first_words))
