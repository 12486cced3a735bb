"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thorax.llm.components import connected_components
from thorax.session import cap_text_batches, ship_package, stored

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
BLOCK_BITS = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text as a signed integer; 0 for a text without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends]
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        upto = min(n, at + SHINGLES_AT_ONCE)
        digests = b"".join([xxhash.xxh64_digest(joined[s:e - 1], HASH_SEED)
                            for s, e in zip(starts[at:upto], ends[at + width - 1:upto + width - 1])])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id_col, fingerprint`` (signed 64-bit) of every row of ``docs``."""
    ship_package(docs.sparkSession)
    cap_text_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             [id_col, "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` bigint, fingerprint bigint")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of ids whose distinct ``fingerprint`` differ in 1 to
    ``max_bits`` bits.

    A fingerprint is cut into eight blocks of eight bits. Two fingerprints that
    differ in d bits agree on at least 8 - d blocks, so they meet under the key
    that keeps just those blocks. All keys of a bucket differ in d blocks only,
    which bounds a bucket at 2^(8 d) fingerprints however many documents are
    alike, and a fingerprint has at most as many partners as there are ways to
    flip ``max_bits`` bits.
    """
    keys = []
    for i, kept in enumerate(combinations(range(64 // BLOCK_BITS), 64 // BLOCK_BITS - max_bits)):
        mask = sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * block) for block in kept)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(i).alias("blocks"),
                             F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")))
    keyed = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    left = keyed.select(F.col("key.blocks").alias("blocks"), F.col("key.bits").alias("bits"),
                        F.col("id").alias("a"), F.col("fingerprint").alias("fa"))
    right = keyed.select(F.col("key.blocks").alias("blocks"), F.col("key.bits").alias("bits"),
                         F.col("id").alias("b"), F.col("fingerprint").alias("fb"))
    differ = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb")))
    return (left.join(right, ["blocks", "bits"])
            .where((F.col("a") < F.col("b")) & (differ <= max_bits)).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by small distances.

    Returns one row per document: ``id_col``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits. Words are what white space separates after
    lower-casing A-Z; a text with fewer words than a shingle is one shingle.
    Null, empty and blank texts have fingerprint zero, linked like any other.
    Repeated rows stay and share a component; a null id is returned with the
    component of its fingerprint. Other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("id")))
    linked = connected_components(close_pairs(distinct.where("id IS NOT NULL"), max_bits))
    grouped = (distinct.join(linked, distinct.id == linked.node, "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(grouped, "fingerprint")
            .select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
