"""Hard negatives for contrastive training by a secondary-sort shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thorax.session import ship_package, stored

ANCHORS_PER_BLOCK = 16_384
ROWS_PER_BLOCK = 32_768
# Scores of so many pairs are held at once.
PAIRS_AT_ONCE = 1 << 21
# Quantised components lie within this, so that scores of 4,096 of them fit in 64 bits.
LARGEST = 1 << 22
PAIR = "anchor_id bigint, score bigint, id bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def quantised(vector: Column, scale: int = 256) -> Column:
    """Vector of whole numbers ``floor(scale * x)``, so that scores are exact; at most
    ``LARGEST`` either way."""
    limit = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * scale).cast("double"))))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = np.zeros((len(lists), max(sizes, default=0)))
    values[np.arange(values.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return values


def scores_of(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also where doubles are not."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * width
    if largest >= 2.0 ** 53:
        return anchors.astype(np.int64) @ rows.astype(np.int64).T
    return (anchors @ rows.T).astype(np.int64)


def ranked_pairs(scores: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Allowed pairs as anchor, row and score, by falling score for each anchor."""
    anchor, row = np.nonzero(allowed)
    score = scores[anchor, row]
    order = np.lexsort((row, -score, anchor))
    return anchor[order], row[order], score[order]


def first_inside(anchor: np.ndarray, inside: np.ndarray, count: int) -> np.ndarray:
    """Which ranked pairs are among the first ``count`` of their anchor that are ``inside``."""
    if not len(anchor):
        return inside
    seen = np.cumsum(inside)
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    before = np.repeat(seen[starts] - inside[starts], np.diff(np.r_[starts, len(anchor)]))
    return inside & (seen - before <= count)


def compared(anchors: DataFrame, rows: DataFrame, choose: Callable) -> DataFrame:
    """Score every anchor with every row, block by block, and keep the pairs that
    ``choose`` picks from the anchors, rows and scores of a part of two blocks."""
    session = rows.sparkSession
    anchor_blocks = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1
    row_blocks = max(-(-rows.count() // ROWS_PER_BLOCK), int(session.conf.get("spark.sql.shuffle.partitions")))

    def score(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        own, other = matrix(anchors["vector"]), matrix(rows["vector"])
        found, step = [], max(1, PAIRS_AT_ONCE // max(1, len(rows)))
        for at in range(0, len(anchors) if len(rows) else 0, step):
            part = anchors.slice(at, step)
            anchor, row, points = choose(part, rows, scores_of(own[at:at + step], other))
            found.append(pa.table({"anchor_id": part["id"].take(anchor), "score": points, "id": rows["id"].take(row)}))
        return pa.concat_tables(found) if found else pa.table({n: pa.array([], pa.int64()) for n in ("anchor_id", "score", "id")})

    all_of = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block_of = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    left = anchors.withColumn("a", block_of(anchor_blocks)).withColumn("r", all_of(row_blocks)).groupBy("a", "r")
    # Anchors come from the same rows; columns of both sides need identities of their own.
    rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])
    right = rows.withColumn("r", block_of(row_blocks)).withColumn("a", all_of(anchor_blocks)).groupBy("a", "r")
    return left.cogroup(right).applyInArrow(score, PAIR)


def mined(batches: Iterator[pa.RecordBatch], negatives: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Read pairs by anchor and falling score. A positive opens a window, which
    takes the first negatives whose scores lie in its range and then closes."""
    anchor, windows = None, []
    for batch in batches:
        found = []
        for anchor_id, score, other, row_id in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not other:
                windows.append([row_id, score, 0])
                continue
            for window in windows:
                positive_id, positive_score, taken = window
                if taken < negatives and low * positive_score <= 100 * score <= high * positive_score:
                    window[2] += 1
                    found.append((anchor_id, positive_id, taken + 1, row_id, positive_score, score))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = [part.split()[0] for part in RESULT.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 6, types)], names)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """Find, for anchors and rows like them, rows that look similar but differ in label.

    The score of two rows is the inner product of their quantised vectors. An
    anchor's positives are the ``positives`` rows of its label with the highest
    scores; the negatives of a positive are the ``negatives`` best rows of other
    labels that score from ``low`` to ``high`` percent of it. Equal scores are ordered
    by id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Anchors meet all rows in blocks. Each block passes on its best positives only,
    and, once the positives of all are known, the best negatives of every window.
    These pairs are shuffled by anchor and sorted by falling score and id within
    the shuffle; an iterator then reads them once and holds only open windows.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Shorter vectors count as if they ended in zeros. Rows
    that repeat an id all count, but not for an anchor of that id, and of equal
    anchor ids the row of the smallest label and vector asks. Other columns do not
    matter, and an empty table gives an empty result.
    """
    ship_package(rows.sparkSession)
    finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    valid = stored(rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), quantised(F.col(vector_col)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    anchors = stored(valid.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    valid = valid.drop("anchor")

    def alike(anchors: pa.Table, rows: pa.Table) -> np.ndarray:
        both = pa.concat_arrays([t["label"].combine_chunks() for t in (anchors, rows)]).dictionary_encode().indices.to_numpy()
        return both[:len(anchors), None] == both[None, len(anchors):]

    def nearest(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> tuple:
        own = anchors["id"].to_numpy()[:, None] == rows["id"].to_numpy()[None, :]
        anchor, row, score = ranked_pairs(scores, alike(anchors, rows) & ~own)
        kept = first_inside(anchor, np.ones(len(anchor), bool), positives)
        return anchor[kept], row[kept], score[kept]

    def hard(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> tuple:
        wanted = np.array([s + s[-1:] * (positives - len(s)) for s in anchors["scores"].to_pylist()], np.int64)
        lowest, highest = (low * wanted).min(axis=1), (high * wanted).max(axis=1)
        inside = (100 * scores >= lowest[:, None]) & (100 * scores <= highest[:, None])
        anchor, row, score = ranked_pairs(scores, inside & ~alike(anchors, rows))
        kept = np.zeros(len(anchor), bool)
        for k in range(positives):
            positive = wanted[anchor, k]
            kept |= first_inside(anchor, (low * positive <= 100 * score) & (100 * score <= high * positive), negatives)
        return anchor[kept], row[kept], score[kept]

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = stored(compared(anchors, valid, nearest).withColumn("place", F.row_number().over(order))
                   .where(F.col("place") <= positives).drop("place"))
    windows = found.groupBy("anchor_id").agg(F.collect_list("score").alias("scores"))
    asking = stored(anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id"))
    pairs = found.withColumn("other", F.lit(False)).unionByName(
        compared(asking, valid, hard).withColumn("other", F.lit(True)))
    return (pairs.select("anchor_id", "score", "other", "id").repartition("anchor_id")
            .sortWithinPartitions("anchor_id", F.desc("score"), "other", "id")
            .mapInArrow(lambda batches: mined(batches, negatives, low, high), RESULT))
