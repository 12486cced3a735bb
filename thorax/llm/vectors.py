"""Near-duplicate vectors by randomly rotated binary codes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thorax.llm.components import connected_components
from thorax.session import ship_package, stored

MISSED = 0.01  # chance that a pair right at the threshold meets in no table
PER_BUCKET = 64  # distinct vectors per bucket of a table, if spread evenly
TILE = 2048  # vectors of one bucket that are compared at once
DEVIATIONS = 4.0  # width of the confidence bounds


def table_plan(n: int, min_cosine: float) -> tuple[int, int]:
    """Bits per table and number of tables for ``n`` distinct vectors.

    Two unit vectors differ in the sign of a random projection with probability
    angle / pi; enough tables are taken for the chance ``MISSED``.
    """
    bits = max(1, math.ceil(math.log2(max(2, n) / PER_BUCKET)))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-meet))


def rotations(dims: int, n_bits: int) -> np.ndarray:
    """At least ``n_bits`` random directions, in complete orthonormal sets."""
    rng = np.random.default_rng([dims, 20240])
    sets = [np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(-(-n_bits // dims))]
    return np.concatenate(sets).astype(np.float32)


def bucket_keys(signs: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Bucket of every vector (row) in every table (column)."""
    return signs[:, :bits * tables].reshape(len(signs), tables, bits).astype(np.int64) @ (1 << np.arange(bits))


def linked_pairs(a: np.ndarray, b: np.ndarray, factors: np.ndarray, turned: np.ndarray,
                 min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``a`` and j of ``b`` with a cosine of ``min_cosine`` or more.

    Only the sign codes of ``a`` under the rotation ``turned`` are used at first:
    the code's inner product with b, divided by its stored product with a
    (``factors``), estimates the cosine without bias. Pairs whose upper
    confidence bound reaches the threshold are computed anew in double precision.
    """
    dims = a.shape[1]
    codes = np.where(a @ turned.T > 0, 1, -1).astype(np.float32) / np.float32(math.sqrt(dims))
    estimate = codes @ (b @ turned.T).astype(np.float32).T / factors[:, None]
    width = DEVIATIONS * np.sqrt(np.maximum(0, 1 - factors ** 2) / factors ** 2 / max(1, dims - 1))
    i, j = np.nonzero(estimate + width[:, None] + 1e-5 >= min_cosine)
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[s:s + 65536]], b[j[s:s + 65536]])
                            for s in range(0, max(1, len(i)), 65536)])
    return i[exact >= min_cosine], j[exact >= min_cosine]


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``min_cosine`` or more.

    Returns one row per row of ``vectors``: ``id_col``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept``. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different length. Repeated
    vectors are compared once and counted as often as they occur.

    Every distinct vector gets a sign code under random rotations. Groups of its
    bits are the keys of several hash tables, enough for a pair right at the
    threshold to meet with 99 % probability, and more alike pairs nearly always.
    Pairs that meet are estimated from their codes and computed exactly where
    the confidence bound allows a link, so no reported link is below the
    threshold. A crowded bucket is compared in tiles by several tasks, which
    return counts and one link per vector instead of all pairs.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col), F.when(usable, F.col(vector_col).cast("array<double>")).alias("vector"))
    distinct = stored(rows.where(F.col("vector").isNotNull() & F.col(id_col).isNotNull())
                      .groupBy("vector").agg(F.min(id_col).alias("id"), F.count("*").alias("copies")))
    bits, tables = table_plan(distinct.count(), min_cosine)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column(0)
            lengths = np.diff(vector.offsets.to_numpy())
            for dims in np.unique(lengths):
                own = batch.filter(pa.array(lengths == dims))
                x = own.column(0).flatten().to_numpy().reshape(-1, dims)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                turned = rotations(int(dims), bits * tables)
                projected = x.astype(np.float32) @ turned.T
                keys = bucket_keys(projected > 0, bits, tables)
                factors = np.abs(projected[:, :dims]).sum(axis=1) / math.sqrt(dims)
                n = len(x)
                yield pa.RecordBatch.from_arrays(
                    [own.column(1), own.column(2), pa.array([r.tobytes() for r in x], pa.binary()),
                     pa.array(factors, pa.float32()), pa.array(np.full(n, dims), pa.int32()),
                     pa.array(keys.tolist(), pa.list_(pa.int64()))],
                    ["id", "copies", "unit", "factor", "dims", "keys"])

    coded = stored(distinct.mapInArrow(encode, "id bigint, copies bigint, unit binary, factor float, dims int, "
                                               "keys array<bigint>"))
    placed = coded.select("*", F.posexplode("keys").alias("table", "key"))
    crowded = (placed.groupBy("dims", "table", "key").count().where(F.col("count") > TILE)
               .select("dims", "table", "key", F.ceil(F.col("count") / TILE).cast("int").alias("chunks")))
    chunked = (placed.join(crowded, ["dims", "table", "key"], "left")
               .withColumn("chunk", F.pmod(F.xxhash64("id"), F.coalesce("chunks", F.lit(1))).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1))))
    tile = ["dims", "table", "key", "low", "high"]
    tiles = (chunked.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))
             .select(*tile, "chunk", "id", "copies", "unit", "factor", "keys")
             .repartition(*tile).sortWithinPartitions(*tile))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (dims, table, _, low, high), part in runs(batches, len(tile)):
            if len(part) < 2:
                continue
            chunk, ids, copies = (part.column(c).to_numpy() for c in ("chunk", "id", "copies"))
            unit = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64).reshape(-1, dims)
            keys = part.column("keys").combine_chunks().flatten().to_numpy().reshape(len(part), -1)
            left, right = np.flatnonzero(chunk == low), np.flatnonzero(chunk == high)
            i, j = linked_pairs(unit[left], unit[right], part.column("factor").to_numpy()[left],
                                rotations(dims, dims), min_cosine)
            i, j = left[i], right[j]
            once = i < j if low == high else i != j
            i, j = i[once], j[once]
            fresh = np.ones(len(i), bool)  # pairs that met in no earlier table
            for t in range(table):
                fresh &= keys[i, t] != keys[j, t]
            links = (np.bincount(i[fresh], copies[j[fresh]], len(part))
                     + np.bincount(j[fresh], copies[i[fresh]], len(part)))
            root = ids.copy()
            while True:
                lower = root.copy()
                np.minimum.at(lower, i, root[j])
                np.minimum.at(lower, j, root[i])
                if (lower == root).all():
                    break
                root = lower
            told = np.flatnonzero((links > 0) | (root != ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[told]), pa.array(root[told]), pa.array(links[told].astype(np.int64))], ["a", "b", "links"])

    found = stored(tiles.mapInArrow(compare, "a bigint, b bigint, links bigint"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = (distinct.join(counts, "id", "left")
              .join(connected_components(found.select("a", "b")).withColumnRenamed("node", "id"), "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(groups, "vector", "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", id_col).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, pa.Table]]:
    """Groups of neighbouring rows that agree in their first ``n_keys`` columns."""
    key, parts = None, []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in range(n_keys)], axis=1)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            own = tuple(keys[start].tolist())
            if own != key and parts:
                yield key, pa.Table.from_batches(parts)
                parts = []
            key = own
            parts.append(batch.slice(start, end - start))
    if parts:
        yield key, pa.Table.from_batches(parts)
