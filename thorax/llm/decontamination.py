"""Finding benchmark passages in training documents with a positional index."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thorax.session import cap_text_batches, ship_package, stored

BLOCK_WORDS = 1 << 19
WINDOWS_AT_ONCE = 100_000

# Letters A-Z become a-z; digits, a-z and everything beyond ASCII stay; all
# other bytes separate words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
             for b in range(256))

INDEX_SCHEMA = ("block bigint, ids array<bigint>, starts binary, terms binary, "
                "offsets binary, positions binary")
HITS_SCHEMA = ("block bigint, place int, id bigint, n_words bigint, "
               "hits array<struct<item: string, start: int, end: int>>, near array<string>")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case UTF-8 words: runs of letters A-Z, digits and non-ASCII characters."""
    return (text or "").encode("utf-8").translate(FOLD).split()


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional inverted index of whole texts, one row per block of documents.

    A block holds documents of half a million words together, or one longer
    document. ``terms`` are its distinct words, separated by spaces; the
    postings of term i are ``positions[offsets[i]:offsets[i + 1]]``, ascending
    word positions counted over the block; document j covers the positions from
    ``starts[j]`` up to ``starts[j + 1]``. The four are packed binaries, so that
    a posting costs four bytes.
    """
    ship_package(docs.sparkSession)
    cap_text_batches(docs.sparkSession)

    def block_row(number: int, ids: list, lengths: list[int], words: list[bytes]) -> pa.RecordBatch:
        numbers: defaultdict = defaultdict(count().__next__)
        coded = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(coded, minlength=len(numbers)))])
        row = {"block": number, "ids": ids, "starts": np.cumsum([0, *lengths]).astype(np.int32).tobytes(),
               "terms": b" ".join(numbers), "offsets": offsets.astype(np.int32).tobytes(),
               "positions": np.argsort(coded, kind="stable").astype(np.int32).tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("starts", pa.binary()), ("terms", pa.binary()),
            ("offsets", pa.binary()), ("positions", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        ids, lengths, words = [], [], []
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = words_of(text.as_py())
                if words and len(words) + len(own) > BLOCK_WORDS:
                    yield block_row(next(numbers), ids, lengths, words)
                    ids, lengths, words = [], [], []
                ids.append(i)
                lengths.append(len(own))
                words += own
        if ids:
            yield block_row(next(numbers), ids, lengths, words)

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(run, INDEX_SCHEMA)


def item_windows(items: DataFrame, window: int, id_col: str = "item_id",
                 text_col: str = "text") -> Iterator[list[tuple[str, list[bytes]]]]:
    """Windows of ``window`` consecutive words of every item (the whole item if
    it is shorter), in lists of bounded length."""
    part: list[tuple[str, list[bytes]]] = []
    for row in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = words_of(row[1])
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part.append((row[0], words[at:at + window]))
            if len(part) == WINDOWS_AT_ONCE:
                yield part
                part = []
    if part:
        yield part


def occurrences(postings: list[np.ndarray], slop: int) -> np.ndarray:
    """Start positions at which every term lies within ``slop`` words of its place.

    Starts from the rarest term and intersects its offset-adjusted postings with
    those of the other terms, rarer ones first.
    """
    order = sorted(range(len(postings)), key=lambda k: len(postings[k]))
    starts = postings[order[0]] - order[0]
    for k in order[1:]:
        at = np.searchsorted(postings[k], starts + (k - slop))
        found = postings[k][np.minimum(at, len(postings[k]) - 1)]
        starts = starts[(found >= starts + (k - slop)) & (found <= starts + (k + slop))]
        if not len(starts):
            break
    return starts


def search(index: DataFrame, windows: list[tuple[str, list[bytes]]], slop: int) -> DataFrame:
    """Look up all ``windows`` in every block of the index.

    Returns one row per indexed document with the merged spans of words that
    each item's windows cover, and the items that match only when every word may
    stand up to ``slop`` words off its place.
    """
    sent = index.sparkSession.sparkContext.broadcast(windows)
    int32 = lambda scalar: np.frombuffer(scalar.as_py(), np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {word for _, words in sent.value for word in words}
        for batch in batches:
            for i in range(batch.num_rows):
                block, ids, starts, terms, offsets, positions = (batch.column(c)[i] for c in range(6))
                ids, starts, offsets, positions = ids.as_py(), int32(starts), int32(offsets), int32(positions)
                known = {t: k for k, t in enumerate(terms.as_py().split(b" ")) if t in wanted}
                exact = [defaultdict(list) for _ in ids]
                near: list[set] = [set() for _ in ids]
                for item, words in sent.value:
                    if not all(w in known for w in words):
                        continue
                    postings = [positions[offsets[known[w]]:offsets[known[w] + 1]] for w in words]
                    for within in (0, slop) if slop else (0,):
                        at = occurrences(postings, within)
                        place = np.searchsorted(starts, np.maximum(at, 0), side="right") - 1
                        inside = (at >= 0) & (at + len(words) <= starts[place + 1])
                        for d, s in zip(place[inside].tolist(), (at - starts[place])[inside].tolist()):
                            if within:
                                near[d].add(item)
                            else:
                                exact[d][item].append((s, s + len(words)))
                yield pa.RecordBatch.from_pylist(
                    [{"block": block.as_py(), "place": d, "id": ids[d], "n_words": int(starts[d + 1] - starts[d]),
                      "hits": [{"item": item, "start": s, "end": e} for item, spans in exact[d].items()
                               for s, e in merged(spans)],
                      "near": sorted(near[d] - exact[d].keys())} for d in range(len(ids))], HITS_ARROW)

    return index.mapInArrow(run, HITS_SCHEMA)


HITS_ARROW = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
    ("near", pa.list_(pa.string()))])


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Union of half-open spans as ascending spans that do not touch."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def covered(hits: Column) -> Column:
    """Number of words inside any of the spans of ``hits``, which may overlap."""
    walked = F.aggregate(
        F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end")))),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda seen, h: F.struct(
            (seen["words"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], seen["upto"]))).alias("words"),
            F.greatest(seen["upto"], h["end"]).alias("upto")))
    return walked["words"].cast("long")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 2,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find benchmark items (``item_id, text``) in whole documents.

    An item occurs in a document where ``window`` of its words stand in a row,
    or all of them if it has fewer. Returns one row per document row: ``id_col``,
    ``n_words``, ``hits`` (item, start and end of each covered span of words),
    ``n_hit`` (distinct covered words), ``items`` (sorted ids of the items found)
    and ``near_items`` (items found only with words up to ``slop`` places off).

    Benchmark windows are searched 100,000 at a time, so that what is broadcast
    stays bounded; every list is searched in every block of the index. Null and
    empty texts have no words and no hits, items without words are never found,
    repeated documents are judged each, and an empty benchmark leaves all clean.
    """
    index = stored(positional_index(docs, id_col, text_col))
    found = None
    for windows in item_windows(items, window):
        part = search(index, windows, slop)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = search(index, [], slop)
    return (found.groupBy("block", "place", F.col("id").alias(id_col))
            .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
                 F.flatten(F.collect_list("near")).alias("near"))
            .select(id_col, "n_words", "hits", covered(F.col("hits")).alias("n_hit"),
                    F.array_sort(F.array_distinct(F.col("hits.item"))).alias("items"), "near")
            .withColumn("near_items", F.array_sort(F.array_except("near", "items"))).drop("near"))
