"""Repeated passages across documents by chained word seeds."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thorax.functions.joins import broadcast_if_small
from thorax.session import cap_text_batches, ship_package, stored

SEED_WORDS = 4
WINDOW = 8
# Words of a passage that lie in matching seeds: a fifth of ``min_words`` at least,
# as changes can break up all other words into stretches too short for a seed.
SEEDED_SHARE = 5
# A chain pays this per word between two runs, so that it bridges scattered changes.
GAP_COST = 0.25
# A passage ends where more than one word in three stops matching.
MISMATCH_COST = 2
# Characters hashed together, and postings that a task collects before it hands them on.
TEXT_AT_ONCE, POSTINGS_AT_ONCE = 1 << 18, 1 << 19
POSTINGS_PER_BUCKET = 1 << 19
BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
CODEC = pa.Codec("zstd", compression_level=1)
POSTING = np.dtype([("seed", "<u4"), ("id", "<i8"), ("at", "<i4")])
LINK = np.dtype([("id", "<i8"), ("source", "<i8"), ("at", "<i4"), ("source_at", "<i4"), ("seeds", "<i4")])
PART = np.dtype([("id", "<i8"), ("source", "<i8"), ("low", "<i4"), ("high", "<i4"), ("source_low", "<i4"),
                 ("source_high", "<i4")])
SCHEMA = ("doc_id bigint, source_id bigint, start int, end int, source_start int, source_end int, "
          "similarity double")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Run(NamedTuple):
    """``seeds`` seeds in a row that match exactly, from word ``at`` of a document
    and word ``source`` of its source."""

    at: int
    source: int
    seeds: int


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return codes ^ codes >> np.uint64(29)


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit codes of the stretches ``values[start:end]``, equal for equal stretches."""
    powers = np.full((2, len(values) + 1), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    powers[:, 0] = 1
    powers = np.cumprod(powers, axis=1)
    sums = np.r_[np.uint64(0), np.cumsum(values * powers[0, :-1])]
    return mixed((sums[ends] - sums[starts]) * powers[1, starts])


def word_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of some texts, upper and lower case alike, and where each
    text ends among them."""
    parts = [text.lower().encode() for text in texts]
    data = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    space = SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    codes = span_codes(data.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2])
    return codes, np.searchsorted(edges[::2], np.cumsum([len(p) + 1 for p in parts]))


def seed_codes(words: np.ndarray) -> np.ndarray:
    """64-bit code of the ``SEED_WORDS`` words from every position on."""
    n = max(0, len(words) - SEED_WORDS + 1)
    code = np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        code = (code ^ words[k:k + n]) * np.uint64(BASE)
        code ^= code >> np.uint64(29)
    return code


def postings_of(texts: list[str], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of texts with ``min_words`` words or more: code, number of the text and place.

    Seeds are all stretches of ``SEED_WORDS`` words, with even codes, and of those
    of ``min_words`` words, with odd codes, the one with the smallest code in each
    ``WINDOW``, so that equal texts keep the same ones.
    """
    words, ends = word_codes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(np.r_[0, ends]))
    starts = np.r_[0, ends[:-1]]
    long_enough = (ends - starts >= min_words)[text]
    left = ends[text] - np.arange(len(words))
    short = seed_codes(words) & ~np.uint64(1)
    at = np.flatnonzero((left >= SEED_WORDS) & long_enough)
    stretches = np.flatnonzero(left >= min_words)
    codes = np.full(len(words) + WINDOW, np.iinfo(np.uint64).max)
    codes[stretches] = span_codes(words, stretches, stretches + min_words)
    lowest = np.unique(np.lib.stride_tricks.sliding_window_view(codes, WINDOW).argmin(axis=1) + np.arange(len(words) + 1))
    lowest = lowest[lowest < len(words)]
    lowest = lowest[left[lowest] >= min_words]
    places = np.r_[at, lowest]
    order = np.argsort(text[places], kind="stable")
    places, seeds = places[order], np.r_[short[at], codes[lowest] | np.uint64(1)][order]
    return seeds, text[places], places - starts[text[places]]


def doc_groups(seed: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For postings sorted by seed and id, the places of the first and last posting
    of each one's seed and of the last posting of the document before it."""
    starts = np.flatnonzero(np.r_[True, seed[1:] != seed[:-1]])
    sizes = np.diff(np.r_[starts, len(seed)])
    new_doc = np.r_[True, ids[1:] != ids[:-1]]
    new_doc[starts] = True
    nearest = np.maximum.accumulate(np.where(new_doc, np.arange(len(seed)), 0)) - 1
    return np.repeat(starts, sizes), np.repeat(starts + sizes - 1, sizes), nearest


def links_between(seed: np.ndarray, ids: np.ndarray, at: np.ndarray, own: np.ndarray, source: np.ndarray,
                  min_words: int) -> np.ndarray:
    """Links from the ``own`` postings to the ``source`` ones."""
    long = (seed[own] & seed.dtype.type(1)).astype(bool)
    links = np.empty(len(own), LINK)
    links["id"], links["source"] = ids[own], ids[source]
    links["at"], links["source_at"] = at[own], at[source]
    links["seeds"] = np.where(long, min_words - SEED_WORDS + 1, 1)
    return runs_of_links(links)


def runs_of_links(links: np.ndarray) -> np.ndarray:
    """Links in order, those that go on word by word in both texts as one."""
    shift = links["source_at"] - links["at"]
    links = links[np.lexsort((links["at"], shift, links["source"], links["id"]))]
    if not len(links):
        return links
    goes_on = np.ones(len(links) - 1, bool)
    for name in ("id", "source"):
        goes_on &= links[name][1:] == links[name][:-1]
    step = np.diff(links["at"])
    goes_on &= (np.diff(links["source_at"]) == step) & (step <= links["seeds"][:-1])
    starts = np.flatnonzero(np.r_[True, ~goes_on])
    ends = np.maximum.reduceat(links["at"] + links["seeds"], starts)
    links = links[starts]
    links["seeds"] = ends - links["at"]
    return links

def as_bytes(rows: np.ndarray) -> bytes:
    """Rows as differences, column by column and byte by byte, compressed."""
    columns = [np.diff(rows[name], prepend=rows[name].dtype.type(0)) for name in rows.dtype.names]
    data = b"".join([c.view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns])
    return len(data).to_bytes(8, "little") + CODEC.compress(data, asbytes=True)


def from_bytes(packed: bytes, kind: np.dtype) -> np.ndarray:
    """The rows that ``as_bytes`` packed."""
    size = int.from_bytes(packed[:8], "little")
    data = CODEC.decompress(packed[8:], size, asbytes=True)
    rows, at = np.empty(size // kind.itemsize, kind), 0
    for name in kind.names:
        width = kind[name].itemsize
        column = np.frombuffer(data, np.uint8, width * len(rows), at).reshape(width, -1).T
        rows[name] = np.cumsum(np.ascontiguousarray(column).view(kind[name]).ravel(), dtype=kind[name])
        at += width * len(rows)
    return rows


def dealt(rows: np.ndarray, bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Rows as packed binaries, one for each bucket."""
    order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.int64), kind="stable")
    rows, ends = rows[order], np.cumsum(np.bincount(bucket, minlength=buckets))
    for k, (start, end) in enumerate(zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())):
        if start < end:
            yield k, as_bytes(rows[start:end])


def link_bucket(links: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(links["id"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def handed_on(seed: np.ndarray, ids: np.ndarray, at: np.ndarray, min_words: int, buckets: int) -> pa.RecordBatch:
    """Postings and links of a task's documents, packed for the buckets they go to.

    Of the documents here that share a seed, only the smallest and the largest id
    leave the task with it. Those between are linked here, so a seed that is
    common everywhere never gathers in one bucket.
    """
    order = np.lexsort((at, ids, seed))
    seed, ids, at = seed[order], ids[order], at[order]
    first, last, nearest = doc_groups(seed, ids)
    between = (ids != ids[first]) & (ids != ids[last])
    near = np.flatnonzero((ids != ids[first]) & (ids[nearest] != ids[first]))
    own, source = np.r_[np.flatnonzero(between), near], np.r_[first[between], nearest[near]]
    links = links_between(seed, ids, at, own, source, min_words)
    outer = np.flatnonzero(~between)
    outer = outer[np.lexsort((at[outer], ids[outer]))]
    postings = np.empty(len(outer), POSTING)
    postings["seed"], postings["id"], postings["at"] = seed[outer] & np.uint64(0xFFFFFFFF), ids[outer], at[outer]
    bucket = ((seed[outer] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    rows = [(k, False, data) for k, data in dealt(postings, bucket, buckets)]
    rows += [(k, True, data) for k, data in dealt(links, link_bucket(links, buckets), buckets)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*rows), (pa.int32(), pa.bool_(), pa.binary()))], ["bucket", "linked", "data"])


def bucket_links(postings: np.ndarray, min_words: int) -> np.ndarray:
    """Links of the postings of one bucket to the smallest and to the nearest smaller
    id that has their seed."""
    seeds = np.sort(postings["seed"])
    repeated = np.unique(seeds[1:][seeds[1:] == seeds[:-1]])
    if not len(repeated):
        return np.empty(0, LINK)
    place = np.minimum(np.searchsorted(repeated, postings["seed"]), len(repeated) - 1)
    postings = postings[repeated[place] == postings["seed"]]
    postings = postings[np.lexsort((postings["at"], postings["id"], postings["seed"]))]
    seed, ids, at = (postings[n] for n in ("seed", "id", "at"))
    first, _, nearest = doc_groups(seed, ids)
    later = np.flatnonzero(ids != ids[first])
    near = later[ids[nearest[later]] != ids[first[later]]]
    return links_between(seed, ids, at, np.r_[later, near], np.r_[first[later], nearest[near]], min_words)


def parts_to_align(links: np.ndarray, min_words: int, margin: int) -> np.ndarray:
    """Parts of document pairs whose collinear links cover enough words for a passage:
    the ids, and bounds in both texts.

    Links of a pair belong together while their distance between the texts changes
    by less than a tenth of ``margin`` and no gap is wider than ``margin``. Parts
    that follow each other in both texts are joined.
    """
    shift = links["source_at"].astype(np.int64) - links["at"]
    order = np.lexsort((shift, links["source"], links["id"]))
    links, shift = links[order], shift[order]
    other_pair = lambda rows: np.r_[True, (rows["id"][1:] != rows["id"][:-1]) | (rows["source"][1:] != rows["source"][:-1])]
    band = np.cumsum(other_pair(links) | np.r_[True, np.diff(shift) > margin // 10])
    order = np.lexsort((links["at"], band))
    links, band = links[order], band[order]
    end, source_end = links["at"] + links["seeds"], links["source_at"] + links["seeds"]
    starts = np.flatnonzero(np.r_[True, (np.diff(band) > 0) | (links["at"][1:] - end[:-1] > margin)])
    # Every part counts its words from a place far behind the part before.
    behind = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(links)])) << 32
    word_end = np.maximum.accumulate(behind + end + SEED_WORDS - 1)
    new_words = word_end - np.maximum(behind + links["at"], np.r_[0, word_end[:-1]])
    enough = np.add.reduceat(np.maximum(new_words, 0), starts) * SEEDED_SHARE >= min_words
    parts = np.empty(enough.sum(), PART)
    for name in ("id", "source"):
        parts[name] = links[name][starts[enough]]
    for name, bound, values in (("low", np.minimum, links["at"]), ("high", np.maximum, end),
                                ("source_low", np.minimum, links["source_at"]), ("source_high", np.maximum, source_end)):
        parts[name] = bound.reduceat(values, starts)[enough]
    if not len(parts):
        return parts
    parts = parts[np.lexsort((parts["low"], parts["source"], parts["id"]))]
    apart = (parts["low"][1:] - parts["high"][:-1] > margin) | (
        parts["source_low"][1:] - parts["source_high"][:-1] > margin) | (
        parts["source_low"][:-1] - parts["source_high"][1:] > margin)
    starts = np.flatnonzero(other_pair(parts) | np.r_[True, apart])
    joined = parts[starts]
    for name, bound in (("low", np.minimum), ("high", np.maximum), ("source_low", np.minimum), ("source_high", np.maximum)):
        joined[name] = bound.reduceat(parts[name], starts)
    return joined


def exact_runs(words: np.ndarray, source: np.ndarray) -> list[Run]:
    """Maximal runs of shared seeds. A seed that occurs several times in both
    texts is matched in order of occurrence, so there is one match per seed."""
    own, other = seed_codes(words), seed_codes(source)
    order = np.argsort(other, kind="stable")
    first = np.searchsorted(other[order], own)
    copies = np.searchsorted(other[order], own, side="right") - first
    at = np.flatnonzero(copies)
    if not len(at):
        return []
    by_code = at[np.argsort(own[at], kind="stable")]
    new = np.r_[True, own[by_code[1:]] != own[by_code[:-1]]]
    rank = np.empty(len(own), np.int64)
    rank[by_code] = np.arange(len(at)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    to = order[first[at] + rank[at] % copies[at]]
    starts = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(to) != 1)])
    return [Run(*r) for r in zip(at[starts].tolist(), to[starts].tolist(), np.diff(np.r_[starts, len(at)]).tolist())]


def chains(runs: list[Run]) -> list[list[Run]]:
    """Collinear chains of runs, best and longest first, each run in one chain at most.

    A chain gains a point per matched word and pays ``GAP_COST`` per word skipped
    between two runs: most of those may match too, which the alignment finds out.
    The best predecessor of a run ends before it in both texts; a Fenwick
    tree over source positions keeps the best score of every prefix.
    """
    ends = sorted({r.source + r.seeds for r in runs})
    places = {end: i + 1 for i, end in enumerate(ends)}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    by_end = sorted(range(len(runs)), key=lambda i: runs[i].at + runs[i].seeds)
    score, previous, entered = [0.0] * len(runs), [-1] * len(runs), 0
    half = GAP_COST / 2
    for i in sorted(range(len(runs)), key=lambda i: (runs[i].at, runs[i].source)):
        run = runs[i]
        while entered < len(runs) and (last := runs[by_end[entered]]).at + last.seeds <= run.at:
            node = places[last.source + last.seeds]
            value = (score[by_end[entered]] + half * (last.at + last.source + 2 * last.seeds), by_end[entered])
            while node < len(tree):
                tree[node] = max(tree[node], value)
                node += node & -node
            entered += 1
        node, best = int(np.searchsorted(ends, run.source, side="right")), (-np.inf, -1)
        while node:
            best = max(best, tree[node])
            node -= node & -node
        score[i] = run.seeds + SEED_WORDS - 1
        if best[1] >= 0:
            last = runs[best[1]]
            skipped = [start - end - SEED_WORDS + 1 for start, end in
                       ((run.at, last.at + last.seeds), (run.source, last.source + last.seeds))]
            kept = score[best[1]] - half * sum(max(0, s) for s in skipped) + min(0, *skipped)
            if kept >= 0:
                score[i] += kept
                previous[i] = best[1]
    found, used = [], set()
    for i in sorted(range(len(runs)), key=lambda i: (-score[i], -i)):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(runs[i])
            i = previous[i]
        if chain:
            found.append(chain[::-1])
    return found


def aligned(chain: list[Run], words: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Align the words that a chain spans: for each word of the document the place of
    its match (or -1), and how many words of the source are left out before it."""
    start, end = chain[0].at, chain[-1].at + chain[-1].seeds + SEED_WORDS - 1
    match, left_out = np.full(end - start, -1), np.zeros(end - start, np.int64)
    at, to = start, chain[0].source
    for run in chain:
        gap, other_gap = run.at - at, run.source - to
        if gap > 0 and gap == other_gap:
            same = words[at:run.at] == source[to:run.source]
            match[at - start:run.at - start] = np.where(same, np.arange(to, run.source), -1)
        elif gap > 0 and other_gap > 0:
            blocks = SequenceMatcher(None, words[at:run.at].tolist(), source[to:run.source].tolist(), autojunk=False)
            for block in blocks.get_matching_blocks():
                match[at - start + block.a:at - start + block.a + block.size] = np.arange(block.size) + to + block.b
        skipped = max(0, -gap, -other_gap)
        first, length = run.at + skipped, run.seeds + SEED_WORDS - 1 - skipped
        if length <= 0:
            continue
        match[first - start:first - start + length] = np.arange(length) + run.source + skipped
        left_out[first - start] = max(0, run.source + skipped - to - (first - at))
        at, to = first + length, run.source + skipped + length
    return match, left_out


def dense_parts(match: np.ndarray, left_out: np.ndarray, min_words: int, min_similarity: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``min_words`` aligned words or more of which enough match.

    Each is where matches outweigh ``MISMATCH_COST`` times the changes the most. Where
    that holds too many changes, its longest part with few enough is taken.
    """
    hit = match >= 0
    value = np.r_[0, np.cumsum(np.where(hit, 1, -MISMATCH_COST) - MISMATCH_COST * left_out)]
    share = np.r_[0, np.cumsum(hit - min_similarity * (1 + left_out))] + 1e-9 * np.arange(len(hit) + 1)
    open_parts = [(0, len(hit))]
    while open_parts:
        low, high = open_parts.pop()
        if high - low < min_words:
            continue
        part = value[low:high + 1]
        end = int(np.argmax(part - np.minimum.accumulate(part)))
        start, end = low + int(np.argmin(part[:end + 1])), low + end
        if start == end:
            continue
        open_parts += [(low, start), (end, high)]
        if end - start >= min_words and share[end] < share[start]:
            lowest = np.minimum.accumulate(share[start:end + 1])
            begins = np.searchsorted(-lowest, -share[start:end + 1])
            best = int(np.argmax(np.arange(end - start + 1) - begins))
            start, end = start + int(begins[best]), start + best
            inside = np.flatnonzero(hit[start:end])
            start, end = (start + int(inside[0]), start + int(inside[-1]) + 1) if len(inside) else (start, start)
        if end - start >= min_words:
            yield start, end


def shared_passages(words: np.ndarray, source: np.ndarray, min_words: int, min_similarity: float) -> list[tuple]:
    """Passages that two lists of word codes share, as spans of positions in both
    with their similarity."""
    found = []
    for chain in chains(exact_runs(words, source)):
        at = chain[0].at
        if chain[-1].at + chain[-1].seeds + SEED_WORDS - 1 - at < min_words:
            continue
        match, left_out = aligned(chain, words, source)
        for start, end in dense_parts(match, left_out, min_words, min_similarity):
            matched = int((match[start:end] >= 0).sum())
            source_start, source_end = int(match[start]), int(match[end - 1]) + 1
            similarity = matched / max(end - start, source_end - source_start)
            if similarity >= min_similarity:
                found.append((at + start, at + end, source_start, source_end, similarity))
    return found


def in_parts(texts: pa.Array, ids: list[int]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts with their ids, about ``TEXT_AT_ONCE`` characters at a time."""
    own, waiting, size = [], [], 0
    for i, text in zip(ids, texts):
        own.append(i)
        waiting.append(text.as_py())
        size += len(waiting[-1])
        if size >= TEXT_AT_ONCE:
            yield own, waiting
            own, waiting, size = [], [], 0
    if own:
        yield own, waiting


def excerpts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Word codes of the ``wanted`` parts (``id, low, high``) of texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, some in in_parts(batch["text"], range(len(batch))):
                words, ends = word_codes(some)
                words = words.astype(np.uint32)
                rows = []
                for place, start, end in zip(places, [0, *ends[:-1].tolist()], ends.tolist()):
                    i = batch["id"][place].as_py()
                    rows += [(i, p["low"], p["high"], words[start + p["low"]:min(end, start + p["high"])].tobytes())
                             for p in batch["parts"][place].as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))], ["id", "low", "high", "words"])

    parts = wanted.groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("parts"))
    return (texts.join(broadcast_if_small(parts), "id").select("id", "parts", "text")
            .mapInArrow(cut, "id bigint, low int, high int, words binary"))


def repeated_passages(docs: DataFrame, min_words: int = 50, min_similarity: float = 0.8,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find passages that a document shares with one of a smaller id.

    Returns one row per passage: ``doc_id``, ``source_id``, ``start`` and ``end``
    (word positions, end exclusive), ``source_start``, ``source_end`` and
    ``similarity``, the share of words that match. Passages have ``min_words``
    words or more; words are what ASCII white space separates, in any case.

    Texts are joined on every four words in a row: 50 words of which four in five
    match share seven such seeds at least. Stretches of ``min_words`` words are
    seeds too, so that whole copies meet even where parts of them are common.
    Each place of a seed is linked to the smallest and to the nearest smaller id
    that has the seed, never to all others, so the cost grows with the length of
    the texts only; a passage may be returned with both sources. These ids are
    taken first among the documents that a task reads, then among the outer ones
    of all tasks, so that no seed gathers in one place. Only the words around
    collinear matches are brought together for chaining and alignment.

    Null, empty and short texts have no passages, and a text of one word over and
    over is only found where it is repeated whole. Ids must be unique; rows with a
    null id are ignored, and so are columns other than the two named.
    """
    session = docs.sparkSession
    ship_package(session)
    cap_text_batches(session)
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(int(session.conf.get("spark.sql.shuffle.partitions")), characters // (5 * POSTINGS_PER_BUCKET) + 1)
    margin = 2 * min_words

    def seeds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for ids, some in in_parts(batch["text"], batch["id"].to_pylist()):
                seed, text, at = postings_of(some, min_words)
                waiting.append((seed, np.array(ids, np.int64)[text], at))
                size += len(seed)
                if size >= POSTINGS_AT_ONCE:
                    yield handed_on(*map(np.concatenate, zip(*waiting)), min_words, buckets)
                    waiting, size = [], 0
        if size:
            yield handed_on(*map(np.concatenate, zip(*waiting)), min_words, buckets)

    def link(table: pa.Table) -> pa.Table:
        rows = list(zip(table["data"], table["linked"].to_pylist()))
        postings = np.concatenate([np.empty(0, POSTING), *[from_bytes(d.as_py(), POSTING) for d, done in rows if not done]])
        found = list(dealt(links := bucket_links(postings, min_words), link_bucket(links, buckets), buckets))
        found += [(table["bucket"][0].as_py(), d.as_py()) for d, done in rows if done]
        return pa.table({"bucket": pa.array([k for k, _ in found], pa.int32()),
                         "data": pa.array([d for _, d in found], pa.binary())})

    def parts(table: pa.Table) -> pa.Table:
        found = parts_to_align(np.concatenate([from_bytes(d.as_py(), LINK) for d in table["data"]]), min_words, margin)
        for name in ("low", "source_low"):
            found[name] = np.maximum(found[name] - min_words, 0)
        for name in ("high", "source_high"):
            found[name] += min_words + SEED_WORDS
        return pa.table({name: found[name] for name in PART.names})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        types = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.float64()]
        for batch in batches:
            rows = []
            for doc, source, low, source_low, words, other in zip(*(c.to_pylist() for c in batch.columns)):
                words, other = (np.frombuffer(w, np.uint32).astype(np.uint64) for w in (words, other))
                rows += [(doc, source, low + start, low + end, source_low + source_start, source_low + source_end, s)
                         for start, end, source_start, source_end, s
                         in shared_passages(words, other, min_words, min_similarity)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)],
                                             names)

    postings = texts.mapInArrow(seeds_of, "bucket int, linked boolean, data binary")
    links = postings.groupBy("bucket").applyInArrow(link, "bucket int, data binary")
    pairs = stored(links.groupBy("bucket").applyInArrow(
        parts, "id bigint, source bigint, low int, high int, source_low int, source_high int"))
    own = excerpts(texts, pairs.select("id", "low", "high"))
    sources = excerpts(texts, pairs.select(F.col("source").alias("id"), F.col("source_low").alias("low"),
                                           F.col("source_high").alias("high")))
    sources = sources.toDF("source", "source_low", "source_high", "source_words")
    return (pairs.join(own, ["id", "low", "high"]).join(sources, ["source", "source_low", "source_high"])
            .select("id", "source", "low", "source_low", "words", "source_words").mapInArrow(align, SCHEMA))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the passages out of their documents' texts.

    The copy in the document of the smallest id stays. Documents of which no word
    is left are dropped; all others keep their columns and order of words.
    """
    ship_package(docs.sparkSession)
    cap_text_batches(docs.sparkSession)
    spans = passages.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set(F.struct("start", "end")).alias("__spans"))
    joined = docs.join(spans, docs[id_col] == spans["__id"], "left")

    @F.pandas_udf("string")
    def remove(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([without_words(text, [(s["start"], s["end"]) for s in spans])
                          for text, spans in zip(texts, cuts)], dtype=object)

    clean = joined.where("__spans IS NULL").select(docs.columns)
    shorter = joined.where("__spans IS NOT NULL").withColumn(text_col, remove(F.col(text_col), F.col("__spans")))
    return clean.unionByName(shorter.where(F.col(text_col) != "").select(docs.columns))


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """Text without the words in ``spans`` and the white space around them."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        if start > at:
            kept.append(text[words[at][0]:words[start - 1][1]])
        at = max(at, end)
    if at < len(words):
        kept.append(text[words[at][0]:words[-1][1]])
    return "\n".join(kept)
