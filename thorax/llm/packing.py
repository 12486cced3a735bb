"""Packing documents into fixed-length token sequences."""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from thorax.session import cap_text_batches, ship_package

# Pre-tokenisation pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Stands for one token wherever a text holds it; its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"
RARE_SPACE = re.compile(r"[^\S \n]")
CACHED_WORDS = 600_000
CHUNK_TOKENS = 1 << 19
# Costs of a cut in padding tokens: at the end of a sentence, and anywhere else
# inside a document; a cut between documents is free.
SENTENCE_CUT, HARD_CUT = 4, 32
HARD_STEP = 16
PIECES_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                 "sequence_id bigint, offset bigint")


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordCache(dict):
    """Token ids of words that follow a space, as packed unsigned 32-bit numbers."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = packed(self.encode(" " + word))
        return ids


class Encoder:
    """Byte-level BPE from a rank file, with repeated words looked up.

    A single space between two words always starts a new token, so words can be
    encoded one by one; a text in which white space meets a space is encoded in
    one go instead.
    """

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = packed([max(ranks.values()) + 1])
        self.words = WordCache(self.plain.encode_ordinary)
        ends = [rank for token, rank in ranks.items() if token.strip()[-1:] in (b".", b"!", b"?") or b"\n" in token]
        self.ends_sentence = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_sentence[ends] = True

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self.encode, text.split(END_OF_TEXT)))
        if ("  " in text or " \n" in text or "\n " in text or text.endswith(" ") or RARE_SPACE.search(text)):
            return packed(self.plain.encode_ordinary(text))
        first, *rest = text.split(" ")
        return packed(self.plain.encode_ordinary(first)) + b"".join(map(self.words.__getitem__, rest))


def encoder_of(rank_file: str) -> Encoder:
    """An encoder for one task. Worker processes go on to other jobs, which would
    miss the memory of an encoder kept there; a new one loads in a quarter of a second."""
    return Encoder(rank_file)


def best_cuts(places: list[int], costs: list[int], limit: int) -> list[int]:
    """Places to cut so that padding plus the costs of the cuts is smallest.

    ``places`` ascend from above 0 to the end of the stream, ``costs`` are those
    of cutting there, and no two neighbours are more than ``limit`` apart. A
    sequence that ends at p and starts at q costs ``limit - (p - q)`` of padding,
    so the best start for p has the smallest total(q) + q of those in reach: the
    head of a queue that keeps only starts not beaten by a later one.
    """
    reach = deque([(0, 0, -1)])
    came_from = []
    for i, (place, cost) in enumerate(zip(places, costs)):
        while reach[0][1] < place - limit:
            reach.popleft()
        value = reach[0][0] + limit + cost  # the total up to here plus this place
        came_from.append(reach[0][2])
        while reach and reach[-1][0] >= value:
            reach.pop()
        reach.append((value, place, i))
    cuts, i = [], len(places) - 1
    while i >= 0:
        cuts.append(places[i])
        i = came_from[i]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, with the cost of each."""
    costs = np.full(len(ids) + 1, -1, np.int64)
    costs[HARD_STEP::HARD_STEP] = HARD_CUT
    costs[1:][ends_sentence[ids]] = SENTENCE_CUT
    costs[doc_ends] = 0
    costs[0] = -1
    costs[-1] = max(costs[-1], 0)
    places = np.flatnonzero(costs >= 0)
    return places, costs[places]


def pack(docs: DataFrame, rank_file: str | None = None, max_tokens: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents, in table order, into sequences of ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before the piece), ``length``, ``ids`` (packed little-endian unsigned 32-bit
    token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every document is followed by ``end_id``; a null or empty text is that id
    alone. Every token lies in exactly one piece.

    Each input partition is packed as one stream, without a shuffle: half a
    million tokens are cut at a time, and their last, open sequence is cut again
    together with what follows, so that only the end of a partition is padded
    by more than a sentence. Repeated rows are packed each, null ids are kept,
    and other columns are ignored. ``rank_file`` defaults to the byte-level
    vocabulary in the folder ``TOKENIZER_DIR``; executors must have it too.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ship_package(docs.sparkSession)
    cap_text_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(path)
        end = packed([end_id])
        ends_sentence = np.append(encoder.ends_sentence, False)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # id, packed ids not yet placed, start, tokens of the document
        tokens = 0

        def place(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting, tokens
            stream = b"".join([w[1] for w in waiting])
            doc_ends = np.cumsum([len(w[1]) // 4 for w in waiting])
            places, costs = cut_places(np.minimum(np.frombuffer(stream, "<u4"), len(ends_sentence) - 1),
                                       doc_ends, ends_sentence)
            cuts = best_cuts(places.tolist(), costs.tolist(), max_tokens)
            if not last:
                cuts = cuts[:-1]
            columns: list[list] = [[] for _ in range(7)]
            opened, at, cut = 0, 0, iter(cuts)
            upto = next(cut, None)
            left: list[tuple] = []
            for doc_id, ids, start, doc_tokens in waiting:
                done, size = 0, len(ids) // 4
                while done < size and upto is not None:
                    length = min(size - done, upto - at)
                    for column, value in zip(columns, (doc_id, start + done, length, ids[4 * done:4 * (done + length)],
                                                       doc_tokens, sequence, at - opened)):
                        column.append(value)
                    done, at = done + length, at + length
                    if at == upto:
                        opened, sequence, upto = at, sequence + 1, next(cut, None)
                if done < size:
                    left.append((doc_id, ids[4 * done:], start + done, doc_tokens))
            waiting, tokens = left, sum(len(w[1]) // 4 for w in left)
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                waiting.append((doc_id, ids, 0, len(ids) // 4))
                tokens += len(ids) // 4
                if tokens >= CHUNK_TOKENS:
                    yield place(last=False)
        if waiting:
            yield place(last=True)

    return docs.select(id_col, text_col).mapInArrow(run, PIECES_SCHEMA)
