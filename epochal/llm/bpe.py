"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A text is cut into pieces by a split pattern, and each piece is merged on its own: of all
neighbouring parts whose joint bytes are in the vocabulary, the pair of the lowest rank merges
first, the leftmost among equals. The parts form a linked list. A bucket per rank holds positions
of that list, and a tree of bit words says which buckets have any, so the next merge is found by a
few find-first-set steps, however long the piece. Entries whose pair has changed since are skipped.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces whose ids a task remembers; it starts afresh beyond that, so memory stays bounded.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


class RankQueue:
    """Positions by rank, the lowest rank and then the lowest position first.

    Bit b of `words[w]` says that the bucket of rank 256 w + b has entries, and bit w of `top` that
    `words[w]` has any bit."""

    __slots__ = ("buckets", "words", "top")

    def __init__(self, ranks: int) -> None:
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.words = [0] * (ranks // 256 + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, position)
        else:
            bucket.append(position)
            self.words[rank >> 8] |= 1 << (rank & 255)
            self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, int]:
        top = self.top
        at = (top & -top).bit_length() - 1
        word = self.words[at]
        first = word & -word
        rank = at << 8 | first.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        self.words[at] = word = word ^ first
        if not word:
            self.top = top ^ 1 << at
        return rank, bucket.pop()


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.split = regex.compile(SPLIT).findall
        self.known = _Remembered(self)
        tokens = sorted(ranks, key=ranks.get)
        ids = np.array([ranks[t] for t in tokens])
        self.lengths = np.zeros(ids[-1] + 1, np.int64)
        self.lengths[ids] = [len(t) for t in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        rank_of = self.ranks.get
        if (rank := rank_of(piece)) is not None:
            return [rank]
        queue, n = self.queue, len(piece)
        push, pop = queue.push, queue.pop
        # the part that starts at i ends at after[i]; pair[i] is the rank of it and the next part
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pair = [rank_of(piece[i : i + 2]) for i in range(n - 1)] + [None, None]
        for i, rank in enumerate(pair):
            if rank is not None:
                push(rank, i)
        while queue.top:
            rank, i = pop()
            if pair[i] != rank:
                continue
            middle = after[i]
            end = after[i] = after[middle]
            before[end] = i
            pair[middle] = None
            pair[i] = rank = rank_of(piece[i : after[end]]) if end < n else None
            if rank is not None:
                push(rank, i)
            if i:
                left = before[i]
                pair[left] = rank = rank_of(piece[left:end])
                if rank is not None:
                    push(rank, left)
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(piece[i : after[i]]))
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as packed 32-bit integers."""
        return b"".join(map(self.known.__getitem__, self.split(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.flat[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


class _Remembered(dict):
    """Packed ids by piece, worked out when first asked for."""

    def __init__(self, encoder: BytePairEncoder) -> None:
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.encoder.merge(piece.encode())).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The tokens of a rank file, which has a token in base 64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=1)
def encoder_of(vocabulary: bytes) -> BytePairEncoder:
    """The encoder for the content of a rank file; a Python worker keeps the last one."""
    return BytePairEncoder(parse_ranks(vocabulary))


def encode(docs: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """`docs` with the token ids of `text` in the array column `ids`; `vocabulary` is the content of a
    rank file.

    A missing or empty text has no ids. Special tokens' names in a text are ordinary text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = encoder_of(shared.value)
        packed = [encoder.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return docs.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode(docs: DataFrame, vocabulary: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """`docs` with the bytes that the array column `ids` stands for; a missing array gives no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def joined(rows: pa.Array) -> pa.Array:
        encoder = encoder_of(shared.value)
        return pa.array([encoder.decode(r.values.to_numpy()) for r in rows], pa.binary())

    return docs.withColumn(decoded, joined(F.coalesce(F.col(ids), F.array().cast("array<int>"))))
