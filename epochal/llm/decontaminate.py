"""Finding benchmark passages in training documents with spaced seeds.

A mask is laid over every stretch of words, and only the words under its ones are hashed, so that a
replaced word under a zero doesn't hide a passage. Hashes that documents and benchmark items have in
common point to places where the two line up; there they are compared word by word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.llm.shared import lookup, split_words, utf8
from epochal.session import Scratch

# The last two masks are for items shorter than a window: with them any two words of ten may be replaced.
MASKS = ("1101100101", "1010110011", "1110010011", "111000111", "110111", "11111")
# A passage counts if so many words in a row, or the whole item if that is shorter, agree in this share.
WINDOW = 13
AGREE = 0.8
# Items of fewer words count only if all their words agree, and those of fewer than five are too short to tell from chance.
INEXACT = 10
SHORTEST = 5
# Buckets of the sketch of all benchmark hashes. It only spares the join documents' other hashes.
SKETCH_BITS = 22
FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64) for i in range(max(map(len, MASKS)))], np.uint64)


def word_codes(text: bytes) -> np.ndarray:
    words = split_words(text)
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def masks_for(length: int) -> range:
    """The masks that find an item of so many words, by their place in `MASKS`."""
    if length < SHORTEST:
        return range(0)
    if length < INEXACT:
        return range(5, 6)
    return range(6) if length < WINDOW else range(4)


def least_agreeing(length: int) -> float:
    return length if length < INEXACT else AGREE * min(WINDOW, length)


def seed_codes(words: np.ndarray, masks: Iterable[int]) -> Iterator[np.ndarray]:
    """For each of the masks the hashes of all stretches of words it is laid over."""
    wide = words.astype(np.uint64)
    for number in masks:
        mask = MASKS[number]
        n = max(len(words) - len(mask) + 1, 0)
        code = np.full(n, number + 1, np.uint64)
        for i, one in enumerate(mask):
            if one == "1":
                code = (code + wide[i : i + n]) * FACTORS[i]
                code ^= code >> np.uint64(29)
        yield code


def _buckets(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places a hash has in the sketch."""
    shift = np.uint64(64 - SKETCH_BITS)
    return codes >> shift, (codes * FACTORS[1]) >> shift


def _seeds_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
            words = word_codes(text)
            masks = masks_for(len(words))
            for mask, codes in zip(masks, seed_codes(words, masks)):
                one, two = _buckets(codes)
                at = np.arange(len(codes), dtype=np.int32)
                columns = {"item": np.full(len(at), item), "mask": np.full(len(at), mask, np.int32), "code": codes.view(np.int64), "at": at}
                yield pa.record_batch(columns | {"one": one.astype(np.int32), "two": two.astype(np.int32)})


def _agreement(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int]:
    """With the item laid at word `shift`: the most words that agree in a window, and how many agree at all."""
    start, end = max(shift, 0), min(shift + len(item), len(words))
    same = words[start:end] == item[start - shift : end - shift]
    width = min(WINDOW, len(item))
    if len(same) < width:
        return 0, 0
    total = np.concatenate(([0], np.cumsum(same)))
    return int((total[width:] - total[:-width]).max()), int(total[-1])


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and benchmark item found in it: the document's id, the item's id, `word`, where the
    item would begin in the document (from 0, may be negative if it is cut), and `agreeing` words.

    A passage counts if 13 words in a row, or the whole item if it is shorter, agree in at least 80 %
    in place, upper and lower case aside. Items of 5 to 9 words must stand there word for word. Shorter
    ones are never found, nor is anything in missing or empty texts. Of benchmark rows with equal texts the smallest id is given.
    Rows of one id are one document. Rows without an id are searched too. Other columns are not read."""
    scratch = Scratch(docs.sparkSession)
    items = benchmark.groupBy(utf8(item_text).alias("text")).agg(F.min(item_id).alias("item_id"))
    items = scratch.save(items.withColumn("item", F.monotonically_increasing_id()))
    seeds = scratch.save(items.select("item", "text").mapInArrow(_seeds_of_items, "item long, mask int, code long, at int, one int, two int"))
    # no document is searched with masks that no item needs
    masks = sorted(r.mask for r in seeds.select("mask").distinct().collect())
    taken = [seeds.select(c).distinct().toArrow().column(0).to_numpy() for c in ("one", "two")]
    sketch = np.zeros((2, 1 << SKETCH_BITS), bool)
    for marks, places in zip(sketch, taken):
        marks[places] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(sketch, axis=1))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = np.unpackbits(shared.value, axis=1).view(bool)
        for batch in batches:
            found = []
            for row, body in enumerate(batch.column("text")):
                for codes in seed_codes(word_codes(body.as_py()), masks):
                    one, two = _buckets(codes)
                    at = np.flatnonzero(first[one])
                    at = at[second[two[at]]]
                    if len(at):
                        found.append((np.full(len(at), row), codes[at].view(np.int64), at.astype(np.int32)))
            if found:
                row, code, at = map(np.concatenate, zip(*found))
                yield pa.record_batch({"id": batch.column("id").take(pa.array(row)), "body": batch.column("body").take(pa.array(row)), "code": code, "place": at})

    read = docs.select(F.col(id).cast("long").alias("id"), F.xxhash64(utf8(text)).alias("body"), utf8(text).alias("text"))
    found = scratch.save(read.mapInArrow(hits, "id long, body long, code long, place int"))
    places = seeds.groupBy("code").agg(F.collect_list(F.struct("item", "at")).alias("places"))
    table = scratch.save(found.groupBy("code").agg(F.count("*").alias("n")).join(places, "code"))
    aligned = lookup(found, table, "code", "places", "n", F.col("body")).select("id", "body", "place", F.inline("places"))
    aligned = aligned.select("id", "body", "item", (F.col("place") - F.col("at")).alias("shift")).distinct()
    named = aligned.join(items.select("item", "item_id", F.col("text").alias("words")), "item")
    named = named.groupBy(F.col("id").alias("_id"), F.col("body").alias("_body")).agg(F.collect_list(F.struct("item_id", "words", "shift")).alias("items"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, body, candidates in zip(*(batch.column(c) for c in ("id", "text", "items"))):
                words, best = word_codes(body.as_py()), {}
                for c in candidates.as_py():
                    item = word_codes(c["words"])
                    most, all_ = _agreement(words, item, c["shift"])
                    if most >= least_agreeing(len(item)):
                        best[c["item_id"]] = max(best.get(c["item_id"], (0, 0)), (all_, -c["shift"]))
                out += [(doc.as_py(), item, -shift, all_) for item, (all_, shift) in best.items()]
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["id", "item", "word", "agreeing"])

    both = read.join(named, F.col("id").eqNullSafe(F.col("_id")) & (F.col("body") == F.col("_body"))).select("id", "text", "items")
    passages = both.mapInArrow(verify, "id long, item long, word int, agreeing int").distinct()
    return passages.select(F.col("id").alias(id), F.col("item").alias(item_id), "word", "agreeing")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item was found. Rows without an id stay, as they can't be named."""
    leaks = find_benchmark_passages(docs, benchmark, id).select(F.col(id).alias("_leak")).distinct()
    return docs.join(leaks, F.col(id) == F.col("_leak"), "left_anti")
