"""Finding passages that documents share, with a sparse suffix array.

Of all places in a text only some are kept: of every `SPREAD` places in a row where `SEED` words begin, the one
whose words have the smallest hash, the minimiser. That depends on the words alone, so two documents
that share `PASSAGE` words keep the same place in them. The kept places are sorted by the words that begin there,
and neighbours with equal words are extended to the left and right: each kept place carries hashes
of the stretches of `PASSAGE` words that it stands for, and a stretch is shared if a neighbour
has it too. All places with equal words are compared, so holders of a part of a passage hide nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochal.llm.decontaminate import word_codes
from epochal.llm.shared import lookup, utf8
from epochal.session import Scratch

PASSAGE = 50
SEED = 20
SPREAD = PASSAGE - SEED + 1
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Words that begin more than this share of a task's mean number of places are dealt out by stretch.
CROWDED = 0.25
# Places compared at once, and more as long as their words are equal.
COMPARED = 100_000
PLACES = "id long, seed long, start int, hashes array<long>"


def _seed_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the `SEED` words at each position that has as many."""
    code = np.zeros(max(len(words) - SEED + 1, 0), np.uint64)
    for i in range(SEED):
        code = code * FACTOR + words[i : i + len(code)]
    code ^= code >> np.uint64(31)
    return code * FACTOR


def minimisers(codes: np.ndarray) -> np.ndarray:
    """For every `SPREAD` hashes in a row the position of the smallest, the leftmost among equals."""
    if len(codes) < SPREAD:
        return np.empty(0, np.int64)
    best = np.arange(len(codes))
    reach = 1
    while reach < SPREAD:
        step = min(reach, SPREAD - reach)
        left, right = best[:-step], best[step:]
        best = np.where(codes[right] < codes[left], right, left)
        reach += step
    return best


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The kept places: the hash of the words that begin there, where the first stretch that the place
    stands for begins, and the hashes of these stretches."""
    for batch in batches:
        ids, seeds, starts, counts, hashes = [], [], [], [], []
        for doc, body in zip(batch.column("id").to_pylist(), batch.column("text")):
            codes = _seed_hashes(word_codes(body.as_py()).astype(np.uint64))
            best = minimisers(codes)
            if len(best):
                first = np.flatnonzero(np.concatenate(([True], best[1:] != best[:-1])))
                # three seeds cover a stretch
                n, middle = len(best), codes[SEED : SEED + len(best)]
                whole = ((codes[:n] * FACTOR + middle) ^ (middle >> np.uint64(29))) * FACTOR + codes[PASSAGE - SEED :]
                ids.append(np.full(len(first), doc))
                seeds.append(codes[best[first]].view(np.int64))
                starts.append(first.astype(np.int32))
                counts.append(np.diff(np.append(first, n)))
                hashes.append((whole ^ (whole >> np.uint64(32))).view(np.int64))
        if ids:
            ends = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int32)
            yield pa.record_batch(
                {
                    "id": np.concatenate(ids),
                    "seed": np.concatenate(seeds),
                    "start": np.concatenate(starts),
                    "hashes": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(hashes))),
                }
            )


def _shared_runs(ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Of stretches (document, place, hash) those that another document has too, as runs of neighbouring places."""
    order = np.lexsort((ids, hashes))
    of_hash, of_id = hashes[order], ids[order]
    first = np.flatnonzero(np.concatenate(([True], of_hash[1:] != of_hash[:-1])))
    last = np.append(first[1:], len(order)) - 1
    kept = np.sort(order[np.repeat(of_id[first] != of_id[last], last - first + 1)])
    ids, starts = ids[kept], starts[kept]
    new = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)))) if len(kept) else kept
    return pa.record_batch({"id": ids[new], "first": starts[new], "last": starts[np.append(new[1:], len(kept)) - 1] if len(kept) else starts})


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of shared stretches, from places sorted by the words that begin there."""

    def extended(places: pa.Table) -> pa.RecordBatch:
        hashes = places["hashes"].combine_chunks()
        counts = np.diff(hashes.offsets.to_numpy())
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return _shared_runs(np.repeat(places["id"].to_numpy(), counts), np.repeat(places["start"].to_numpy(), counts) + within.astype(np.int32), hashes.flatten().to_numpy())

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= COMPARED:
            places = pa.Table.from_batches(held)
            seeds = places["seed"].to_numpy()
            end = int(np.searchsorted(seeds, seeds[-1]))  # the last words may go on in the next batch
            if end:
                yield extended(places.slice(0, end))
                held = places.slice(end).to_batches()
    if held:
        yield extended(pa.Table.from_batches(held))


def _in_several(rows: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """The rows whose `key` occurs in more than one document."""
    keys = rows.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    keys = scratch.save(keys.where("first <> last").select(key, "n"))
    return lookup(rows, keys, key, "n", "n", F.xxhash64("id", "start")).where("n IS NOT NULL").drop("n")


def shared_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage of 50 words or more that another document holds too: the document's id, `start_word`
    and `end_word` (from 0, the end not included).

    Passages that overlap are given as one. Words are compared with A-Z lower-cased. Repeats within
    one document don't count, and rows that share an id are one document. Rows without an id and
    missing or short texts have no passages. Other columns are not read."""
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    places = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), utf8(text).alias("text")).mapInArrow(_places, PLACES)
    counts = places.groupBy("seed").agg(F.count("*").alias("n"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # at most 4 for each task, so the table is small
    counts = scratch.save(counts.where("n > 1"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    crowded = F.broadcast(counts.where(F.col("n") > F.lit(max(COMPARED / 10, CROWDED * total / tasks))).select("seed"))
    found = places.join(crowded, "seed", "left_anti").repartition("seed").sortWithinPartitions("seed").mapInArrow(_compared, "id long, first int, last int")
    common = places.join(crowded, "seed").select("id", "start", F.posexplode("hashes").alias("place", "hash"))
    common = scratch.save(common.select("id", (F.col("start") + F.col("place")).alias("start"), "hash"))
    found = found.union(_in_several(common, "hash", scratch).select("id", "start", "start"))
    # a passage grows while the next stretch begins inside it or right behind it
    in_order = Window.partitionBy("id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + PASSAGE, F.lit(True)).cast("int")
    grouped = found.select("id", "first", "last", begins.alias("begins")).withColumn("passage", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = grouped.groupBy("id", "passage").agg(F.min("first").alias("start_word"), (F.max("last") + PASSAGE).alias("end_word"))
    return whole.select(F.col("id").alias(id), "start_word", "end_word")
