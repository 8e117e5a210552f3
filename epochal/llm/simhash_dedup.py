"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints that differ in at most
`radius` bits are linked. Candidates come from 2^(radius+1) - 1 tables: every bit position carries
a code of radius+1 bits, and table v keeps the positions whose code has an odd overlap with v. For
any `radius` positions some v has an even overlap with all their codes, so two fingerprints that
differ in no more than those positions agree on everything that table keeps: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.llm.components import connected_components
from epochal.llm.shared import block_pairs, forest, lookup, matches, sorted_groups, split_words, utf8
from epochal.session import Scratch

# Fingerprints of one bucket are compared in blocks of this many.
BLOCK = 1000
# Shingles whose bits are counted at once, which bounds memory for very long texts.
CHUNK = 1 << 18


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """The positions each table keeps, as bit masks."""
    codes = [1 + i % ((1 << radius + 1) - 1) for i in range(bits)]
    return [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2) for v in range(1, 1 << radius + 1)]


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of the text's word shingles: a bit is set if it is in over half of their hashes."""
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str, shingle: int, name: str) -> DataFrame:
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.withColumn(name, hashed(utf8(text)))


def near_links(prints: DataFrame, radius: int, scratch: Scratch) -> DataFrame:
    """Edges `a`, `b` that connect the distinct fingerprints in `prints` (column `print`) exactly as
    all pairs within `radius` bits would, though most pairs of a dense bucket are not written."""
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("kept")) for i, m in enumerate(covering_masks(radius))])
    keyed = prints.select("print", F.inline(tables)).withColumn("bucket", F.xxhash64("table", "kept"))
    sizes = scratch.save(keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    crowded = matches(keyed.select("bucket", "print"), sizes, "bucket", "size", "size")
    pairs = block_pairs(crowded, F.col("size"), F.xxhash64("print"), BLOCK)
    keys = ["bucket", "first_block", "second_block"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            found = group.column("print").to_numpy()
            bits = found.view(np.uint64)  # of a negative number the bits of its absolute value would be counted
            near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
            root = forest(near)
            linked = root != np.arange(len(root))
            if linked.any():
                yield pa.record_batch({"a": found[linked], "b": found[root[linked]]})

    return pairs.select(*keys, "print").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: its id, `fingerprint` (16 hexadecimal digits) and `component_id`, the
    smallest id reachable over links.

    A missing or wordless text has fingerprint zero and is linked like any other; a text of fewer
    words than `shingle` counts as one shingle. Repeated rows give repeated results. A row without
    an id takes part, but names no group: `component_id` is NULL if no row of the group has an id.
    An empty table gives an empty result. Other columns are not read."""
    scratch = Scratch(docs.sparkSession)
    rows = scratch.save(with_fingerprint(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", shingle, "print").select("id", "print"))
    prints = scratch.save(rows.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    roots = connected_components(scratch.save(near_links(prints, radius, scratch)), scratch)
    rooted = prints.join(roots, F.col("print") == F.col("node"), "left").select("print", "n", "first", F.coalesce("root", "print").alias("root"))
    # only fingerprints that are linked share a root, so each root's rows are distinct fingerprints
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("prints"))
    table = scratch.save(lookup(rooted, scratch.save(named), "root", "component_id", "prints", F.col("print")).select("print", "component_id", "n"))
    found = lookup(rows, table, "print", "component_id", "n", F.xxhash64("id"))
    return found.select(F.col("id").alias(id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id, and one of its
    rows if several have that id. A row without an id stays only if no row of its group has one.

    Missing and wordless texts are near-duplicates of each other. An empty table gives an empty result, and
    all columns are returned, whatever their names."""
    # numbers are written down with the rows, as another reading might give others
    numbered = Scratch(docs.sparkSession).save(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    order = F.struct(F.col("row")[id].isNull().alias("unnamed"), F.col("row")[id].alias("id"), F.col("number").alias("number"))
    groups = simhash_groups(numbered.select(order.alias("order"), F.col("row")[text].alias("text")), "order", "text", shingle, radius)
    dropped = groups.where("order <> component_id").select("order.number")
    return numbered.join(dropped, "number", "left_anti").select("row.*")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask
