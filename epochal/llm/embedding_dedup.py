"""Near-duplicate embeddings, found with a pivot-permutation index.

A vector is described by its nearest reference points, the pivots. An inverted list per label and
pivot holds the vectors that have it among their nearest. Two vectors are candidates if they share
enough pivots, and are then compared by cosine. A pair is handled in the list of its first shared
pivot only, so counts of links are exact sums over lists, and no pair is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.llm.components import connected_components
from epochal.llm.shared import block_pairs, forest, lookup, sorted_groups
from epochal.session import Scratch

# Reference points, taken from the vectors themselves: of those with the smallest hashes, the ones that lie apart.
PIVOTS = 512
CANDIDATES = 8 * PIVOTS
# Pivots have a smaller cosine than this. Many of them inside one group would tell its vectors apart.
APART = 0.9
NEAREST = 8
SHARED = 2
# Vectors of one list are compared in blocks of this many.
BLOCK = 1000


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """The vectors as unit rows, cut or filled up with zeros to `width`."""
    rows = vectors.to_pylist()
    width = width or len(rows[0])
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, : len(r)] = r[:width]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), np.finfo(float).tiny)


def pivots_of(candidates: np.ndarray) -> np.ndarray:
    """The first unit rows that lie apart from all taken before them, at most `PIVOTS`."""
    taken = np.empty((min(PIVOTS, len(candidates)), candidates.shape[1]))
    n = 0
    for row in candidates:
        if n < PIVOTS and (taken[:n] @ row < APART).all():
            taken[n] = row
            n += 1
    return taken[:n]


def _nearest_pivots(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        near = _matrix(vectors, pivots.shape[1]) @ pivots.T
        return pa.array(list(np.argsort(-near, axis=1, kind="stable")[:, :NEAREST].astype(np.int32)), pa.list_(pa.int32()))

    return classes.withColumn("nearest", nearest("vector"))


def _links(group: pa.Table, threshold: float) -> pa.RecordBatch:
    """Of the vectors of two blocks of a list: how many each is linked with, and the smallest it is connected to."""
    block, pivot = group.column("block").to_numpy(), group.column("pivot")[0].as_py()
    crossed = group.column("first_block")[0].as_py() != group.column("second_block")[0].as_py()
    near = np.array(group.column("nearest").to_pylist())
    # a pivot before this list's weighs so much that sharing it shows in the sum
    marks = np.zeros((len(near), PIVOTS), np.float32)
    np.put_along_axis(marks, near, np.where(near < pivot, 64, 1), axis=1)
    shared = marks @ marks.T
    unit = _matrix(group.column("vector"))
    # with a single pivot there is only one to share
    linked = (shared >= min(SHARED, near.shape[1])) & (shared < 64 * 64) & (unit @ unit.T >= threshold)
    linked &= block[:, None] != block[None, :] if crossed else ~np.eye(len(near), dtype=bool)
    node = group.column("node").to_numpy()
    any_ = linked.any(axis=1)
    return pa.record_batch({"node": node[any_], "links": (linked @ group.column("n").to_numpy())[any_], "root": node[forest(linked)][any_]})


def embedding_groups(
    vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding", label: str = "label", threshold: float = 0.98
) -> DataFrame:
    """One row per vector: its id, `n_links`, the other vectors of its label with a cosine of at least
    `threshold`, and `component_id`, the smallest id reachable over links, itself included.

    A vector that is missing, zero or has a missing or non-finite component has no links, nor has
    one without a label; vectors of different lengths are never linked. Equal vectors are linked and
    compared with others only once. Repeated rows count as vectors of their own. A row without an id
    takes part but names no group. Other columns are not read."""
    scratch = Scratch(vectors.sparkSession)
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col(label).isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))
    content = [F.col(label), F.col(embedding)]
    # what can't be linked gets a key of its own, so it forms no group
    alone = F.struct(F.monotonically_increasing_id().alias("high"), F.lit(None).cast("long").alias("low"))
    key = F.when(usable, F.struct(F.xxhash64(*content).alias("high"), F.xxhash64(F.lit(1), *content).alias("low"))).otherwise(alone)
    rows = scratch.save(vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("vector"), key.alias("key")))
    classes = scratch.save(
        rows.groupBy("key")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    linkable = classes.where("key.low IS NOT NULL")
    drawn = linkable.orderBy("key").limit(CANDIDATES).select("vector").toArrow()
    pivots = pivots_of(_matrix(drawn.column("vector"))) if drawn.num_rows else np.zeros((1, 1))
    lists = (
        _nearest_pivots(linkable, pivots)
        .select("node", "n", "label", F.size("vector").alias("width"), "nearest", "vector", F.explode("nearest").alias("pivot"))
        .withColumn("list", F.xxhash64("label", "width", "pivot"))
    )
    lists = scratch.save(lists)
    sizes = scratch.save(lists.groupBy("list").agg(F.count("*").alias("size")).where("size > 1"))
    dealt = block_pairs(lookup(lists, sizes, "list", "size", "size", F.col("node")).where("size > 1"), F.col("size"), F.xxhash64("node"), BLOCK)
    keys = ["label", "width", "pivot", "first_block", "second_block"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            yield _links(group, threshold)

    found = dealt.select(*keys, "block", "node", "n", "nearest", "vector").repartition(*keys).sortWithinPartitions(*keys)
    found = scratch.save(found.mapInArrow(compare, "node long, links long, root long"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = classes.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = scratch.save(rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("size")))
    found = F.struct((F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id").alias("found")
    table = scratch.save(lookup(rooted.drop("vector"), named, "root", "component_id", "size", F.col("node")).select("key", "n", found))
    spread = F.struct(F.xxhash64("id").alias("high"), F.lit(0).cast("long").alias("low"))
    # a key with a missing part equals no other, so those rows keep the defaults
    joined = lookup(rows.select("id", F.struct(F.col("key.high").alias("high"), F.coalesce("key.low", F.lit(0)).alias("low")).alias("key")),
                    table.withColumn("key", F.struct(F.col("key.high").alias("high"), F.coalesce("key.low", F.lit(0)).alias("low"))), "key", "found", "n", spread)
    return joined.select(F.col("id").alias(id), "found.n_links", "found.component_id")
