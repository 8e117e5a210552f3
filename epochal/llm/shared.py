"""Helpers the corpus operators share: word splitting, joins that survive hot keys, grouped blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key counts as hot when it holds more than this share of all rows, so there are at most 1000.
HOT_SHARE = 1 / 1000


def utf8(column: str) -> Column:
    """The text as UTF-8 bytes, a missing one as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def split_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, all other letters as they are."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, lower))


def lookup(rows: DataFrame, table: DataFrame, key: str, value: str, count: str, spread: Column) -> DataFrame:
    """`rows` with the `value` that `table` has for their `key`, or NULL.

    `table` holds one row per key and in `count` how many rows carry it. The hot keys, at most
    1000, are joined by broadcast, so their rows stay where they are. The others are joined by
    shuffle, where rows already served go to the partition of `spread`, a column of the key's type
    that differs between rows."""
    total = table.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) > total * HOT_SHARE
    hot = table.where(is_hot).select(F.col(key).alias("_hot_key"), F.struct(value).alias("_hot"))
    cold = table.where(~is_hot).select(F.col(key).alias("_cold_key"), F.struct(value).alias("_cold"))
    return (
        rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
        .withColumn("_key", F.when(F.col("_hot").isNotNull(), spread).otherwise(F.col(key)))
        .join(cold, F.col("_key") == F.col("_cold_key"), "left")
        .withColumn(value, F.coalesce("_hot", "_cold")[value])
        .drop("_hot_key", "_hot", "_key", "_cold_key", "_cold")
    )


def matches(rows: DataFrame, table: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """The `rows` whose `key` is in `table`, with its `value`. `table` is as for `lookup`, and rows with a hot
    key stay where they are here too, but rows without a partner go before anything is joined to them."""
    total = table.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) > total * HOT_SHARE
    columns = [F.col(key), F.col(value)]
    hot, cold = F.broadcast(table.where(is_hot).select(*columns)), table.where(~is_hot).select(*columns)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(cold, key))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows equal in the integer columns `keys`, from batches sorted by them.

    A group may span batches; one group is held in memory at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        starts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        if held and last != values[:, 0].tolist():
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(starts, starts[1:]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        last = values[:, -1].tolist()
    if held:
        yield pa.Table.from_batches(held)


def block_pairs(rows: DataFrame, size: Column, spread: Column, most: int) -> DataFrame:
    """Deals the rows of each group out to blocks of about `most` rows, and each row to every pair of
    blocks its own belongs to (`first_block`, `second_block`), so that any two rows of the group
    meet in some pair. `size` is the number of rows in the row's group."""
    blocks = F.ceil(size / most).cast("int")
    return (
        rows.withColumn("_blocks", F.greatest(blocks, F.lit(1)))
        .withColumn("_own", F.pmod(spread, F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("first_block", F.least("_own", "_other"))
        .withColumn("second_block", F.greatest("_own", "_other"))
        .withColumn("block", F.col("_own"))
        .drop("_blocks", "_own", "_other")
    )


def forest(adjacent: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest index each row is connected to."""
    n = len(adjacent)
    root = np.arange(n)
    while True:
        near = np.minimum(root, np.where(adjacent, root[None, :], n).min(axis=1, initial=n))
        near = near[near]
        if (near == root).all():
            return root
        root = near
