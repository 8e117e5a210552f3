"""Typing and checking of raw feed lines.

A batch (all lines of one feed with one batch date) loads only when every cell parses and no
mandatory cell is missing. These operators report offending cells, count them per batch and
type the lines; nothing here filters a bad line out silently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.functions.cells import is_missing, is_unparseable, parse_cell
from epochal.sources.feeds import FeedSpec


def _problem(raw, col) -> F.Column:
    missing = is_missing(raw) if col.mandatory else F.lit(False)
    return F.when(missing, F.lit("missing")).when(is_unparseable(raw, col.kind), F.lit("unparseable"))


def cell_violations(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per offending cell: feed, batch_date, tin, column_name, cell, problem."""
    entries = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.col(c.name).alias("cell"),
                _problem(F.col(c.name), c).alias("problem"),
            )
            for c in spec.columns
        ]
    )
    bad = F.filter(entries, lambda e: e["problem"].isNotNull())
    return (
        raw.select("batch_date", "tin", F.explode(bad).alias("v"))
        .select(
            F.lit(spec.feed).alias("feed"),
            "batch_date",
            "tin",
            F.col("v.column_name").alias("column_name"),
            F.col("v.cell").alias("cell"),
            F.col("v.problem").alias("problem"),
        )
    )


def bad_cell_count(spec: FeedSpec) -> F.Column:
    """Number of offending cells in one line."""
    total = F.lit(0)
    for c in spec.columns:
        total = total + F.when(_problem(F.col(c.name), c).isNotNull(), 1).otherwise(0)
    return total


def batch_acceptance(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per batch date: lines, offending cells and whether the batch loads (one partial aggregate)."""
    return (
        raw.groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(bad_cell_count(spec)).cast("long").alias("bad_cells"))
        .select(
            F.lit(spec.feed).alias("feed"),
            "batch_date",
            "lines",
            "bad_cells",
            (F.col("bad_cells") == 0).alias("accepted"),
        )
    )


def mandatory_null_counts(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Missing mandatory cells per batch date and column, zero counts included."""
    names = spec.mandatory
    counts = raw.groupBy("batch_date").agg(
        *[F.count_if(is_missing(F.col(n))).alias(n) for n in names]
    )
    return counts.select(
        F.lit(spec.feed).alias("feed"),
        "batch_date",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("long").alias("nulls")) for n in names])
        ).alias("v"),
    ).select("feed", "batch_date", "v.column_name", "v.nulls")


def type_lines(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed columns of every line, copies kept; `batch_date` is carried along."""
    return raw.select(
        "batch_date",
        *[parse_cell(F.col(c.name), c.kind).alias(c.name) for c in spec.columns],
    )


def stamp_batch(typed: DataFrame, batch_date: str, load_ts=None) -> DataFrame:
    """Adds the batch date the lines were loaded under and the load time."""
    ts = F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")
    return typed.withColumns({"input_data_date": F.lit(batch_date).cast("date"), "load_ts": ts})


def key_holds(df: DataFrame, key: Sequence[str]) -> bool:
    """Whether no key is repeated or has a NULL part.

    Keys are long texts, so only their hashes are shuffled; keys are compared in full if any two hashes agree."""
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    hashes = df.groupBy(F.when(complete, F.xxhash64(*key)).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    if hashes.where(F.col("hash").isNull() | (F.col("n") > 1)).isEmpty():
        return True
    found = key_violations(df, key).first()
    return found.duplicate_keys == 0 and found.null_keys == 0


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One-row summary of a key: values held by two or more rows, and rows with a NULL key part."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    named = [F.col(k).alias(f"key_{i}") for i, k in enumerate(key)]
    per_key = df.groupBy(*named).agg(F.count(F.lit(1)).alias("n"), F.max(any_null.cast("int")).alias("has_null"))
    return per_key.agg(
        F.coalesce(F.count_if((F.col("n") > 1) & (F.col("has_null") == 0)), F.lit(0)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("has_null") == 1, F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
    )
