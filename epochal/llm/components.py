"""Connected components of an undirected graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.llm.shared import lookup
from epochal.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Columns `node` and `root`, the smallest node reachable from it, for every node of `edges`.

    `edges` has two long columns, `a` and `b`, in any order; repeats and loops do no harm, a NULL
    end drops the edge. Each step links nodes to their smallest known neighbour, so the graph
    becomes a set of stars after a number of steps that grows with the logarithm of its size.
    Every step is written out, so a lost executor costs no earlier step."""
    stars = scratch.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = None
    while (now := _content(stars)) != before:
        before = now
        both = stars.select(F.col("node").alias("at"), F.col("root").alias("to")).union(stars.select("root", "node"))
        larger = _to_smallest(both, scratch).where("to > at").select(F.col("to").alias("at"), F.col("least").alias("to"))
        linked = scratch.save(larger.where("at > to").distinct())
        smaller = _to_smallest(linked, scratch)
        stars_next = scratch.save(
            smaller.select(F.col("at").alias("node"), F.col("least").alias("root"))
            .union(smaller.select("to", "least"))
            .where("node <> root")
            .distinct()
        )
        scratch.drop(stars, linked)
        stars = stars_next
    return stars.union(stars.select("root", "root").distinct())


def _to_smallest(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """`pairs` (at, to) with `least`, the smallest of `at` and all it is paired with."""
    smallest = scratch.save(pairs.groupBy("at").agg(F.least("at", F.min("to")).alias("least"), F.count("*").alias("n")))
    return lookup(pairs, smallest, "at", "least", "n", F.col("to"))


def _content(stars: DataFrame) -> tuple:
    """A fingerprint of the rows, whatever their order."""
    code = F.xxhash64("node", "root")
    return tuple(stars.agg(F.count("*"), F.bit_xor(code), F.sum(F.shiftright(code, 20))).first())
