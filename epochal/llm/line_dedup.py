"""Removing lines that earlier documents already hold, with levelled sorted runs of line hashes.

The index of known lines is a set of runs, each a table sorted by line hash. A new batch of
documents is merge-joined with the runs: hashes they hold are repeats, the others form a run of
their own. When a level has gathered `FANOUT` runs they are merged into one run of the next level,
so a batch meets few runs however many came before it. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochal.llm.shared import ascii_lower, lookup
from epochal.session import Scratch

FANOUT = 2
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Rows without an id rank after all others.
LAST = 2**63 - 1


class LineRuns:
    """The known lines: for each hash the document that keeps it."""

    def __init__(self, scratch: Scratch):
        self.scratch = scratch
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds a batch of lines (`line`, a hash, and `doc`) and returns the hashes that some other
        document holds too: `line`, its `keeper`, and `n`, the batch's lines that carry it.

        Every batch must hold greater documents than those before it."""
        own = lines.groupBy("line").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("n"))
        known = self._all()
        if known is None:
            seen = own.withColumn("keeper", F.lit(None).cast("long"))
        else:
            seen = own.join(known.hint("merge"), "line", "left")
        seen = self.scratch.save(seen)
        new = seen.where("keeper IS NULL").select("line", F.col("first").alias("keeper"))
        self._put(0, self.scratch.save(new.repartition("line").sortWithinPartitions("line")))
        return seen.where("keeper IS NOT NULL OR first < last").select("line", F.coalesce("keeper", "first").alias("keeper"), "n")

    def _all(self) -> DataFrame | None:
        runs = [r for level in self.levels for r in level]
        whole = None
        for r in runs:
            whole = r if whole is None else whole.union(r)
        return whole

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(runs := self.levels[level]) == FANOUT:
            merged = runs[0]
            for r in runs[1:]:
                merged = merged.union(r)
            self.levels[level] = []
            self._put(level + 1, self.scratch.save(merged.repartition("line").sortWithinPartitions("line")))
            self.scratch.drop(*runs)


def line_hash(key: Column) -> Column:
    """128 bits in two longs, so that different lines do not meet even among a trillion."""
    return F.struct(F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low"))


def dedup_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 10, batches: int = 4) -> DataFrame:
    """The documents with `text` freed of repeated lines, `n_lines` before and `n_dropped`.

    Lines are compared without white space at their ends and with A-Z lower-cased. A line of
    `min_chars` or more that several documents hold stays only in the one with the smallest id,
    there as often as it occurs. A missing or empty text is one empty line and comes back empty.
    Rows that share an id are one document; rows without an id are together one that ranks last.
    Other columns come back as they are; columns named like a result are replaced. The documents
    enter the index in `batches` ranges of ids."""
    scratch = Scratch(docs.sparkSession)
    doc, body = F.coalesce(F.col(id).cast("long"), F.lit(LAST)), F.coalesce(F.col(text), F.lit(""))
    key = F.btrim(F.col("col"), F.lit(WHITE_SPACE))
    lines = scratch.save(
        docs.select(doc.alias("doc"), F.xxhash64(body).alias("body"), F.posexplode(F.split(body, "\n", -1)))
        .select("doc", "body", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc", "body", "pos", line_hash(ascii_lower(F.col("key"))).alias("line"))
    )
    cuts = lines.select(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    runs, dropped = LineRuns(scratch), None
    for low, high in zip(edges, edges[1:]):
        batch = lines
        batch = batch if low is None else batch.where(F.col("doc") > low)
        batch = batch if high is None else batch.where(F.col("doc") <= high)
        spread = F.struct(F.xxhash64("doc", "pos").alias("high"), F.col("doc").alias("low"))
        repeats = lookup(batch, runs.add(batch), "line", "keeper", "n", spread).where("keeper <> doc").select("doc", "body", "pos")
        dropped = repeats if dropped is None else dropped.union(repeats)
    gone = dropped.groupBy("doc", "body").agg(F.collect_set("pos").alias("_gone"))
    gone = gone.select(F.col("doc").alias("_doc"), F.col("body").alias("_body"), "_gone")
    # the split text passes through the join, so that picking a line does not split it again
    split = docs.withColumns({"_lines": F.split(body, "\n", -1), "_id": doc, "_hash": F.xxhash64(body)}).drop(text)
    joined = split.join(gone, (F.col("_id") == F.col("_doc")) & (F.col("_hash") == F.col("_body")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    rest = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.withColumns(
        {
            text: F.when(F.col("_gone").isNull(), F.array_join("_lines", "\n")).otherwise(rest),
            "n_lines": F.size("_lines").cast("long"),
            "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"),
        }
    ).select(*columns, "n_lines", "n_dropped")
