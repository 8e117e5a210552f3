"""Choosing the batch of each feed that the warehouse is built from.

A batch is all lines of one feed with one batch date. It is accepted when none of its cells is
offending. The current batch of a feed is its accepted batch with the greatest date. Acceptance
is one partial aggregate per feed, whose result has one row per batch date, so the decision is
taken on the Spark driver from that small table and the chosen dates filter the scans (which
lets a feed stored by batch date prune whole partitions).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochal.operators.validation import batch_acceptance, type_lines
from epochal.sources.feeds import FEEDS, FeedSpec, read_feed_table

SCOPE_COLUMN = "as_of"


class FeedInput:
    """Raw lines of one feed, with the acceptance of its batch dates, computed when needed.

    Finding the current batch validates batches from the newest date down and stops at the
    first accepted one, so its cost follows the size of the newest batch, not of the whole feed
    history. Asking for every date's acceptance runs one aggregate over all batches."""

    def __init__(self, spec: FeedSpec, raw: DataFrame) -> None:
        self.spec = spec
        self.raw = raw
        self._dates: list[dt.date] | None = None
        self._checked: dict[dt.date, tuple[int, int]] = {}
        self._all_checked = False

    @property
    def all_dates(self) -> list[dt.date]:
        if self._dates is None:
            self._dates = sorted(r[0] for r in self.raw.select("batch_date").distinct().collect())
        return self._dates

    def _check(self, d: dt.date) -> tuple[int, int]:
        if d not in self._checked:
            rows = acceptance_rows(self.raw.where(F.col("batch_date") == F.lit(d)), self.spec)
            self._checked[d] = (rows[0][1], rows[0][2]) if rows else (0, 0)
        return self._checked[d]

    @property
    def acceptance(self) -> list[tuple[dt.date, int, int]]:
        """(batch_date, lines, bad_cells) of every batch, ascending."""
        if not self._all_checked:
            for d, lines, bad in acceptance_rows(self.raw, self.spec):
                self._checked[d] = (lines, bad)
            self._all_checked = True
        return [(d, *self._checked[d]) for d in sorted(self._checked)]

    @property
    def accepted_dates(self) -> list[dt.date]:
        return [d for d, _, bad in self.acceptance if bad == 0]

    @property
    def current_date(self) -> dt.date | None:
        for d in reversed(self.all_dates):
            if self._check(d)[1] == 0:
                return d
        return None

    def latest_accepted(self, as_of: dt.date) -> dt.date | None:
        eligible = [d for d in self.accepted_dates if d <= as_of]
        return eligible[-1] if eligible else None

    def typed_batch(self, batch_date: dt.date | None) -> DataFrame:
        """Typed lines of one batch, copies kept; empty when there is no such batch."""
        if batch_date is None:
            return type_lines(self.raw.where(F.lit(False)), self.spec)
        return type_lines(self.raw.where(F.col("batch_date") == F.lit(batch_date)), self.spec)

    def typed_current(self) -> DataFrame:
        return self.typed_batch(self.current_date)

    def typed_as_of(self, spark: SparkSession, as_of_dates: Sequence[dt.date]) -> DataFrame:
        """Typed lines of the latest accepted batch not after each date, tagged `as_of`.

        A batch serves every as-of date until the next accepted batch; the small mapping of
        as-of dates to batch dates is built on the driver, so its size is known and it is
        broadcast."""
        mapping = [(b, self.latest_accepted(b)) for b in as_of_dates]
        mapping = [(b, d) for b, d in mapping if d is not None]
        typed = type_lines(self.raw.where(F.col("batch_date").isin([d for _, d in mapping])), self.spec)
        if not mapping:
            return typed.withColumn(SCOPE_COLUMN, F.lit(None).cast("date")).where(F.lit(False))
        lookup = spark.createDataFrame(mapping, f"{SCOPE_COLUMN} date, batch_date date")
        return typed.join(F.broadcast(lookup), "batch_date")


def acceptance_rows(raw: DataFrame, spec: FeedSpec) -> list[tuple[dt.date, int, int]]:
    """(batch_date, lines, bad_cells) per batch date; one row per date, collected."""
    rows = batch_acceptance(raw, spec).select("batch_date", "lines", "bad_cells").collect()
    return sorted((r.batch_date, r.lines, r.bad_cells) for r in rows)


def feed_input(spark: SparkSession, raw: DataFrame, spec: FeedSpec) -> FeedInput:
    return FeedInput(spec, raw)


def load_feed_inputs(spark: SparkSession, tables_dir: str, feeds: Sequence[str] | None = None) -> dict[str, FeedInput]:
    """Raw feed tables under `tables_dir`, each with its batch acceptance."""
    names = list(FEEDS) if feeds is None else list(feeds)
    return {n: feed_input(spark, read_feed_table(spark, tables_dir, FEEDS[n]), FEEDS[n]) for n in names}
