"""Archiving feed extracts that arrive as a stream of files, and keeping the mart up to date.

Lines arrive in batch-date order and one extract may be spread over several arrivals; an extract
is complete when a later date of the same feed arrives, or when the stream ends. Each micro-batch
first lands its lines, per feed, batch date and micro-batch (so a replayed micro-batch overwrites its own
landing and never doubles a line). Every extract that is complete and not yet loaded is then validated
whole and, if accepted, loaded exactly as a batch load does.

A journal keeps two steps apart: which extracts are loaded or rejected, and which of the loaded ones the
layers were rebuilt with. A stop at any point, also between the two, is made good by the next
micro-batch or restart: loading an extract twice ends in the same tables, and layers that lag behind
are rebuilt.

Several feeds can share one stream: each line travels as (feed, batch_date, payload), where the
payload is the line's raw cells as JSON, read back with the feed's all-text schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epochal.plans import jobs
from epochal.sources.feeds import FEEDS, FeedSpec
from epochal.sources.store import Warehouse

Refresh = Callable[[Warehouse], object]


def _landing(wh: Warehouse) -> str:
    return f"{wh.root}/stream/landing"


def _journal(wh: Warehouse, step: str) -> str:
    return f"{wh.root}/stream/{step}"


def _noted(wh: Warehouse, step: str) -> set[str]:
    """The extracts (`<feed> <date>`) that the journal has for a step."""
    return {n for n in wh.list(_journal(wh, step)) if not n.endswith(".tmp")}


def _note(wh: Warehouse, step: str, extract: str) -> None:
    wh.write_new_text(f"{_journal(wh, step)}/{extract}", "")


def extract_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int = 1) -> DataFrame:
    """One stream of (feed, batch_date, payload) over folders of Parquet extract files per feed."""
    parts = []
    for feed, path in sources.items():
        spec = FEEDS[feed]
        lines = spark.readStream.schema(spec.raw_schema()).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
        parts.append(
            lines.select(
                F.lit(feed).alias("feed"), "batch_date", F.to_json(F.struct(*spec.names)).alias("payload")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _land(wh: Warehouse, batch: DataFrame, epoch_id: int) -> None:
    """Writes a micro-batch's lines; only the folders of this micro-batch are replaced when it is replayed."""
    parts = batch.withColumn("epoch", F.lit(epoch_id)).write.partitionBy("feed", "batch_date", "epoch")
    parts.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(_landing(wh))


def _landed_lines(wh: Warehouse, spec: FeedSpec, d: dt.date) -> DataFrame:
    landed = wh.spark.read.schema("payload string").parquet(f"{_landing(wh)}/feed={spec.feed}/batch_date={d}")
    return landed.select(F.lit(d).alias("batch_date"), F.from_json("payload", spec.text_schema()).alias("c")).select("batch_date", "c.*")


def _landed_dates(wh: Warehouse) -> dict[str, list[dt.date]]:
    """Each feed's batch dates that have lines, ascending, from folder names alone."""
    named = lambda path, key: [n.removeprefix(f"{key}=") for n in wh.list(path) if n.startswith(f"{key}=")]
    return {f: sorted(map(dt.date.fromisoformat, named(f"{_landing(wh)}/feed={f}", "batch_date"))) for f in named(_landing(wh), "feed")}


def load_complete_extracts(wh: Warehouse, final: bool = False) -> list[jobs.LoadResult]:
    """Validates and loads every complete extract not loaded yet, oldest first."""
    results = []
    for feed, dates in _landed_dates(wh).items():
        settled = _noted(wh, "loaded") | _noted(wh, "rejected")
        for d in dates if final else dates[:-1]:
            if f"{feed} {d}" in settled:
                continue
            try:
                results.append(jobs.load_batch(wh, _landed_lines(wh, FEEDS[feed], d), FEEDS[feed], d))
                _note(wh, "loaded", f"{feed} {d}")
            except jobs.BatchRejected:
                results.append(jobs.LoadResult(feed, d, False, 0))
                _note(wh, "rejected", f"{feed} {d}")
    return results


def catch_up(wh: Warehouse, refresh: Refresh | None, final: bool = False) -> list[jobs.LoadResult]:
    """Loads what is complete, then refreshes if any loaded extract has not been refreshed with."""
    results = load_complete_extracts(wh, final)
    behind = _noted(wh, "loaded") - _noted(wh, "refreshed")
    if refresh is not None and behind:
        refresh(wh)
        for extract in sorted(behind):
            _note(wh, "refreshed", extract)
    return results


def start_extract_archiving(
    spark: SparkSession,
    wh: Warehouse,
    sources: dict[str, str],
    checkpoint: str,
    refresh: Refresh | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Starts the stream; `refresh` runs after a micro-batch that completed one or more extracts."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _land(wh, batch, epoch_id)
        catch_up(wh, refresh)

    writer = extract_stream(spark, sources, max_files_per_trigger).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_extract_archiving(
    spark: SparkSession,
    wh: Warehouse,
    sources: dict[str, str],
    checkpoint: str,
    refresh: Refresh | None = None,
    max_files_per_trigger: int = 1,
) -> list[jobs.LoadResult]:
    """Processes everything that has arrived, then treats the stream as ended: the open extract
    of each feed is complete and is loaded too."""
    q = start_extract_archiving(spark, wh, sources, checkpoint, refresh, True, max_files_per_trigger)
    q.awaitTermination()
    return catch_up(wh, refresh, final=True)
