"""Jobs that load batches, build the layers and publish them to a warehouse folder.

Every job checks before it changes anything: a batch is validated by one aggregate before it is written,
and layer tables are key-checked where they were written. Only then does one new version of the
warehouse name them all (see `epochal.sources.store`). A job that fails or is stopped leaves every
stored table as it was, and running it again ends in the same state as one uninterrupted run. `refresh` then
goes on from the tables it had finished, if the same `Warehouse` object runs it over the same lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.operators.validation import bad_cell_count, key_holds, stamp_batch, type_lines
from epochal.plans.cdm import yearly_smb_metrics
from epochal.plans.model import DDS_KEYS, MART_KEY, PROFILE_KEY, ProfileModel, WarehouseModel
from epochal.sources.feeds import FEEDS, FeedSpec, read_feed_csv
from epochal.sources.store import KEPT, Run, Warehouse, archive_name, current_name, quarantine_name


class BatchRejected(Exception):
    """A batch has an unparseable cell or a missing mandatory cell; nothing was written."""


class KeyCheckFailed(Exception):
    """A built table has a duplicate or NULL key; the stored table was left as it was."""


@dataclass
class LoadResult:
    feed: str
    batch_date: dt.date
    accepted: bool
    rows: int


Step = Callable[[str], None]


def _noop(_: str) -> None:
    return None


def _date(batch_date: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(str(batch_date))


def _of_date(raw: DataFrame, batch_date: dt.date | str) -> DataFrame:
    return raw.where(F.col("batch_date") == F.lit(_date(batch_date)))


# ---------------------------------------------------------------- loading batches


def check_batch(lines: DataFrame, spec: FeedSpec, batch_date: dt.date | str) -> tuple[int, int]:
    """The number of lines of a batch and a fingerprint of their cells, in any order, from a single aggregate.
    Raises BatchRejected if a cell is offending."""
    # the hash skips NULLs, so a value moved to a column that was NULL shows in the flags only
    cells = F.xxhash64(*[F.col(n) for n in spec.names], *[F.col(n).isNull() for n in spec.names])
    n_lines, bad, fingerprint = lines.agg(F.count(F.lit(1)), F.sum(bad_cell_count(spec)), F.sum(cells.cast("decimal(38,0)"))).first()
    if bad:
        raise BatchRejected(f"{spec.feed} batch {batch_date}: {bad} offending cells")
    return n_lines, int(fingerprint or 0)


def _write_batch(run: Run, lines: DataFrame, spec: FeedSpec, batch_date: dt.date | str, on_step: Step) -> DataFrame:
    """Types a checked batch and writes it once, as its date's archive partition and the feed's current table."""
    name = archive_name(spec.feed, batch_date)
    written = run.finished(name)
    if written is None:
        typed = stamp_batch(type_lines(lines, spec).drop("batch_date"), str(batch_date))
        written = run.write(name, typed.select(*spec.typed_schema().fieldNames()))
        run.finish(name, written)
        on_step(f"written:{name}")
    run.reuse(current_name(spec.feed), name)
    return written


def load_batch(wh: Warehouse, lines: DataFrame, spec: FeedSpec, batch_date: dt.date | str, on_step: Step = _noop) -> LoadResult:
    """Types one batch, archives it under its date and makes it the feed's current table.

    `lines` are the raw lines of the batch (any `batch_date` column is ignored). A rejected batch
    raises BatchRejected and changes nothing. Otherwise the archive partition of the date and the current
    table are replaced together; an empty batch empties both."""
    with wh.run() as run:
        n_lines, _ = check_batch(lines, spec, batch_date)
        _write_batch(run, lines, spec, _date(batch_date), on_step)
        run.publish()
    return LoadResult(spec.feed, _date(batch_date), True, n_lines)


def load_feed_batch(wh: Warehouse, raw: DataFrame, spec: FeedSpec, batch_date: dt.date | str, on_step: Step = _noop) -> LoadResult:
    """load_batch for the lines of `raw` (all extracts of a feed) with the given batch date."""
    return load_batch(wh, _of_date(raw, batch_date), spec, batch_date, on_step)


def try_load(wh: Warehouse, raw: DataFrame, spec: FeedSpec, batch_date: dt.date | str) -> LoadResult:
    """load_feed_batch that reports a rejection instead of raising it."""
    try:
        return load_feed_batch(wh, raw, spec, batch_date)
    except BatchRejected:
        return LoadResult(spec.feed, _date(batch_date), False, 0)


def quarantine_lines(wh: Warehouse, raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Stores every line of `raw`, of any batch, that has an offending cell, whole and as received, in place of
    those stored before; returns them. They are what has to be mended before their batches load."""
    with wh.run() as run:
        written = run.write(quarantine_name(spec.feed), raw.where(bad_cell_count(spec) > 0))
        run.publish()
    return written


def load_ods(wh: Warehouse, raws: dict[str, DataFrame], batch_date: dt.date | str) -> list[LoadResult]:
    """Loads every feed's batch of one date, each on its own: a feed whose batch is rejected, or that has no
    line for the date, keeps its archive and current table."""
    present = {f: not _of_date(raws[f], batch_date).isEmpty() for f in FEEDS}
    return [try_load(wh, raws[f], FEEDS[f], batch_date) if present[f] else LoadResult(f, _date(batch_date), False, 0) for f in FEEDS]


def read_current(wh: Warehouse, spec: FeedSpec) -> DataFrame:
    return wh.read(current_name(spec.feed), spec.typed_schema())


def load_all_batches(wh: Warehouse, raw: DataFrame, spec: FeedSpec, dates: Sequence[dt.date]) -> list[LoadResult]:
    """Loads each date in ascending order; a rejected batch fails alone."""
    return [try_load(wh, raw, spec, d) for d in sorted(dates)]


# ---------------------------------------------------------------- building layers


def _write_checked(run: Run, name: str, df: DataFrame, key: Sequence[str], on_step: Step) -> tuple[DataFrame, bool]:
    written = run.write(name, df)
    holds = key_holds(written, key)
    if holds:
        run.finish(name, written)
    on_step(f"written:{name}")
    return written, holds


def _write_all_checked(run: Run, tables: dict[str, Callable[[], DataFrame]], keys: dict[str, Sequence[str]], on_step: Step) -> dict[str, DataFrame]:
    """Writes the tables that the run has not finished yet; only these are asked for."""
    done = {}
    for name, build in tables.items():
        written = run.finished(name)
        done[name] = _write_checked(run, name, build(), keys[name], on_step) if written is None else (written, True)
    failed = [name for name, (_, ok) in done.items() if not ok]
    if failed:
        run.start_over()
        raise KeyCheckFailed(f"duplicate or NULL keys in {failed}")
    return {name: written for name, (written, _) in done.items()}


def _write_profile_and_mart(run: Run, dds: dict[str, DataFrame], on_step: Step) -> DataFrame:
    profile = _write_all_checked(run, {"org_year_profile": lambda: ProfileModel(dds).org_year_profile}, {"org_year_profile": PROFILE_KEY}, on_step)
    mart = lambda: yearly_smb_metrics(profile["org_year_profile"])
    return _write_all_checked(run, {"yearly_smb_metrics": mart}, {"yearly_smb_metrics": MART_KEY}, on_step)["yearly_smb_metrics"]


def _dds_tables(model: WarehouseModel, names: Sequence[str] | None = None) -> dict[str, Callable[[], DataFrame]]:
    return {n: partial(getattr, model, n) for n in names or DDS_KEYS}


def current_warehouse_model(wh: Warehouse) -> WarehouseModel:
    """The warehouse's tables over the batch of each feed that was loaded last."""
    return WarehouseModel(*[read_current(wh, FEEDS[f]) for f in ("registry", "finance", "headcount")])


def build_dds(wh: Warehouse, names: Sequence[str] | None = None, on_step: Step = _noop) -> dict[str, int]:
    """Builds the dimension and fact tables from the current feed tables; returns their row counts.

    Tables that pass their key check replace their stored versions together. One that fails keeps its
    stored version, and the job then raises KeyCheckFailed."""
    model = current_warehouse_model(wh)
    counts, failed = {}, []
    with wh.run() as run:
        for name in DDS_KEYS if names is None else names:
            written, ok = _write_checked(run, name, getattr(model, name), DDS_KEYS[name], on_step)
            counts[name] = written.count()
            if not ok:
                failed.append(name)
                run.leave_out(name)
        run.publish()
    if failed:
        raise KeyCheckFailed(f"duplicate or NULL keys in {failed}")
    return counts


def build_cdm(wh: Warehouse, on_step: Step = _noop) -> DataFrame:
    """Builds the profile from the stored dimension and fact tables, checks its key, publishes it."""
    with wh.run() as run:
        profile = ProfileModel({n: wh.read(n) for n in DDS_KEYS if n != "dim_organizations"})
        written = _write_all_checked(run, {"org_year_profile": lambda: profile.org_year_profile}, {"org_year_profile": PROFILE_KEY}, on_step)
        run.publish()
    return written["org_year_profile"]


def build_dm(wh: Warehouse, on_step: Step = _noop) -> DataFrame:
    """Builds the mart from the stored profile, checks its key, publishes it."""
    with wh.run() as run:
        written = _write_all_checked(run, {"yearly_smb_metrics": lambda: yearly_smb_metrics(wh.read("org_year_profile"))}, {"yearly_smb_metrics": MART_KEY}, on_step)
        run.publish()
    return written["yearly_smb_metrics"]


def rebuild_layers(wh: Warehouse, names: Sequence[str] | None = None, on_step: Step = _noop) -> DataFrame:
    """Builds dimensions, facts, profile and mart from the current feed tables and replaces them together;
    returns the mart. `names` limits the dimension and fact tables that are built."""
    model = current_warehouse_model(wh)
    with wh.run() as run:
        dds = _write_all_checked(run, _dds_tables(model, names), DDS_KEYS, on_step)
        mart = _write_profile_and_mart(run, dds, on_step)
        run.publish()
    return mart


def refresh(wh: Warehouse, raws: dict[str, DataFrame], batch_date: dt.date | str, names: Sequence[str] | None = None, on_step: Step = _noop) -> DataFrame:
    """The whole job for one batch date: archives, current tables, dimensions, facts, profile, mart.

    Everything is written and checked first and becomes visible at once. A rejected batch or a failed
    key check fails the job and leaves every stored table as it was. A refresh that was stopped goes on from the
    tables it had finished, if `wh` is the same object and the feeds' lines are the same."""
    day = _date(batch_date)
    lines = {f: _of_date(raws[f], day) for f in FEEDS}
    with wh.run() as run:
        run.take_up((day, [check_batch(lines[f], FEEDS[f], day) for f in FEEDS]))
        typed = {f: _write_batch(run, lines[f], FEEDS[f], day, on_step) for f in FEEDS}
        model = WarehouseModel(typed["registry"], typed["finance"], typed["headcount"])
        dds = _write_all_checked(run, _dds_tables(model, names), DDS_KEYS, on_step)
        mart = _write_profile_and_mart(run, dds, on_step)
        run.publish()
    return mart


def refresh_from_csv(wh: Warehouse, extracts: dict[str, str], batch_date: dt.date | str) -> DataFrame:
    """`refresh` from folders of delimited extract files, one folder per feed. The headers of all files
    are read before anything else, so a file that lacks a column changes nothing."""
    raws = {f: read_feed_csv(wh.spark, extracts[f], FEEDS[f], str(batch_date)) for f in FEEDS}
    return refresh(wh, raws, batch_date)


def reload_date(wh: Warehouse, raws: dict[str, DataFrame], batch_date: dt.date | str) -> DataFrame:
    """Loads one date, earlier or later, into a standing warehouse and rebuilds every layer; returns the mart.

    Feeds whose batch of that date doesn't load keep the batch they had, so feeds may stand at different dates."""
    load_ods(wh, raws, batch_date)
    return rebuild_layers(wh)


# ---------------------------------------------------------------- erasing organisations


def erase_organizations(wh: Warehouse, chosen: Callable[[F.Column], F.Column]) -> DataFrame:
    """Removes every line of the organisations whose `tin` is `chosen` from all archives, current tables and
    quarantined lines, and rebuilds what was built from them, all visible at once. Tables that
    `epochal.plans.incremental` keeps are dropped; their next update builds them anew.

    Returns each table's row counts before and after. Older copies that this warehouse object wrote are
    deleted; `wh.superseded()` names those that earlier processes left, which their owner has to delete."""
    names = [*[f"{f}_archive" for f in FEEDS], *[f"{f}_current" for f in FEEDS], *DDS_KEYS, "org_year_profile", "yearly_smb_metrics"]

    def counts() -> dict[str, int]:
        tables = wh.tables()
        rows = {f"{f}_archive": wh.read_archive(f, s.typed_schema()).count() for f, s in FEEDS.items()}
        rows |= {f"{f}_current": read_current(wh, s).count() for f, s in FEEDS.items()}
        return rows | {n: wh.read(n).count() if n in tables else 0 for n in names[2 * len(FEEDS) :]}

    before = counts()
    with wh.run() as run:
        typed = {}
        tables = wh.tables()
        for name in tables:
            if name.startswith(f"{KEPT}/"):
                run.drop(name)
        for feed, spec in FEEDS.items():
            kept = lambda name, schema=spec.typed_schema(): wh.read(name, schema).where(~F.coalesce(chosen(F.col("tin")), F.lit(False)))
            if quarantine_name(feed) in tables:
                run.write(quarantine_name(feed), kept(quarantine_name(feed), None))
            shared = None
            for d in wh.archive_dates(feed):
                name = archive_name(feed, d)
                run.write(name, kept(name))
                if tables[name] == tables.get(current_name(feed)):
                    shared = name
            if shared:
                run.reuse(current_name(feed), shared)
            elif current_name(feed) in tables:
                run.write(current_name(feed), kept(current_name(feed)))
            path = run.written.get(current_name(feed))
            typed[feed] = wh.spark.read.schema(spec.typed_schema()).parquet(path) if path else wh.spark.createDataFrame([], spec.typed_schema())
        model = WarehouseModel(typed["registry"], typed["finance"], typed["headcount"])
        dds = _write_all_checked(run, _dds_tables(model), DDS_KEYS, _noop)
        _write_profile_and_mart(run, dds, _noop)
        run.publish()
    wh.drop_superseded()
    after = counts()
    return wh.spark.createDataFrame([(n, before[n], after[n]) for n in names], "table_name string, rows_before bigint, rows_after bigint")
