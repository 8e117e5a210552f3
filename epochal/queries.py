"""Named warehouse queries over a folder of feed tables.

Each function takes a Spark session and the folder holding `registry_feed`, `finance_feed` and
`headcount_feed` (Parquet, raw text lines with `batch_date`) and returns a lazy DataFrame. The
current batch of each feed is its accepted batch with the greatest batch date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochal.operators import validation
from epochal.plans import incremental, jobs, reports
from epochal.plans.batches import load_feed_inputs
from epochal.plans.model import DDS_KEYS, ProfileModel, WarehouseModel
from epochal.session import fresh_warehouse_root, materialize
from epochal.sources.feeds import FEEDS, read_feed_table
from epochal.sources.store import Warehouse


def current_model(spark: SparkSession, tables_dir: str, feeds=("registry", "finance", "headcount")) -> WarehouseModel:
    """Warehouse tables over the typed current batch of each feed."""
    inputs = load_feed_inputs(spark, tables_dir, feeds)
    typed = {n: i.typed_current() for n, i in inputs.items()}
    return WarehouseModel(typed.get("registry"), typed.get("finance"), typed.get("headcount"))


def current_profile_model(spark: SparkSession, tables_dir: str) -> ProfileModel:
    return ProfileModel.from_warehouse(current_model(spark, tables_dir))



# ---------------------------------------------------------------- feed checks


def _union_feeds(spark: SparkSession, tables_dir: str, build) -> DataFrame:
    parts = [build(read_feed_table(spark, tables_dir, spec), spec) for spec in FEEDS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_cell_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed cell that would make its batch fail to load, across all extracts. The lines that hold
    them are kept whole in a new warehouse's quarantine."""
    wh = _fresh(spark, "quarantine")
    return _union_feeds(spark, tables_dir, lambda raw, spec: validation.cell_violations(jobs.quarantine_lines(wh, raw, spec), spec))


def batch_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and extract date: lines, offending cells and whether the batch loads."""
    return _union_feeds(spark, tables_dir, validation.batch_acceptance)


def mandatory_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing mandatory cells per feed, extract date and column, zero counts included."""
    return _union_feeds(spark, tables_dir, validation.mandatory_null_counts)


def approx_distinct_tins_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and an approximate number of distinct taxpayer numbers per extract.

    HyperLogLog++ with a 0.5% relative standard deviation keeps the estimate within 2% of the
    exact count while holding only a fixed-size sketch per extract."""

    def build(raw: DataFrame, spec) -> DataFrame:
        tin = F.when(F.col("tin") != "", F.col("tin"))
        return raw.groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("lines"), F.approx_count_distinct(tin, 0.005).alias("approx_tins")
        ).select(F.lit(spec.feed).alias("feed"), "batch_date", "lines", "approx_tins")

    return _union_feeds(spark, tables_dir, build)


# ---------------------------------------------------------------- registry cleaning


def deduplicated_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["registry"]).deduplicated_registry


def month_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["registry"]).month_periods


def empty_period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["registry"]).empty_period_rows


def overlapping_period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["registry"]).overlapping_period_rows


def clean_registry_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["registry"]).clean_registry_periods


def conflicting_same_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["registry"]).conflicting_same_date_rows


def location_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """geo_sk values shared by distinct locations, over every accepted registry batch."""
    from epochal.plans.dds import location_key_collisions as collisions
    from epochal.operators.validation import type_lines

    inputs = load_feed_inputs(spark, tables_dir, ["registry"])["registry"]
    accepted = inputs.raw.where(F.col("batch_date").isin(inputs.accepted_dates)) if inputs.accepted_dates else inputs.raw.where(F.lit(False))
    return collisions(type_lines(accepted, inputs.spec))


# ---------------------------------------------------------------- dimensions and facts


def dim_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir).dim_organizations


class LocationKeyCollision(Exception):
    """Two distinct locations received the same geo_sk."""


def check_dim_regions(w: WarehouseModel) -> None:
    """Fails when two distinct locations share a geo_sk (the key has no separators)."""
    clashes = w.location_key_collisions.limit(1).collect()
    if clashes:
        raise LocationKeyCollision(f"geo_sk {clashes[0].geo_sk} is shared by {clashes[0].tuples} locations")


def dim_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location of the current registry batch with its key; fails on a key collision."""
    w = current_model(spark, tables_dir, ["registry"])
    check_dim_regions(w)
    return w.dim_regions


def dim_org_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["registry"]).dim_org_base


def dim_org_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["registry"]).dim_org_activity


def dim_org_cat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["registry"]).dim_org_cat


def dim_org_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["registry"]).dim_org_geo


def deduplicated_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["finance"]).deduplicated_finance


def finance_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["finance"]).finance_conflicts


def fct_org_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["finance"]).fct_org_finance


def deduplicated_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["headcount"]).deduplicated_headcount


def headcount_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["headcount"]).headcount_conflicts


def fct_org_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_model(spark, tables_dir, ["headcount"]).fct_org_employees


def organizations_without_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisations of any current feed with no surviving base history, with their number of
    lines in the current registry batch."""
    w = current_model(spark, tables_dir)
    lines = w.registry.groupBy("tin").agg(F.count(F.lit(1)).alias("registry_lines"))
    based = w.dim_org_base.select("org_sk").distinct()
    return (
        w.dim_organizations.join(based, "org_sk", "left_anti")
        .join(lines, "tin", "left")
        .select("tin", "org_sk", F.coalesce("registry_lines", F.lit(0)).cast("long").alias("registry_lines"))
    )


# ---------------------------------------------------------------- profile and mart


def fact_year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ProfileModel.from_warehouse(current_model(spark, tables_dir, ["finance", "headcount"])).fact_year_bounds


def year_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ProfileModel.from_warehouse(current_model(spark, tables_dir, ["finance", "headcount"])).year_calendar


def org_year_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ProfileModel.from_warehouse(current_model(spark, tables_dir, ["registry"])).org_year_spans


def org_year_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_profile_model(spark, tables_dir).org_year_spine


def category_periods_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ProfileModel.from_warehouse(current_model(spark, tables_dir, ["registry"])).category_periods_extended


def category_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_profile_model(spark, tables_dir).category_by_year


def region_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ProfileModel.from_warehouse(current_model(spark, tables_dir, ["registry"])).region_history


def region_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_profile_model(spark, tables_dir).region_by_year


def activity_class_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ProfileModel.from_warehouse(current_model(spark, tables_dir, ["registry"])).activity_class_history


def activity_class_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_profile_model(spark, tables_dir).activity_class_by_year


def org_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_profile_model(spark, tables_dir).org_year_profile


def yearly_smb_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_profile_model(spark, tables_dir).yearly_smb_metrics


def profile_sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_profile_model(spark, tables_dir).profile_sentinel_counts


# ---------------------------------------------------------------- loading and publishing


def _fresh(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_warehouse_root(spark, label))


def _raw(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return read_feed_table(spark, tables_dir, FEEDS[feed])


def _raws(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {f: _raw(spark, tables_dir, f) for f in FEEDS}


def _dates(*raws: DataFrame) -> list:
    """Every batch date of the feeds, ascending."""
    return sorted({r[0] for raw in raws for r in raw.select("batch_date").distinct().collect()})


def _load_one(spark: SparkSession, tables_dir: str, feed: str, batch_date) -> DataFrame:
    wh, raw = _fresh(spark, f"load-{feed}"), _raw(spark, tables_dir, feed)
    jobs.load_feed_batch(wh, raw, FEEDS[feed], batch_date or _dates(raw)[-1])
    return jobs.read_current(wh, FEEDS[feed])


def load_registry_batch(spark: SparkSession, tables_dir: str, batch_date=None) -> DataFrame:
    """Type, check and archive one registry extract (by default the latest); the new current table."""
    return _load_one(spark, tables_dir, "registry", batch_date)


def load_finance_batch(spark: SparkSession, tables_dir: str, batch_date=None) -> DataFrame:
    """Type, check and archive one finance extract (by default the latest); the new current table."""
    return _load_one(spark, tables_dir, "finance", batch_date)


def load_headcount_batch(spark: SparkSession, tables_dir: str, batch_date=None) -> DataFrame:
    """Type, check and archive one headcount extract (by default the latest); the new current table."""
    return _load_one(spark, tables_dir, "headcount", batch_date)


def load_ods_layer(spark: SparkSession, tables_dir: str, batch_date=None) -> DataFrame:
    """Loads each feed's batch of one date (by default the greatest) on its own; one row per feed."""
    raws = _raws(spark, tables_dir)
    results = jobs.load_ods(_fresh(spark, "ods"), raws, batch_date or _dates(*raws.values())[-1])
    return spark.createDataFrame([(r.feed, r.accepted, r.rows) for r in results], "feed string, accepted boolean, rows bigint")


def _snapshot_archive(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    wh, raw = _fresh(spark, f"archive-{feed}"), _raw(spark, tables_dir, feed)
    jobs.load_all_batches(wh, raw, FEEDS[feed], _dates(raw))
    return wh.read_archive(feed, FEEDS[feed].typed_schema())


def snapshot_archive_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every registry extract in date order into an empty warehouse; the archive read back."""
    return _snapshot_archive(spark, tables_dir, "registry")


def snapshot_archive_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every finance extract in date order into an empty warehouse; the archive read back."""
    return _snapshot_archive(spark, tables_dir, "finance")


def snapshot_archive_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every headcount extract in date order into an empty warehouse; the archive read back."""
    return _snapshot_archive(spark, tables_dir, "headcount")


def _warehouse_with_current_batches(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    wh = _fresh(spark, label)
    for inp in load_feed_inputs(spark, tables_dir).values():
        if inp.current_date is not None:
            jobs.load_feed_batch(wh, inp.raw, inp.spec, inp.current_date)
    return wh


def build_dds_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads each feed's current batch, then builds, checks and writes the eight dds tables."""
    counts = jobs.build_dds(_warehouse_with_current_batches(spark, tables_dir, "dds"))
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def build_cdm_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As build_dds_layer, then builds, checks and writes the profile from the stored tables."""
    wh = _warehouse_with_current_batches(spark, tables_dir, "cdm")
    jobs.build_dds(wh)
    return jobs.build_cdm(wh)


def build_dm_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As build_cdm_layer, then builds, checks and writes the mart from the stored profile."""
    wh = _warehouse_with_current_batches(spark, tables_dir, "dm")
    jobs.build_dds(wh)
    jobs.build_cdm(wh)
    return jobs.build_dm(wh)


def build_profile_and_mart(spark: SparkSession, tables_dir: str, batch_date=None) -> DataFrame:
    """Loads one extract date (by default the greatest) of all three feeds and rebuilds the seven tables the
    profile reads (dim_organizations is left alone), the profile and the mart; returns the mart."""
    raws = _raws(spark, tables_dir)
    needed = [n for n in DDS_KEYS if n != "dim_organizations"]
    return jobs.refresh(_fresh(spark, "profile"), raws, batch_date or _dates(*raws.values())[-1], needed)


def refresh_warehouse(spark: SparkSession, tables_dir: str, batch_date=None) -> DataFrame:
    """The whole job for one extract date (by default the greatest), into a new warehouse; returns the mart."""
    raws = _raws(spark, tables_dir)
    return jobs.refresh(_fresh(spark, "refresh"), raws, batch_date or _dates(*raws.values())[-1])


def standing_warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    """A warehouse as daily work leaves it: every batch loaded in date order, then all layers built."""
    wh = _fresh(spark, label)
    for feed, raw in _raws(spark, tables_dir).items():
        jobs.load_all_batches(wh, raw, FEEDS[feed], _dates(raw))
    jobs.rebuild_layers(wh)
    return wh


def reload_earlier_extract(spark: SparkSession, tables_dir: str, batch_date=None) -> DataFrame:
    """Loads one date (by default the least) into the standing warehouse again and rebuilds every layer."""
    raws = _raws(spark, tables_dir)
    wh = standing_warehouse(spark, tables_dir, "reload-earlier")
    return jobs.reload_date(wh, raws, batch_date or _dates(*raws.values())[0])


def is_sole_trader(tin: Column) -> Column:
    """Numbers of 12 digits, or 11 where a leading zero was lost."""
    return tin.rlike(r"^[0-9]{11,12}\z")


def erase_organizations(spark: SparkSession, tables_dir: str, chosen=is_sole_trader) -> DataFrame:
    """Removes the chosen organisations from the standing warehouse, archives included, and rebuilds what
    depended on them; row counts of every stored table before and after."""
    return jobs.erase_organizations(standing_warehouse(spark, tables_dir, "erase"), chosen)


# ---------------------------------------------------------------- the warehouse as of each extract


def _as_of_model(spark: SparkSession, tables_dir: str) -> ProfileModel:
    from epochal.plans.batches import SCOPE_COLUMN

    inputs = load_feed_inputs(spark, tables_dir)
    dates = sorted({d for i in inputs.values() for d in i.all_dates})
    typed = {n: i.typed_as_of(spark, dates) for n, i in inputs.items()}
    w = WarehouseModel(typed["registry"], typed["finance"], typed["headcount"], scope=[SCOPE_COLUMN])
    return ProfileModel.from_warehouse(w)


def org_year_profile_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile as it stood after each extract date, built for all dates in one job: the
    as-of date is an extra key of every shuffle, window and join."""
    p = _as_of_model(spark, tables_dir).org_year_profile
    return p.withColumnRenamed("as_of", "batch_date")


def yearly_smb_metrics_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart as it stood after each extract date (see org_year_profile_by_batch)."""
    m = _as_of_model(spark, tables_dir).yearly_smb_metrics
    return m.withColumnRenamed("as_of", "batch_date")


# ---------------------------------------------------------------- incremental upkeep


def incremental_refresh_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept name and registration history after every registry extract was loaded in date order; each
    update builds only organisations whose lines changed."""
    wh, raw = _fresh(spark, "incremental-histories"), _raw(spark, tables_dir, "registry")
    for d in _dates(raw):
        if jobs.try_load(wh, raw, FEEDS["registry"], d).accepted:
            incremental.update_history(wh)
    return incremental.KeptTable(wh, "dim_org_base", incremental.HISTORY).read()


def incremental_refresh_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept profile after the extracts of the three feeds arrived in date order, updated after each date."""
    wh, raws = _fresh(spark, "incremental-profile"), _raws(spark, tables_dir)
    for d in _dates(*raws.values()):
        if any(r.accepted for r in jobs.load_ods(wh, raws, d)):
            incremental.update_profile(wh)
    return incremental.KeptTable(wh, "org_year_profile", incremental.PROFILE).read()


def warehouse_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate and NULL keys of all ten warehouse tables built from the current batches."""
    from epochal.operators.validation import key_violations
    from epochal.plans.model import TABLE_KEYS

    w = current_model(spark, tables_dir)
    p = ProfileModel.from_warehouse(w)
    parts = []
    for name, key in TABLE_KEYS.items():
        table = getattr(p, name) if name in ("org_year_profile", "yearly_smb_metrics") else getattr(w, name)
        parts.append(key_violations(table, key).select(F.lit(name).alias("table_name"), "duplicate_keys", "null_keys"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- reports

# Stands for the date of the current batch where no batch was accepted, so that nothing is found.
NO_DATE = dt.date(1900, 1, 1)


def organizations_as_of_date(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Every organisation active on a day, by default the date of the current registry batch."""
    inputs = load_feed_inputs(spark, tables_dir)
    w = WarehouseModel(*[inputs[f].typed_current() for f in ("registry", "finance", "headcount")])
    tables = {n: getattr(w, n) for n in DDS_KEYS if n.startswith("dim_")}
    return reports.organizations_as_of(tables, day or inputs["registry"].current_date or NO_DATE)


def history_changes_between_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that appeared, changed or vanished between consecutive accepted registry extracts."""
    registry = load_feed_inputs(spark, tables_dir, ["registry"])["registry"]
    batches = registry.accepted_dates
    typed = validation.type_lines(registry.raw.where(F.col("batch_date").isin(batches)), registry.spec)
    return reports.history_changes(WarehouseModel(typed, scope=["batch_date"]), batches)


def extract_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisations that each accepted registry extract holds, adds and lacks, to tell partial extracts from deregistrations."""
    registry = load_feed_inputs(spark, tables_dir, ["registry"])["registry"]
    batches = registry.accepted_dates
    return reports.extract_completeness(validation.type_lines(registry.raw.where(F.col("batch_date").isin(batches)), registry.spec), batches)


def registration_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many organisations that entered the registry in one year are still there each year after."""
    registry = load_feed_inputs(spark, tables_dir, ["registry"])["registry"]
    w = WarehouseModel(registry.typed_current())
    return reports.registration_survival(w.dim_org_base, w.dim_org_activity, registry.current_date or NO_DATE)


def category_transitions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many organisations grew, shrank or stayed in their size category from one year to the next."""
    return reports.category_transitions(org_year_profile(spark, tables_dir))


def like_for_like_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly change of revenue and headcount over organisations that reported in both years."""
    return reports.like_for_like_growth(org_year_profile(spark, tables_dir))


def revenue_rank_among_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each organisation's revenue stands among its peers of the same year, region and class."""
    return reports.revenue_rank_among_peers(org_year_profile(spark, tables_dir))


FIGURES = {"finance": ["revenue", "expenditure"], "headcount": ["employees_count"]}


def late_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings that first appear in a later extract than their reporting year suggests, per feed and year."""
    parts = []
    for feed, inputs in load_feed_inputs(spark, tables_dir, list(FIGURES)).items():
        accepted = inputs.raw.where(F.col("batch_date").isin(inputs.accepted_dates))
        parts.append(reports.late_filings(validation.type_lines(accepted, inputs.spec), feed, FIGURES[feed]))
    return parts[0].unionByName(parts[1])


def reconcile_facts_with_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every filed line, per feed and year: disputed, repeated, without a profile row, or in the mart."""
    w = current_model(spark, tables_dir)
    profile = materialize(ProfileModel.from_warehouse(w).org_year_profile.select("org_sk", "year"))
    finance = reports.reconciled_facts(w.deduplicated_finance, w.fct_org_finance, profile, "finance", "revenue")
    return finance.unionByName(reports.reconciled_facts(w.deduplicated_headcount, w.fct_org_employees, profile, "headcount", "employees_count"))


def region_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region names that differ only by trailing spaces, case or Unicode form, per extract."""
    return reports.region_name_variants(_raw(spark, tables_dir, "registry"))


def tins_missing_leading_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxpayer numbers that lost a leading zero, with the lines of each feed that carry them."""
    return reports.tins_missing_leading_zero(_raws(spark, tables_dir))


def recover_unknown_tins(spark: SparkSession, tables_dir: str, placeholder: str = "0000000000") -> DataFrame:
    """The organisations behind registry lines filed under the placeholder number, by name and address."""
    return reports.recovered_tins(_raw(spark, tables_dir, "registry"), placeholder)
