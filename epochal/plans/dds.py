"""Dimension and fact tables built from the typed current batches.

`scope` names extra key columns that split the warehouse into independent copies (for example
one copy per as-of date); it is empty for the ordinary warehouse. Surrogate keys are hashed late,
after all shuffles on the business key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochal.functions.floats import with_float_text
from epochal.functions.keys import NULL_PART, date_text, surrogate_key
from epochal.operators.periods import coalesce_periods, is_empty_period, with_month_periods, with_overlap_counts, without_overlaps
from epochal.sources.feeds import LOCATION_COLUMNS, REGISTRY_LINE_COLUMNS

Scope = Sequence[str]


def _s(scope: Scope) -> list[str]:
    return list(scope)


def load_ts() -> Column:
    return F.current_timestamp().alias("load_ts")


# ---------------------------------------------------------------- registry cleaning


def deduplicated_registry(registry: DataFrame, scope: Scope = ()) -> DataFrame:
    """One row per group of copied lines (equal in all columns but address_raw), with `copies`."""
    return registry.groupBy(*_s(scope), *REGISTRY_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _widened(dedup: DataFrame) -> DataFrame:
    return with_month_periods(dedup.drop("copies"))


def month_periods(dedup: DataFrame) -> DataFrame:
    """Distinct lines widened to whole months; empty periods (start_dt >= end_dt) dropped."""
    return _widened(dedup).where(~is_empty_period())


def empty_period_rows(dedup: DataFrame) -> DataFrame:
    """Distinct lines whose widened period is empty: the inverted-date rejects."""
    return _widened(dedup).where(is_empty_period())


def periods_with_overlaps(periods: DataFrame, scope: Scope = ()) -> DataFrame:
    return with_overlap_counts(periods, [*_s(scope), "tin"])


def overlapping_period_rows(periods: DataFrame, scope: Scope = ()) -> DataFrame:
    """Periods that intersect another period of the same organisation, with how many."""
    return periods_with_overlaps(periods, scope).where(F.col("overlaps") > 0)


def clean_registry_periods(registry: DataFrame, scope: Scope = ()) -> DataFrame:
    """Periods of the typed lines that overlap nothing; an overlap has no winner, every row involved goes.

    Copied lines are taken as one in the same grouping that finds equal dates."""
    # -0.0 and 0.0 are one place, which a grouping sees but a comparison of whole lines would not write alike
    places = {c: F.col(c) + F.lit(0.0) for c in ("lat", "lon")}
    lines = registry.select(*_s(scope), *REGISTRY_LINE_COLUMNS).withColumns(places)
    return without_overlaps(with_month_periods(lines).where(~is_empty_period()), [*_s(scope), "tin"])


def conflicting_same_date_rows(dedup: DataFrame, scope: Scope = ()) -> DataFrame:
    """(tin, start_date, end_date) filed with two or more different contents."""
    return (
        dedup.groupBy(*_s(scope), "tin", "start_date", "end_date")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


# ---------------------------------------------------------------- keys and locations


def org_key(tin: Column) -> Column:
    return surrogate_key("org_sk", tin)


def with_location_key(df: DataFrame, out: str = "geo_sk") -> DataFrame:
    """Adds geo_sk of the seven location columns. Coordinates enter as their shortest text and
    NULLs after the region are written '__null__'; the parts are joined with no separator."""

    def part(c: Column) -> Column:
        return F.coalesce(c, F.lit(NULL_PART))

    texts = with_float_text(df, {"_lat_text": "lat", "_lon_text": "lon"})
    key = surrogate_key(
        "geo_sk",
        F.col("region"),
        *[part(F.col(c)) for c in ("area", "settlement", "settlement_type", "oktmo")],
        part(F.col("_lat_text")),
        part(F.col("_lon_text")),
    )
    return texts.withColumn(out, key).drop("_lat_text", "_lon_text")


def dim_organizations(registry: DataFrame, finance: DataFrame, headcount: DataFrame, scope: Scope = ()) -> DataFrame:
    """Every tin of the three typed current batches, before any cleaning, with org_sk."""
    cols = [*_s(scope), "tin"]
    tins = registry.select(*cols).unionByName(finance.select(*cols)).unionByName(headcount.select(*cols)).distinct()
    return tins.select(*_s(scope), org_key(F.col("tin")).alias("org_sk"), "tin", load_ts())


def distinct_locations(registry: DataFrame, scope: Scope = ()) -> DataFrame:
    return registry.select(*_s(scope), *LOCATION_COLUMNS).distinct()


def dim_regions(registry: DataFrame, scope: Scope = ()) -> DataFrame:
    """Every distinct location of the typed current registry batch, with geo_sk.

    A collision (two locations with one geo_sk) is reported by `location_key_collisions` and
    fails the build in `check_dim_regions`."""
    return with_location_key(distinct_locations(registry, scope)).select(
        *_s(scope), "geo_sk", *LOCATION_COLUMNS, load_ts()
    )


def location_key_collisions(registry: DataFrame, scope: Scope = ()) -> DataFrame:
    """geo_sk values shared by two or more distinct locations."""
    return (
        with_location_key(distinct_locations(registry, scope))
        .groupBy(*_s(scope), "geo_sk")
        .agg(F.count(F.lit(1)).alias("tuples"))
        .where(F.col("tuples") >= 2)
    )


# ---------------------------------------------------------------- histories


def _history(clean: DataFrame, scope: Scope, attrs: list[str], key_name: str) -> DataFrame:
    keys = [*_s(scope), "tin"]
    runs = coalesce_periods(clean.select(*keys, *attrs, "start_dt", "end_dt"), keys, attrs)
    org_sk = org_key(F.col("tin"))
    return runs.select(
        *_s(scope),
        surrogate_key(key_name, org_sk, date_text(F.col("start_dt"))).alias(key_name),
        org_sk.alias("org_sk"),
        *attrs,
        "start_dt",
        "end_dt",
        load_ts(),
    )


def dim_org_base(clean: DataFrame, scope: Scope = ()) -> DataFrame:
    """History of registration number, name and short name."""
    return _history(clean, scope, ["reg_number", "org_name", "org_short_name"], "org_base_sk")


def dim_org_activity(clean: DataFrame, scope: Scope = ()) -> DataFrame:
    """History of the full main industry code."""
    return _history(clean, scope, ["activity_code_main"], "org_activity_sk")


def dim_org_cat(clean: DataFrame, scope: Scope = ()) -> DataFrame:
    """History of the size category."""
    return _history(clean, scope, ["category"], "org_cat_sk")


def dim_org_geo(clean: DataFrame, scope: Scope = ()) -> DataFrame:
    """History of the location key; NULL location parts compare equal through '__null__'."""
    return _history(with_location_key(clean), scope, ["geo_sk"], "org_geo_sk")


# ---------------------------------------------------------------- facts


def deduplicated_finance(finance: DataFrame, scope: Scope = ()) -> DataFrame:
    return finance.groupBy(*_s(scope), "tin", "year", "revenue", "expenditure").agg(
        F.count(F.lit(1)).alias("copies")
    )


def deduplicated_headcount(headcount: DataFrame, scope: Scope = ()) -> DataFrame:
    return headcount.groupBy(*_s(scope), "tin", "year", "employees_count").agg(F.count(F.lit(1)).alias("copies"))


def _conflicts(dedup: DataFrame, scope: Scope) -> DataFrame:
    return dedup.groupBy(*_s(scope), "tin", "year").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)


def finance_conflicts(dedup: DataFrame, scope: Scope = ()) -> DataFrame:
    return _conflicts(dedup, scope)


def headcount_conflicts(dedup: DataFrame, scope: Scope = ()) -> DataFrame:
    return _conflicts(dedup, scope)


def _one_value(name: str) -> Column:
    """Whether a group has one value in a column; NULL is a value of its own."""
    missing = F.col(name).isNull()
    return F.min(name).eqNullSafe(F.max(name)) & (F.bool_or(missing) == F.bool_and(missing))


def _fact(lines: DataFrame, scope: Scope, values: list[str], key_name: str) -> DataFrame:
    """The organisation-years whose lines all have the same values. One grouping finds copies and disputes alike."""
    undisputed = reduce(lambda a, b: a & b, [_one_value(v) for v in values])
    years = lines.groupBy(*_s(scope), "tin", "year").agg(undisputed.alias("_undisputed"), *[F.min(v).alias(v) for v in values])
    return years.where("_undisputed").select(
        *_s(scope),
        surrogate_key(key_name, F.col("tin"), F.col("year").cast("string")).alias(key_name),
        org_key(F.col("tin")).alias("org_sk"),
        "year",
        *values,
        load_ts(),
    )


def fct_org_finance(finance: DataFrame, scope: Scope = ()) -> DataFrame:
    """Undisputed revenue and expenditure per organisation-year; disputed years are dropped."""
    # -0.0 and 0.0 are one amount, written as 0.0
    amounts = {c: F.col(c) + F.lit(0.0) for c in ("revenue", "expenditure")}
    return _fact(finance.withColumns(amounts), scope, list(amounts), "org_fin_sk")


def fct_org_employees(headcount: DataFrame, scope: Scope = ()) -> DataFrame:
    """Undisputed headcount per organisation-year; {NULL, 4} is a dispute, {NULL, NULL} is not."""
    return _fact(headcount, scope, ["employees_count"], "org_empl_sk")
