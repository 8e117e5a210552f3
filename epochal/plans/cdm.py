"""The organisation-by-year profile and the yearly mart.

The registry decides which organisations appear and the facts decide which years: each
organisation gets a row for every year its base history spans, inside the global range of
reporting years of the cleaned facts. An attribute belongs to a year only when one value held
for the whole calendar year; the history's outer edges count as whole years.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.operators.periods import coalesce_periods, extend_edges_to_year, whole_years

Scope = Sequence[str]

# Values written where a whole-year attribute is unknown; the spelling is part of the mart's key.
UNKNOWN_CATEGORY = -1
UNKNOWN_TEXT = "UNKOWN"


def _s(scope: Scope) -> list[str]:
    return list(scope)


def fact_year_bounds(finance: DataFrame, headcount: DataFrame, scope: Scope = ()) -> DataFrame:
    """min_year and max_year over both cleaned facts; one row (NULLs when both are empty)."""
    years = finance.select(*_s(scope), "year").unionByName(headcount.select(*_s(scope), "year"))
    grouped = years.groupBy(*_s(scope)) if scope else years
    return grouped.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def with_bounds(df: DataFrame, bounds: DataFrame, scope: Scope = ()) -> DataFrame:
    """Adds `_min_year` and `_max_year`.

    Without a scope the bounds are one row and enter as scalar subqueries (evaluated once, no
    join). With a scope they are one row per scope value, a number the caller knows, and are
    broadcast into an equi-join."""
    if not scope:
        return df.withColumns(
            {"_min_year": bounds.select("min_year").scalar(), "_max_year": bounds.select("max_year").scalar()}
        )
    small = bounds.select(*_s(scope), F.col("min_year").alias("_min_year"), F.col("max_year").alias("_max_year"))
    return df.join(F.broadcast(small), _s(scope), "inner")


def year_calendar(bounds: DataFrame, scope: Scope = ()) -> DataFrame:
    """Every year from min_year to max_year; no rows for NULL bounds."""
    ok = F.col("min_year").isNotNull() & F.col("max_year").isNotNull() & (F.col("min_year") <= F.col("max_year"))
    return bounds.where(ok).select(*_s(scope), F.explode(F.sequence("min_year", "max_year")).alias("year"))


def org_year_spans(base: DataFrame, scope: Scope = ()) -> DataFrame:
    """Year of each organisation's earliest start and of its latest (exclusive) end."""
    return base.groupBy(*_s(scope), "org_sk").agg(
        F.year(F.min("start_dt")).alias("start_year"), F.year(F.max("end_dt")).alias("end_year")
    )


def org_year_spine(spans: DataFrame, bounds: DataFrame, scope: Scope = ()) -> DataFrame:
    """One row per organisation and spanned year inside the fact year range (gaps included)."""
    b = with_bounds(spans, bounds, scope)
    known = F.col("_min_year").isNotNull() & F.col("_max_year").isNotNull()
    lo = F.when(known, F.greatest("start_year", "_min_year"))
    hi = F.when(known, F.least("end_year", "_max_year"))
    return (
        b.select(*_s(scope), "org_sk", lo.alias("_lo"), hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select(*_s(scope), "org_sk", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    )


def _by_year(periods: DataFrame, bounds: DataFrame, scope: Scope, value: str) -> DataFrame:
    keys = [*_s(scope), "org_sk"]
    extended = extend_edges_to_year(periods.select(*keys, value, "start_dt", "end_dt"), keys)
    b = with_bounds(extended, bounds, scope)
    return whole_years(b, keys, [value], F.col("_min_year"), F.col("_max_year"))


def category_periods_extended(cat: DataFrame, scope: Scope = ()) -> DataFrame:
    keys = [*_s(scope), "org_sk"]
    return extend_edges_to_year(cat.select(*keys, "category", "start_dt", "end_dt"), keys)


def category_by_year(cat: DataFrame, bounds: DataFrame, scope: Scope = ()) -> DataFrame:
    """The category held for each whole calendar year."""
    return _by_year(cat, bounds, scope, "category")


def region_history(geo: DataFrame, regions: DataFrame, scope: Scope = ()) -> DataFrame:
    """Region periods; a move inside one region is no change.

    The region lookup is an equi-join on geo_sk; adaptive execution broadcasts the location
    dimension when its measured size allows and shuffles otherwise."""
    keys = [*_s(scope), "org_sk"]
    lookup = regions.select(*_s(scope), "geo_sk", "region")
    located = geo.select(*keys, "geo_sk", "start_dt", "end_dt").join(lookup, [*_s(scope), "geo_sk"], "left")
    return coalesce_periods(located.drop("geo_sk"), keys, ["region"]).select(*keys, "region", "start_dt", "end_dt")


def region_by_year(history: DataFrame, bounds: DataFrame, scope: Scope = ()) -> DataFrame:
    return _by_year(history, bounds, scope, "region")


def activity_class_history(activity: DataFrame, scope: Scope = ()) -> DataFrame:
    """Industry class periods (code up to the first '.'); a new code in one class is no change."""
    keys = [*_s(scope), "org_sk"]
    classed = activity.select(
        *keys, F.substring_index("activity_code_main", ".", 1).alias("main_okved_class"), "start_dt", "end_dt"
    )
    return coalesce_periods(classed, keys, ["main_okved_class"]).select(
        *keys, "main_okved_class", "start_dt", "end_dt"
    )


def activity_class_by_year(history: DataFrame, bounds: DataFrame, scope: Scope = ()) -> DataFrame:
    return _by_year(history, bounds, scope, "main_okved_class")


def org_year_profile(
    spine: DataFrame,
    category_years: DataFrame,
    region_years: DataFrame,
    class_years: DataFrame,
    finance: DataFrame,
    headcount: DataFrame,
    scope: Scope = (),
) -> DataFrame:
    """Spine with the three whole-year attributes and the two facts of each year.

    An organisation has at most one value a year of each. So all of them are laid under each other and
    grouped once, which takes one sort where joining them would take several for each. All are dealt out by
    organisation already, and stay so."""
    keys = [*_s(scope), "org_sk"]
    sources = [
        (category_years, ["category"]),
        (region_years, ["region"]),
        (class_years, ["main_okved_class"]),
        (finance, ["revenue", "expenditure"]),
        (headcount, ["employees_count"]),
    ]
    types = {v: years.schema[v].dataType for years, values in sources for v in values}

    def rows(years: DataFrame, own: Sequence[str], in_spine: bool = False) -> DataFrame:
        values = [F.col(v) if v in own else F.lit(None).cast(t).alias(v) for v, t in types.items()]
        return years.repartition(*keys).select(*keys, "year", F.lit(in_spine).alias("_in_spine"), *values)

    laid = reduce(DataFrame.union, [rows(years, own) for years, own in sources], rows(spine, [], True))
    found = laid.groupBy(*keys, "year").agg(F.bool_or("_in_spine").alias("_in_spine"), *[F.max(v).alias(v) for v in types])
    return found.where("_in_spine").select(
        *keys,
        "year",
        F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"),
        F.coalesce("region", F.lit(UNKNOWN_TEXT)).alias("region"),
        F.coalesce("main_okved_class", F.lit(UNKNOWN_TEXT)).alias("main_okved_class"),
        "revenue",
        "expenditure",
        "employees_count",
    )


def yearly_smb_metrics(profile: DataFrame, scope: Scope = ()) -> DataFrame:
    """Row count and NULL-skipping sums by year, category, region and class."""
    return profile.groupBy(*_s(scope), "year", "category", "region", "main_okved_class").agg(
        F.count(F.lit(1)).alias("organizations_count"),
        F.sum("revenue").alias("revenue_sum"),
        F.sum("expenditure").alias("expenditure_sum"),
        F.sum("employees_count").cast("long").alias("employees_count_sum"),
    )


def profile_sentinel_counts(profile: DataFrame, scope: Scope = ()) -> DataFrame:
    unknown_cat = F.col("category") == UNKNOWN_CATEGORY
    unknown_region = F.col("region") == UNKNOWN_TEXT
    unknown_class = F.col("main_okved_class") == UNKNOWN_TEXT
    return profile.groupBy(*_s(scope), "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unknown_cat).alias("unknown_category"),
        F.count_if(unknown_region).alias("unknown_region"),
        F.count_if(unknown_class).alias("unknown_class"),
        F.count_if(unknown_cat & unknown_region & unknown_class).alias("all_unknown"),
    )
