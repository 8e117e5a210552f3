"""Reports on the warehouse: its histories at a date and between extracts, growth, peers, late and lost filings."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochal.plans.cdm import UNKNOWN_TEXT
from epochal.plans.model import WarehouseModel
from epochal.session import materialize

# What each history records besides its period.
HISTORIES = {
    "dim_org_base": ["reg_number", "org_name", "org_short_name"],
    "dim_org_activity": ["activity_code_main"],
    "dim_org_cat": ["category"],
    "dim_org_geo": ["geo_sk"],
}


# ---------------------------------------------------------------- histories


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The periods of a history that hold `day`: at most one per organisation."""
    return history.where((F.col("start_dt") <= F.lit(day)) & (F.lit(day) < F.col("end_dt")))


def organizations_as_of(tables, day: dt.date) -> DataFrame:
    """Every organisation active on `day`, with its names, category, industry code and location then.

    `tables` maps table names to dimension tables. Each history is cut to the day before the joins,
    which then meet one row per organisation on `org_sk`."""
    out = as_of(tables["dim_org_base"], day).select("org_sk", *HISTORIES["dim_org_base"])
    out = tables["dim_organizations"].select("org_sk", "tin").join(out, "org_sk")
    for name in ("dim_org_cat", "dim_org_activity", "dim_org_geo"):
        out = out.join(as_of(tables[name], day).select("org_sk", *HISTORIES[name]), "org_sk", "left")
    return out.join(tables["dim_regions"].drop("load_ts"), "geo_sk", "left").select(
        "org_sk", "tin", "reg_number", "org_name", "org_short_name", "category", "activity_code_main",
        "region", "area", "settlement", "settlement_type", "oktmo", "lat", "lon",
    )


def history_changes(w: WarehouseModel, batches: Sequence[dt.date]) -> DataFrame:
    """Rows of the four histories that appeared, changed or vanished from each batch to the next.

    `w` holds one copy of the warehouse per batch, told apart by its one scope column, and `batches` are their dates.
    Each history row is counted once as the earlier and once as the later side of a comparison, so one
    aggregation by organisation and start finds all differences, without an outer join."""
    (scope,) = w.scope
    following = dict(zip(batches, batches[1:]))
    rows = None
    for name, attributes in HISTORIES.items():
        part = getattr(w, name).select(
            scope, F.lit(name).alias("history"), "org_sk", "start_dt",
            F.struct("end_dt", F.array(*[F.col(a).cast("string") for a in attributes]).alias("attributes")).alias("row"),
        )
        rows = part if rows is None else rows.unionByName(part)
    if not following:
        pairs = F.array().cast("array<struct<from_batch: date, to_batch: date, later: boolean>>")
    else:
        side = lambda a, b, later: F.when(F.col(scope) == F.lit(b if later else a), F.struct(F.lit(a).alias("from_batch"), F.lit(b).alias("to_batch"), F.lit(later).alias("later")))
        pairs = F.array_compact(F.array(*[side(a, b, later) for a, b in following.items() for later in (False, True)]))
    sides = rows.select("history", "org_sk", "start_dt", "row", F.inline(pairs))
    both = sides.groupBy("from_batch", "to_batch", "history", "org_sk", "start_dt").agg(
        F.max(F.when(~F.col("later"), F.col("row"))).alias("before"), F.max(F.when(F.col("later"), F.col("row"))).alias("after")
    )
    change = F.when(F.col("before").isNull(), "appeared").when(F.col("after").isNull(), "vanished").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "from_batch", "to_batch", "history", "org_sk", "start_dt", change.alias("change"),
        F.col("before.end_dt").alias("end_before"), F.col("after.end_dt").alias("end_after"),
    )


def registration_survival(base: DataFrame, activity: DataFrame, until: dt.date) -> DataFrame:
    """By year of entry and industry class then: how many organisations are registered, paused or gone on
    1 January of each later year up to `until`. An organisation has at most one period a month, so its
    periods fit into one row."""
    periods = base.groupBy("org_sk").agg(F.min("start_dt").alias("start_dt"), F.collect_list(F.struct("start_dt", "end_dt")).alias("periods"))
    entered = periods.join(activity.select("org_sk", "start_dt", F.substring_index("activity_code_main", ".", 1).alias("main_okved_class")), ["org_sk", "start_dt"])
    cohort = F.year("start_dt")
    years = entered.where(cohort < until.year).select(
        cohort.alias("cohort"), "main_okved_class", "periods", F.explode(F.sequence(cohort + 1, F.lit(until.year))).alias("year")
    )
    day = F.make_date("year", F.lit(1), F.lit(1))
    held = F.exists("periods", lambda p: (p["start_dt"] <= day) & (day < p["end_dt"]))
    later = F.exists("periods", lambda p: p["start_dt"] > day)
    return years.groupBy("cohort", "main_okved_class", "year").agg(
        F.count_if(held).alias("registered"), F.count_if(~held & later).alias("paused"), F.count_if(~held & ~later).alias("gone")
    )


def extract_completeness(registry: DataFrame, batches: Sequence[dt.date]) -> DataFrame:
    """Per batch, how many organisations it holds, came back or are new, and how many earlier ones it lacks.

    An organisation that is lacking though its last known lines have it registered on the batch's date
    speaks for a partial extract; one whose periods had ended may just be gone. `registry` holds the typed
    lines of `batches`. Lines are reduced to one row per organisation and batch before batches are compared."""
    last = registry.groupBy("tin", "batch_date").agg(F.max("end_date").alias("until"))
    seen = last.groupBy("tin").agg(F.sort_array(F.collect_list(F.struct("batch_date", "until")), asc=False).alias("seen"))
    dates = F.array(*[F.lit(d) for d in batches]).cast("array<date>")
    compared = seen.select("seen", F.explode(dates).alias("batch_date")).select(
        "batch_date",
        F.exists("seen", lambda s: s["batch_date"] == F.col("batch_date")).alias("here"),
        F.get(F.filter("seen", lambda s: s["batch_date"] < F.col("batch_date")), F.lit(0))["until"].alias("until"),
    )
    here, known, registered = F.col("here"), F.col("until").isNotNull(), F.col("until") >= F.col("batch_date")
    return compared.where(here | known).groupBy("batch_date").agg(
        F.count_if(here).alias("organizations"), F.count_if(here & known).alias("returning"), F.count_if(here & ~known).alias("new"),
        F.count_if(~here & registered).alias("missing_registered"), F.count_if(~here & ~registered).alias("missing_ended"),
    )


# ---------------------------------------------------------------- the profile from year to year


def with_previous_year(profile: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile rows whose organisation also has a row for the year before, with that row's `columns` as
    `<column>_before`. An organisation has one row a year, so the window is short."""
    by_year = Window.partitionBy("org_sk").orderBy("year")
    before = {f"{c}_before": F.lag(c).over(by_year) for c in ("year", *columns)}
    return profile.withColumns(before).where(F.col("year_before") == F.col("year") - 1).drop("year_before")


def category_transitions(profile: DataFrame) -> DataFrame:
    """How many organisations went from one size category to another, or stayed, per year."""
    pairs = with_previous_year(profile, ["category"])
    return pairs.groupBy("year", "category_before", "category").agg(F.count(F.lit(1)).alias("organizations_count"))


def like_for_like_growth(profile: DataFrame) -> DataFrame:
    """Revenue and headcount of each year and the year before, over organisations that reported both."""
    pairs = with_previous_year(profile, ["revenue", "employees_count"])
    money = F.col("revenue").isNotNull() & F.col("revenue_before").isNotNull()
    heads = F.col("employees_count").isNotNull() & F.col("employees_count_before").isNotNull()
    return pairs.where(money | heads).groupBy("year", "region", "main_okved_class").agg(
        F.count_if(money).alias("revenue_organizations"),
        F.sum(F.when(money, F.col("revenue_before"))).alias("revenue_before"),
        F.sum(F.when(money, F.col("revenue"))).alias("revenue_after"),
        F.count_if(heads).alias("headcount_organizations"),
        F.sum(F.when(heads, F.col("employees_count_before"))).alias("employees_before"),
        F.sum(F.when(heads, F.col("employees_count"))).alias("employees_after"),
    )


def revenue_rank_among_peers(profile: DataFrame) -> DataFrame:
    """Each organisation's revenue among those of the same year, region and class: rank and exact median.

    A few groups of peers hold much of the profile, so no window runs over a whole group. Rows are dealt
    out by ranges of (group, revenue); a row's place is its place within its range plus the group's
    rows in earlier ranges. Equal revenues are always in one range."""
    group = ["year", "region", "main_okved_class"]
    known = (F.col("region") != UNKNOWN_TEXT) & (F.col("main_okved_class") != UNKNOWN_TEXT) & F.col("revenue").isNotNull()
    rows = materialize(profile.where(known).select("org_sk", *group, "revenue"))
    dealt = materialize(rows.repartitionByRange(*group, F.desc("revenue")).withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(*group, "range").agg(F.count(F.lit(1)).alias("n"))
    ranges = ranges.select(*group, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy(*group)).alias("peers"))
    inside = Window.partitionBy(*group, "range").orderBy(F.desc("revenue"))
    placed = materialize(
        dealt.withColumns({"rank": F.rank().over(inside), "place": F.row_number().over(inside)}).join(ranges, [*group, "range"])
    )
    place = F.col("before") + F.col("place")
    middle = placed.where((place == F.floor((F.col("peers") + 1) / 2)) | (place == F.floor(F.col("peers") / 2) + 1))
    medians = middle.groupBy(*group).agg(F.avg("revenue").alias("median_revenue"))
    return placed.join(medians, group).select("org_sk", *group, "revenue", "peers", (F.col("before") + F.col("rank")).alias("revenue_rank"), "median_revenue")


# ---------------------------------------------------------------- filings


def late_filings(batches: DataFrame, feed: str, figures: Sequence[str]) -> DataFrame:
    """Per reporting year, filings that first came in a later batch than they could have.

    `batches` holds the typed lines of all accepted batches with their `batch_date`. Figures of a year are due
    from July of the next one. A filing is late if an earlier batch, in which its year was due, held any
    line of its organisation: extracts re-send only some organisations. Filings are counted per organisation,
    year and first batch before anything is joined, so a hot organisation has few rows by then."""
    first = batches.groupBy("tin", "year", *figures).agg(F.min("batch_date").alias("first"))
    counted = first.groupBy("tin", "year", "first").agg(F.count(F.lit(1)).alias("n"))
    seen = batches.groupBy("tin").agg(F.collect_set("batch_date").alias("batches"))
    month = lambda day: F.year(day).cast("long") * 12 + F.month(day)
    due = (F.col("year").cast("long") + 1) * 12 + 7
    late = F.exists("batches", lambda b: (b < F.col("first")) & (month(b) >= due))
    is_new = F.col("first") == F.min("first").over(Window.partitionBy("tin", "year"))
    rows = counted.withColumn("is_new", is_new).join(seen, "tin").withColumn("late", late)
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    return rows.groupBy(F.lit(feed).alias("feed"), "year").agg(
        F.sum("n").alias("filings"), count(F.col("late") & F.col("is_new")).alias("late_new"), count(F.col("late") & ~F.col("is_new")).alias("late_revised")
    )


def reconciled_facts(dedup: DataFrame, fact: DataFrame, profile: DataFrame, feed: str, measure: str) -> DataFrame:
    """What became of a feed's lines, per reporting year. `dedup` counts the copies of each distinct filing."""
    filed = dedup.groupBy("tin", "year").agg(F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("versions"))
    single = F.col("versions") == 1
    lines = filed.groupBy("year").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(~single, F.col("lines"))), F.lit(0)).alias("disputed_lines"),
        F.coalesce(F.sum(F.when(single, F.col("lines") - 1)), F.lit(0)).alias("repeated_lines"),
    )
    listed = profile.select("org_sk", "year", F.lit(True).alias("listed"))
    found = fact.join(listed, ["org_sk", "year"], "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    value = F.col(measure).cast("double")
    sums = found.groupBy("year").agg(
        F.count_if("listed").alias("profiled_facts"), F.count_if(~F.col("listed")).alias("unprofiled_facts"),
        F.sum(F.when(F.col("listed"), value)).alias("profiled_sum"), F.sum(F.when(~F.col("listed"), value)).alias("unprofiled_sum"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return lines.join(sums, "year", "left").select(
        F.lit(feed).alias("feed"), "year", "lines", "disputed_lines", "repeated_lines", zero("profiled_facts"), zero("unprofiled_facts"), "profiled_sum", "unprofiled_sum"
    )


# ---------------------------------------------------------------- names and numbers that went wrong


def region_name_variants(registry: DataFrame) -> DataFrame:
    """Region names of one batch that differ only by trailing spaces, case or Unicode form, with the commonest.

    Lines are counted per exact name first, so names are brought into one form once each."""

    @F.arrow_udf("string")
    def one_form(names: pa.Array) -> pa.Array:
        form = lambda name: unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).rstrip(" ")
        return pa.array([form(n) for n in names.to_pylist()], pa.string())

    names = registry.where(F.col("region") != "").groupBy("batch_date", "region").agg(F.count(F.lit(1)).alias("lines"))
    alike = Window.partitionBy("batch_date", "form")
    main = F.first("region").over(alike.orderBy(F.desc("lines"), "region"))
    return (
        names.withColumn("form", one_form("region"))
        .withColumns({"main_region": main, "variants": F.count(F.lit(1)).over(alike)})
        .where("variants > 1")
        .select("batch_date", "region", "main_region", "lines")
    )


def tins_missing_leading_zero(feeds: dict[str, DataFrame]) -> DataFrame:
    """Numbers of 9 or 11 digits, with the number they stand for and the lines that carry them.

    Short and full numbers meet in one aggregation on the full number, without a join."""
    short = F.col("tin").rlike(r"^([0-9]{9}|[0-9]{11})\z")
    lines = None
    for feed, raw in feeds.items():
        part = raw.select(F.lit(feed).alias("feed"), short.alias("short"), F.when(short, F.concat(F.lit("0"), "tin")).otherwise(F.col("tin")).alias("full_tin"))
        lines = part if lines is None else lines.unionByName(part)
    found = lines.groupBy("full_tin").agg(
        F.count_if("short").alias("n"), F.coalesce(F.bool_or(~F.col("short")), F.lit(False)).alias("full_tin_known"),
        *[F.count_if(F.col("short") & (F.col("feed") == f)).alias(f"{f}_lines") for f in feeds],
    )
    return found.where("n > 0").select(F.substring("full_tin", 2, 11).alias("tin"), "full_tin", "full_tin_known", *[f"{f}_lines" for f in feeds])


def recovered_tins(registry: DataFrame, placeholder: str = "0000000000") -> DataFrame:
    """Organisations that lines under the placeholder number may belong to, by name and address, case and spaces aside."""

    def plain(name: str) -> Column:
        text = F.lower(F.btrim(F.regexp_replace(name, " +", " "), F.lit(" ")))
        return F.when(text != "", text)

    keys = {"name": plain("org_name"), "address": plain("address_raw")}
    lost = registry.where(F.col("tin") == placeholder).groupBy("org_name", "address_raw").agg(F.count(F.lit(1)).alias("lines")).withColumns(keys)
    known = registry.where((F.col("tin") != placeholder) & (F.col("tin") != "")).select("tin", *[c.alias(n) for n, c in keys.items()])
    owners = known.dropna().distinct().groupBy("name", "address").agg(F.count(F.lit(1)).alias("candidates"), F.min("tin").alias("tin"))
    return lost.join(owners, ["name", "address"], "left").select(
        "org_name", "address_raw", "lines", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("tin")).alias("tin")
    )
