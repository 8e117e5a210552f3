"""Operators on effective-dated periods.

A period is a half-open `[start_dt, end_dt)` of whole months. `keys` names the entity columns a
period belongs to (for example `tin`, or a snapshot column followed by `tin`).

Scale notes. One entity may hold a large share of all lines (a placeholder taxpayer number does),
so no operator here runs a window over an entity's raw lines. Windows run over groups of equal dates,
whose number per entity is bounded by the pairs of months, or over periods that no longer overlap, of
which an entity has at most one per start month. Overlaps are counted from start and end histograms
per (entity, date), and the counts are joined back on (entity, start, end).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_bounds(start: Column, end: Column) -> tuple[Column, Column]:
    """First day of the start's month and first day of the month after the end's month."""
    return F.trunc(start, "month"), F.add_months(F.trunc(end, "month"), 1)


def with_month_periods(df: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Adds `start_dt` and the exclusive `end_dt`, widened to whole months (nothing is dropped)."""
    s, e = month_bounds(F.col(start), F.col(end))
    return df.withColumns({"start_dt": s, "end_dt": e})


def is_empty_period(start: str = "start_dt", end: str = "end_dt") -> Column:
    return ~(F.col(start) < F.col(end))


def with_overlap_counts(
    periods: DataFrame, keys: Sequence[str], start: str = "start_dt", end: str = "end_dt"
) -> DataFrame:
    """Adds `overlaps`: how many other periods of the same entity intersect each period.

    x and y overlap when x.start < y.end and y.start < x.end; touching periods do not. For a
    non-empty x, overlaps(x) = #{y: y.start < x.end} - #{y: y.end <= x.start} - 1, because every
    y ending by x.start also starts before x.end. Both counts are running sums over the entity's
    distinct dates. Periods must be non-empty.
    """
    keys = list(keys)
    intervals = periods.groupBy(*keys, start, end).agg(F.count(F.lit(1)).alias("_m"))
    zero = F.lit(0).cast("long")
    events = (
        intervals.select(*keys, F.col(start).alias("_d"), F.col("_m").alias("_ns"), zero.alias("_ne"))
        .unionByName(intervals.select(*keys, F.col(end).alias("_d"), zero.alias("_ns"), F.col("_m").alias("_ne")))
        .groupBy(*keys, "_d")
        .agg(F.sum("_ns").alias("_ns"), F.sum("_ne").alias("_ne"))
    )
    upto = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = events.select(
        *keys,
        "_d",
        (F.sum("_ns").over(upto) - F.col("_ns")).alias("_starts_before"),
        F.sum("_ne").over(upto).alias("_ends_upto"),
    )
    counted = (
        intervals.join(marks.select(*keys, F.col("_d").alias(end), "_starts_before"), [*keys, end])
        .join(marks.select(*keys, F.col("_d").alias(start), "_ends_upto"), [*keys, start])
        .select(*keys, start, end, (F.col("_starts_before") - F.col("_ends_upto") - 1).alias("overlaps"))
    )
    return periods.join(counted, [*keys, start, end]).select(*periods.columns, "overlaps")


def without_overlaps(
    periods: DataFrame, keys: Sequence[str], start: str = "start_dt", end: str = "end_dt"
) -> DataFrame:
    """The periods that intersect no other period of their entity. Copies of a row count as one row; keys are not NULL.

    Rows with equal dates overlap each other, so of a group by (entity, start, end) something can stay only if
    its least and greatest row are equal. Whole rows are shuffled for this grouping alone. Which dates stand alone
    is found from the dates: one entity has no more of them than pairs of months, however many lines it
    holds, so the window is safe for a hot entity. In the order of starts a period stands alone if all
    before it have ended and the next one hasn't begun.
    """
    keys = list(keys)
    others = [c for c in periods.columns if c not in (*keys, start, end)]
    line = F.struct(*others)
    groups = periods.groupBy(*keys, start, end).agg(F.min(line).alias("_line"), F.max(line).alias("_last"))
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    ended = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.lead(start).over(in_order)
    apart = F.coalesce(ended <= F.col(start), F.lit(True)) & F.coalesce(begins >= F.col(end), F.lit(True))
    alone = periods.select(*keys, start, end).distinct().withColumn("_apart", apart).where("_apart").drop("_apart")
    single = groups.where(F.col("_line").eqNullSafe(F.col("_last")))
    return single.join(alone, [*keys, start, end], "left_semi").select(
        *[F.col("_line")[c].alias(c) if c in others else F.col(c) for c in periods.columns]
    )


def coalesce_periods(
    periods: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    start: str = "start_dt",
    end: str = "end_dt",
) -> DataFrame:
    """Merges touching periods with equal attributes (gaps and islands).

    Periods of one entity must not overlap. A period continues the previous run when it starts
    where the previous one ends and every attribute equals the previous one's; a NULL equals
    nothing, so it always starts a run. One row per run: keys, attributes, first start, last end.

    Only the first period of each run is kept. The run ends where the period before the next run's first one does,
    so the order of starts is all that is needed, and nothing is grouped.
    """
    keys, attrs = list(keys), list(attrs)
    w = Window.partitionBy(*keys).orderBy(start)
    same = reduce(lambda a, b: a & b, [F.col(a) == F.lag(a).over(w) for a in attrs], F.col(start) == F.lag(end).over(w))
    marked = periods.select(
        *keys,
        *attrs,
        start,
        F.coalesce(same, F.lit(False)).alias("_goes_on"),
        F.lag(end).over(w).alias("_end_before"),
        F.max(end).over(Window.partitionBy(*keys)).alias("_last_end"),
    )
    firsts = marked.where(~F.col("_goes_on"))
    return firsts.select(*keys, *attrs, start, F.coalesce(F.lead("_end_before").over(w), F.col("_last_end")).alias(end))


def extend_edges_to_year(
    periods: DataFrame, keys: Sequence[str], start: str = "start_dt", end: str = "end_dt"
) -> DataFrame:
    """Moves each entity's earliest start back to 1 January and its latest end forward to the
    1 January after the year of (end - 1 day). Inner edges stay. Periods must not overlap."""
    w = Window.partitionBy(*keys)
    first = F.col(start) == F.min(start).over(w)
    last = F.col(end) == F.max(end).over(w)
    return periods.withColumns(
        {
            start: F.when(first, F.trunc(F.col(start), "year")).otherwise(F.col(start)),
            end: F.when(last, F.add_months(F.trunc(F.date_sub(F.col(end), 1), "year"), 12)).otherwise(F.col(end)),
        }
    )


def whole_years(
    periods: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    min_year: Column,
    max_year: Column,
    start: str = "start_dt",
    end: str = "end_dt",
) -> DataFrame:
    """One row per (keys, year) for each calendar year a period contains entirely, within
    [min_year, max_year]. Y belongs to a period when start <= Y-01-01 and end >= (Y+1)-01-01.

    The years are generated per period, so the work is proportional to the output; no range join
    against a calendar is needed."""
    first_full = F.year(start) + F.when(F.col(start) == F.trunc(F.col(start), "year"), 0).otherwise(1)
    last_full = F.year(end) - 1
    # greatest and least skip NULLs, so NULL bounds are tested first: they give no years
    known = min_year.isNotNull() & max_year.isNotNull()
    lo = F.when(known, F.greatest(first_full, min_year))
    hi = F.when(known, F.least(last_full, max_year))
    return (
        periods.select(*keys, *values, lo.alias("_lo"), hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("year"), *values)
    )
