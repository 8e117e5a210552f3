"""What is shuffled to build and check large tables, and that it gives the right rows."""

import re

import pytest
from pyspark.sql import functions as F

from epochal.operators.periods import coalesce_periods, without_overlaps
from epochal.operators.validation import key_holds
from epochal.plans.cdm import org_year_profile
from epochal.plans.dds import fct_org_employees, fct_org_finance, org_key
from epochal.plans.incremental import _only
from epochal.plans.model import ProfileModel


@pytest.fixture
def as_if_large(spark):
    """No table is small enough to be sent whole to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _exchanges(df) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\(.*?), \d+\)", df._jdf.queryExecution().executedPlan().toString())


def test_keys_are_checked_in_full_only_if_hashes_agree(spark):
    keys = lambda rows: spark.createDataFrame(rows, "k string, n int")
    assert key_holds(keys([("a", 1), ("a", 2), ("b", 1)]), ["k", "n"]) and key_holds(keys([]), ["k"])
    assert not key_holds(keys([("a", 1), ("a", 1)]), ["k", "n"]) and not key_holds(keys([("a", None)]), ["k", "n"])


def test_whole_lines_are_shuffled_once_to_remove_overlaps(spark, as_if_large):
    rows = [("a", 1, 3, "x"), ("a", 1, 3, "x"), ("a", 3, 4, "y"), ("b", 1, 3, "x"), ("b", 1, 3, "y"), ("c", 1, 5, "x"), ("c", 2, 3, "y"), ("c", 5, 6, None)]
    periods = spark.createDataFrame(rows, "tin string, start_dt int, end_dt int, name string").repartition(3)
    out = without_overlaps(periods, ["tin"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, out.collect()), key=str) == [("a", 1, 3, "x"), ("a", 3, 4, "y"), ("c", 5, 6, None)]
    assert len([1 for part in plan.split("Exchange ")[1:] if "_line" in part.split("\n")[0] or "min(" in part.split("\n")[1]]) == 1


def test_the_profile_is_joined_by_organisation_alone(spark, as_if_large):
    years = lambda rows, columns: spark.createDataFrame(rows, f"org_sk string, year int, {columns}")
    out = org_year_profile(
        spark.createDataFrame([("a", 2020), ("a", 2021), ("b", 2021)], "org_sk string, year int"),
        years([("a", 2020, 1)], "category int"), years([("a", 2021, "r")], "region string"), years([], "main_okved_class string"),
        years([("a", 2021, 1.5, None), ("c", 2020, 1.0, 1.0)], "revenue double, expenditure double"), years([("b", 2021, 7)], "employees_count int"),
    )
    assert sorted(map(tuple, out.collect())) == [
        ("a", 2020, 1, "UNKOWN", "UNKOWN", None, None, None), ("a", 2021, -1, "r", "UNKOWN", 1.5, None, None), ("b", 2021, -1, "UNKOWN", "UNKOWN", None, None, 7),
    ]
    assert not [e for e in _exchanges(out) if "year" in e]
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Sort [") == 1 and "Join" not in plan


def test_runs_of_periods_take_one_sort(spark, as_if_large):
    rows = [("a", 1, 2, "x"), ("a", 2, 4, "x"), ("a", 4, 5, "y"), ("a", 6, 7, "y"), ("a", 7, 8, None), ("a", 8, 9, None), ("b", 9, 10, "y"), ("b", 10, 12, "y")]
    periods = spark.createDataFrame(rows, "tin string, start_dt int, end_dt int, name string").repartition(3)
    out = coalesce_periods(periods, ["tin"], ["name"])
    assert sorted(map(tuple, out.select("tin", "start_dt", "end_dt", "name").collect()), key=str) == [
        ("a", 1, 4, "x"), ("a", 4, 5, "y"), ("a", 6, 7, "y"), ("a", 7, 8, None), ("a", 8, 9, None), ("b", 9, 12, "y"),
    ]
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_lines_of_chosen_organisations_can_be_spread_anew(spark, as_if_large):
    lines = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "tin string, start int")
    out = _only(lines, spark.createDataFrame([("a",)], "tin string")).groupBy("tin", "start").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, out.collect())) == [("a", 1, 1), ("a", 2, 1)]
    assert any("start" in e for e in _exchanges(out))


def test_facts_are_shuffled_once_and_disputes_dropped(spark, as_if_large):
    lines = [("a", 1, 5.0, 0.0), ("a", 1, 5.0, -0.0), ("a", 2, 5.0, 1.0), ("a", 2, 5.0, 2.0), ("b", 1, None, 1.0), ("b", 2, None, 1.0), ("b", 2, 3.0, 1.0)]
    finance = fct_org_finance(spark.createDataFrame(lines, "tin string, year int, revenue double, expenditure double"))
    assert len(_exchanges(finance)) == 1
    assert sorted(map(str, finance.select("year", "revenue", "expenditure").collect())) == [
        "Row(year=1, revenue=5.0, expenditure=0.0)", "Row(year=1, revenue=None, expenditure=1.0)",
    ]
    counts = fct_org_employees(spark.createDataFrame([("a", 1, None), ("a", 1, None), ("a", 2, None), ("a", 2, 4)], "tin string, year int, employees_count int"))
    assert len(_exchanges(counts)) == 1
    assert [tuple(r) for r in counts.select("year", "employees_count").collect()] == [(1, None)]


def test_packed_keys_are_shuffled_for_the_profile(spark, as_if_large):
    org, day = org_key(F.col("tin")).alias("org_sk"), lambda c: F.col(c).cast("date").alias(c)
    periods = spark.createDataFrame([("a", "2020-01-01", "2022-01-01")], "tin string, start_dt string, end_dt string").select(org, day("start_dt"), day("end_dt"))
    facts = spark.createDataFrame([("a", 2021)], "tin string, year int").select(org, "year")
    tables = {
        "dim_org_base": periods,
        "dim_org_cat": periods.withColumn("category", F.lit(2)),
        "dim_org_geo": periods.withColumn("geo_sk", F.lit("g")),
        "dim_org_activity": periods.withColumn("activity_code_main", F.lit("47.1")),
        "dim_regions": spark.createDataFrame([("g", "north")], "geo_sk string, region string"),
        "fct_org_finance": facts.withColumns({"revenue": F.lit(1.0), "expenditure": F.lit(2.0)}),
        "fct_org_employees": facts.withColumn("employees_count", F.lit(3)),
    }
    profile = ProfileModel(tables).org_year_profile
    key = spark.createDataFrame([("a",)], "tin string").select(org).first()[0]
    assert [tuple(r) for r in profile.collect()] == [(key, 2021, 2, "north", "47", 1.0, 2.0, 3)]
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unhex(translate(") >= 6
