"""A small hand-made warehouse whose every result was worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epochal.operators.validation import type_lines
from epochal.plans.model import ProfileModel, WarehouseModel
from epochal.sources.feeds import FINANCE, HEADCOUNT, REGISTRY

DEFAULTS = dict(
    reg_number="R", category="1", org_name="N", org_short_name="S", activity_code_main="01.11",
    region="North", area=None, settlement="X", settlement_type=None, oktmo=None, lat=None, lon=None,
    address_raw="a",
)

REGISTRY_LINES = [
    ("A", "2019-03-10", "2020-06-20", {}),
    ("A", "2019-03-10", "2020-06-20", {"address_raw": "b"}),
    ("A", "2020-07-10", "2021-05-20", {}),
    ("B", "2019-01-10", "2020-06-20", {}),
    ("B", "2020-07-10", "2021-11-20", {"category": "2"}),
    ("C", "2019-05-10", "2020-12-20", {}),
    ("D", "2019-01-10", "2020-03-15", {}),
    ("D", "2020-03-16", "2021-02-20", {}),
    ("D", "2022-02-10", "2022-08-20", {}),
    ("E", "2019-01-10", "2019-06-20", {"org_short_name": None}),
    ("E", "2019-07-10", "2019-10-20", {"org_short_name": None, "activity_code_main": "01.13", "settlement": "Y"}),
    ("F", "2019-02-10", "2019-08-20", {}),
    ("F", "2021-03-10", "2023-04-20", {}),
    ("G", "2020-05-20", "2020-05-10", {}),
    ("G", "2021-05-10", "2021-03-20", {}),
]

FINANCE_LINES = [("A", "2019", "100", "60"), ("A", "2019", "100", "60"), ("A", "2020", "110", "70"),
                 ("A", "2020", "111", "70"), ("B", "2020", "50", "20"), ("C", "2021", "5", "1"), ("H", "2022", "9", "9")]
HEADCOUNT_LINES = [("A", "2019", "3"), ("A", "2020", None), ("A", "2020", None), ("B", "2020", None),
                   ("B", "2020", "4"), ("C", "2019", "7")]

BATCH = dt.date(2025, 1, 15)


def _registry(spark):
    rows = []
    for tin, start, end, over in REGISTRY_LINES:
        cells = {**DEFAULTS, **over, "tin": tin, "start_date": start, "end_date": end}
        rows.append((BATCH, *[cells[n] for n in REGISTRY.names]))
    return type_lines(spark.createDataFrame(rows, REGISTRY.raw_schema()), REGISTRY)


@pytest.fixture(scope="module")
def golden(spark):
    finance = type_lines(spark.createDataFrame([(BATCH, *r) for r in FINANCE_LINES], FINANCE.raw_schema()), FINANCE)
    headcount = type_lines(spark.createDataFrame([(BATCH, *r) for r in HEADCOUNT_LINES], HEADCOUNT.raw_schema()), HEADCOUNT)
    w = WarehouseModel(_registry(spark), finance, headcount)
    return w, ProfileModel.from_warehouse(w)


def test_row_counts(golden):
    w, p = golden
    counts = {n: getattr(w, n).count() for n in
              ["dim_organizations", "dim_regions", "dim_org_base", "dim_org_activity", "dim_org_cat", "dim_org_geo",
               "fct_org_finance", "fct_org_employees"]}
    assert counts == {"dim_organizations": 8, "dim_regions": 2, "dim_org_base": 9, "dim_org_activity": 9,
                      "dim_org_cat": 9, "dim_org_geo": 9, "fct_org_finance": 4, "fct_org_employees": 3}
    assert p.org_year_profile.count() == 16
    assert [tuple(r) for r in p.fact_year_bounds.collect()] == [(2019, 2022)]


def test_base_periods(golden):
    w, _ = golden
    orgs = {r.org_sk: r.tin for r in w.dim_organizations.collect()}
    got = sorted((orgs[r.org_sk], str(r.start_dt)[:7], str(r.end_dt)[:7]) for r in w.dim_org_base.collect())
    assert got == sorted([
        ("A", "2019-03", "2021-06"), ("B", "2019-01", "2021-12"), ("C", "2019-05", "2021-01"),
        ("D", "2022-02", "2022-09"), ("E", "2019-01", "2019-07"), ("E", "2019-07", "2019-11"),
        ("F", "2019-02", "2019-09"), ("F", "2021-03", "2023-05"), ("G", "2020-05", "2020-06"),
    ])


def test_mart(golden):
    _, p = golden
    got = sorted(tuple(r) for r in p.yearly_smb_metrics.select(
        "year", "category", "region", "main_okved_class", "organizations_count", "revenue_sum",
        "expenditure_sum", "employees_count_sum").collect())
    want = sorted([
        (2019, -1, "UNKOWN", "UNKOWN", 1, None, None, None),
        (2019, 1, "North", "01", 4, 100.0, 60.0, 10),
        (2020, -1, "North", "01", 1, 50.0, 20.0, None),
        (2020, -1, "UNKOWN", "UNKOWN", 1, None, None, None),
        (2020, 1, "North", "01", 3, None, None, None),
        (2021, -1, "UNKOWN", "UNKOWN", 2, 5.0, 1.0, None),
        (2021, 1, "North", "01", 1, None, None, None),
        (2021, 2, "North", "01", 1, None, None, None),
        (2022, 1, "North", "01", 2, None, None, None),
    ])
    assert got == want


def test_plan_has_no_python_udf_and_no_cartesian_product(golden):
    _, p = golden
    plan = p.yearly_smb_metrics._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_windows_are_partitioned(golden):
    w, _ = golden
    plan = w.dim_org_base._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_row_order_and_partition_count_do_not_matter(spark, golden):
    _, p = golden
    base = sorted(tuple(r) for r in p.org_year_profile.collect())
    reg = _registry(spark).repartition(7).orderBy(F.rand(3))
    w2 = WarehouseModel(reg, golden[0].finance.repartition(3), golden[0].headcount.coalesce(1))
    again = sorted(tuple(r) for r in ProfileModel.from_warehouse(w2).org_year_profile.collect())
    assert base == again
