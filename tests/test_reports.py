"""Reports whose results are worked out by hand or by plain Python here. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from epochal import queries as q
from epochal.operators.validation import type_lines
from epochal.plans import reports
from epochal.plans.batches import load_feed_inputs
from epochal.plans.dds import org_key
from epochal.plans.model import WarehouseModel
from epochal.sources.feeds import FEEDS

JAN, JUL, NEXT, LATER = dt.date(2022, 1, 15), dt.date(2022, 7, 15), dt.date(2023, 1, 15), dt.date(2023, 7, 15)


def test_late_filings(spark):
    rows = [
        # organisation a files 2021 on time in July 2022, another version of it later, and 2020 late
        (JAN, "a", 2019, 1.0), (JUL, "a", 2021, 5.0), (NEXT, "a", 2021, 5.0), (NEXT, "a", 2021, 6.0), (NEXT, "a", 2020, 7.0), (NEXT, "a", 2020, 7.0),
        # b is first seen in 2023, so nothing tells that its figures could have come earlier
        (NEXT, "b", 2020, 1.0),
        # c was there in January 2022, when 2021 was not due yet
        (JAN, "c", 2018, 1.0), (JUL, "c", 2021, None), (LATER, "c", 2021, 3.0), (LATER, "c", 2022, 3.0),
    ]
    got = reports.late_filings(spark.createDataFrame(rows, "batch_date date, tin string, year int, revenue double"), "finance", ["revenue"])
    assert sorted(map(tuple, got.collect())) == [
        ("finance", 2018, 1, 0, 0), ("finance", 2019, 1, 0, 0), ("finance", 2020, 2, 1, 0), ("finance", 2021, 4, 0, 2), ("finance", 2022, 1, 0, 0),
    ]


def registry_line(batch, tin, start, end, **other):
    return {"batch_date": batch, "tin": tin, "start_date": start, "end_date": end, "org_name": "N", "category": "1", "activity_code_main": "47.1", "region": "R", "address_raw": "A"} | other


def test_history_changes(spark):
    lines = [
        registry_line(JAN, "same", "2020-01-01", "2020-12-31"), registry_line(JUL, "same", "2020-01-01", "2020-12-31"),
        registry_line(JAN, "gone", "2020-01-01", "2020-12-31"),
        registry_line(JUL, "new", "2020-01-01", "2020-12-31"),
        registry_line(JAN, "renamed", "2020-01-01", "2020-12-31", reg_number=None), registry_line(JUL, "renamed", "2020-01-01", "2020-12-31", reg_number="7"),
        registry_line(JAN, "longer", "2020-01-01", "2020-12-31"), registry_line(JUL, "longer", "2020-01-01", "2021-12-31"),
        registry_line(NEXT, "same", "2020-01-01", "2020-12-31"),
    ]
    spec = FEEDS["registry"]
    raw = spark.createDataFrame([tuple(line.get(f.name) for f in spec.raw_schema()) for line in lines], spec.raw_schema())
    w = WarehouseModel(type_lines(raw, spec), scope=["batch_date"])
    names = {r.org_sk: r.tin for r in w.registry.select("tin").distinct().withColumn("org_sk", org_key(F.col("tin"))).collect()}
    got = {(r.from_batch, r.history, names[r.org_sk], r.change, r.end_before, r.end_after) for r in reports.history_changes(w, [JAN, JUL, NEXT]).collect()}
    one, two = dt.date(2021, 1, 1), dt.date(2022, 1, 1)
    first = {(JAN, h, t, c, a, b) for h in reports.HISTORIES for t, c, a, b in (("gone", "vanished", one, None), ("new", "appeared", None, one), ("longer", "changed", one, two))}
    # the name history starts a period of its own only where the number is missing, so its end stays
    first.add((JAN, "dim_org_base", "renamed", "changed", one, one))
    second = {(JUL, h, t, "vanished", e, None) for h in reports.HISTORIES for t, e in (("new", one), ("renamed", one), ("longer", two))}
    assert got == first | second


def test_history_changes_equal_tables_built_batch_by_batch(spark, data_root):
    tables = str(data_root / "sf0.001")
    registry = load_feed_inputs(spark, tables, ["registry"])["registry"]
    built = {d: WarehouseModel(registry.typed_batch(d)) for d in registry.accepted_dates}
    want = set()
    for a, b in zip(registry.accepted_dates, registry.accepted_dates[1:]):
        for name, attributes in reports.HISTORIES.items():
            # an open period ends in the year 10000, which Python has no date for
            rows = (getattr(built[d], name).withColumn("end_dt", F.col("end_dt").cast("string")).collect() for d in (a, b))
            old, new = ({(r.org_sk, r.start_dt): (r.end_dt, *[r[x] for x in attributes]) for r in side} for side in rows)
            for key in old.keys() | new.keys():
                if old.get(key) != new.get(key):
                    change = "appeared" if key not in old else "vanished" if key not in new else "changed"
                    want.add((a, b, name, *key, change, old.get(key, [None])[0], new.get(key, [None])[0]))
    found = q.history_changes_between_batches(spark, tables)
    got = found.withColumns({c: F.col(c).cast("string") for c in ("end_before", "end_after")}).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_extract_completeness(spark):
    day = dt.date(2022, 12, 31)
    rows = [
        # a stays, b is left out though registered, c is left out after its end and comes back
        (JAN, "a", LATER), (JUL, "a", LATER), (NEXT, "a", LATER), (JAN, "b", JAN), (JAN, "b", LATER), (JAN, "c", dt.date(2022, 2, 1)),
        (NEXT, "c", LATER), (JUL, "d", day), (JUL, "d", day), (NEXT, "e", day),
    ]
    registry = spark.createDataFrame(rows, "batch_date date, tin string, end_date date")
    got = reports.extract_completeness(registry, [JAN, JUL, NEXT]).collect()
    assert sorted(map(tuple, got)) == [(JAN, 3, 0, 3, 0, 0), (JUL, 2, 1, 1, 1, 1), (NEXT, 3, 2, 1, 1, 1)]
    assert reports.extract_completeness(registry.limit(0), []).count() == 0
