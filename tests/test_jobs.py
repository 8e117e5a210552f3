"""Loading, publishing, as-of views and incremental upkeep, against the plain queries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epochal import queries as q
from epochal.plans import jobs
from epochal.plans.batches import load_feed_inputs
from epochal.plans.model import ProfileModel, WarehouseModel
from epochal.session import fresh_warehouse_root
from epochal.sources.feeds import FEEDS, read_feed_table
from epochal.sources.store import Warehouse
from epochal.streaming import extracts


def _rows(df, drop=("load_ts",)):
    """Rows as text; doubles to 10 significant digits, as sums depend on addition order."""
    cols = [c for c in df.columns if c not in drop]
    texts = [
        F.format_string("%.10g", F.col(c)) if t == "double" else F.col(c).cast("string")
        for c, t in df.select(*cols).dtypes
    ]
    return sorted(tuple(str(v) for v in r) for r in df.select(*texts).collect())


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_rejected_batch_writes_nothing(spark, small):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "test-reject"))
    spec = FEEDS["registry"]
    raw = read_feed_table(spark, small, spec)
    inputs = load_feed_inputs(spark, small, ["registry"])["registry"]
    rejected = [d for d, _, bad in inputs.acceptance if bad]
    assert rejected, "the extracts include a batch with offending cells"
    good = inputs.accepted_dates[0]
    jobs.load_feed_batch(wh, raw, spec, good)
    before = _rows(jobs.read_current(wh, spec))
    with pytest.raises(jobs.BatchRejected):
        jobs.load_feed_batch(wh, raw, spec, rejected[0])
    assert _rows(jobs.read_current(wh, spec)) == before
    assert wh.archive_dates("registry") == [good]


def test_reload_replaces_only_its_date(spark, small):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "test-reload"))
    spec = FEEDS["finance"]
    raw = read_feed_table(spark, small, spec)
    dates = sorted(r[0] for r in raw.select("batch_date").distinct().collect())
    jobs.load_all_batches(wh, raw, spec, dates)
    first = {r.input_data_date: r.rows for r in wh.archive_partition_rows("finance").collect()}
    jobs.load_feed_batch(wh, raw, spec, max(first))
    again = {r.input_data_date: r.rows for r in wh.archive_partition_rows("finance").collect()}
    assert again == first
    jobs.load_batch(wh, raw.where(F.lit(False)), spec, min(first))
    emptied = {r.input_data_date: r.rows for r in wh.archive_partition_rows("finance").collect()}
    assert emptied[min(first)] == 0 and all(emptied[d] == first[d] for d in first if d != min(first))
    assert jobs.read_current(wh, spec).count() == 0


def test_refresh_equals_in_memory_mart_and_reruns_the_same(spark, small):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "test-refresh"))
    raws = {f: read_feed_table(spark, small, FEEDS[f]) for f in FEEDS}
    d = max(r.agg(F.max("batch_date")).first()[0] for r in raws.values())
    want = _rows(q.yearly_smb_metrics(spark, small))
    assert _rows(jobs.refresh(wh, raws, d)) == want
    base = _rows(wh.read("dim_org_base"))
    assert _rows(jobs.refresh(wh, raws, d)) == want
    assert _rows(wh.read("dim_org_base")) == base


class Stopped(Exception):
    """Stands for a job that is stopped from outside."""


def test_a_stopped_refresh_changes_no_table(spark, small):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "test-stop"))
    raws = {f: read_feed_table(spark, small, FEEDS[f]) for f in FEEDS}
    last = max(r.agg(F.max("batch_date")).first()[0] for r in raws.values())
    fewer = {f: raw.where(F.xxhash64("tin") % 2 == 0) for f, raw in raws.items()}
    mart = _rows(jobs.refresh(wh, fewer, last))
    before = wh.tables()
    for last_step in ("written:archive/registry", "written:dim_org_cat", "written:yearly_smb_metrics"):

        def stop(step):
            if step.startswith(last_step):
                raise Stopped

        with pytest.raises(Stopped):
            jobs.refresh(wh, raws, last, on_step=stop)
        assert wh.tables() == before and _rows(wh.read("yearly_smb_metrics")) == mart
    assert _rows(jobs.refresh(wh, raws, last)) == _rows(q.yearly_smb_metrics(spark, small)) != mart


def test_a_stopped_refresh_goes_on_from_its_finished_tables(spark, small):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "test-go-on"))
    raws = {f: read_feed_table(spark, small, FEEDS[f]) for f in FEEDS}
    last = max(r.agg(F.max("batch_date")).first()[0] for r in raws.values())
    fewer = raws | {"headcount": raws["headcount"].where(F.xxhash64("tin") % 2 == 0)}
    steps = []

    def stop(step):
        steps.append(step)
        if step == "written:org_year_profile":
            raise Stopped

    def again(lines):
        with pytest.raises(Stopped):
            jobs.refresh(wh, raws, last, on_step=stop)
        steps.clear()
        mart = _rows(jobs.refresh(wh, lines, last, on_step=steps.append))
        folders = {path.removeprefix(f"{wh.root}/data/").split("/")[0] for path in wh.tables().values()}
        return mart, len(steps), len(folders)

    mart = _rows(q.yearly_smb_metrics(spark, small))
    assert again(raws) == (mart, 1, 2)
    # other lines: nothing of the stopped refresh is used, and nothing of it is left
    other, written, folders = again(fewer)
    assert other != mart and (written, folders) == (13, 1)
    stored = spark.read.option("recursiveFileLookup", True).schema("org_cat_sk string").parquet(f"{wh.root}/data")
    assert stored.where("org_cat_sk IS NOT NULL").count() == 2 * wh.read("dim_org_cat").count()


def test_reloading_the_greatest_date_gives_the_mart(spark, small):
    raws = {f: read_feed_table(spark, small, FEEDS[f]) for f in FEEDS}
    last = max(r.agg(F.max("batch_date")).first()[0] for r in raws.values())
    assert _rows(q.reload_earlier_extract(spark, small, last)) == _rows(q.yearly_smb_metrics(spark, small))


def test_a_rejected_feed_keeps_its_batch_when_others_go_back(spark, small):
    wh = q.standing_warehouse(spark, small, "test-back")
    raws = {f: read_feed_table(spark, small, FEEDS[f]) for f in FEEDS}
    before = wh.tables()
    spoilt = raws["finance"].withColumn("year", F.lit("soon"))
    first = min(r[0] for r in raws["registry"].select("batch_date").distinct().collect())
    mart = jobs.reload_date(wh, raws | {"finance": spoilt}, first)
    after = wh.tables()
    kept = lambda tables: {n: p for n, p in tables.items() if "finance" in n and "/" in n}
    assert kept(before) == kept(after) and before["current/registry"] != after["current/registry"]
    assert after["current/registry"] == after[f"archive/registry/{first}"]
    inputs = load_feed_inputs(spark, small)
    batches = {f: first if f == "registry" or first in inputs[f].accepted_dates and f != "finance" else inputs[f].current_date for f in FEEDS}
    w = WarehouseModel(*[inputs[f].typed_batch(batches[f]) for f in ("registry", "finance", "headcount")])
    assert _rows(mart) == _rows(ProfileModel.from_warehouse(w).yearly_smb_metrics)


def test_erased_organisations_leave_no_trace(spark, small):
    wh = q.standing_warehouse(spark, small, "test-erase")
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.erase_organizations(wh, q.is_sole_trader).collect()}
    assert len(counts) == 16 and all(a <= b for b, a in counts.values()) and counts["registry_archive"][1] < counts["registry_archive"][0]
    kept = lambda raw: raw.where(~F.coalesce(q.is_sole_trader(F.col("tin")), F.lit(False)))
    inputs = load_feed_inputs(spark, small)
    w = WarehouseModel(*[kept(inputs[f].typed_current()) for f in ("registry", "finance", "headcount")])
    assert _rows(wh.read("yearly_smb_metrics")) == _rows(ProfileModel.from_warehouse(w).yearly_smb_metrics)
    # no file of the warehouse holds such a number any more
    assert wh.superseded() == []
    left = spark.read.option("recursiveFileLookup", True).schema("tin string").parquet(f"{wh.root}/data")
    assert left.where(q.is_sole_trader(F.col("tin"))).isEmpty()
    assert all(b == a for b, a in [(r.rows_before, r.rows_after) for r in jobs.erase_organizations(wh, q.is_sole_trader).collect()])


def test_a_stream_stopped_between_load_and_refresh_catches_up(spark, tmp_path):
    """Extracts made up for the test arrive; the first refresh fails after its extract was loaded."""
    spec = FEEDS["headcount"]
    for n, day in enumerate(["2024-01-15", "2024-07-15", "2025-01-15"]):
        rows = [(dt.date.fromisoformat(day), f"{i:010d}", "2020", "x" if n == 1 else str(n)) for i in range(4)]
        spark.createDataFrame(rows, spec.raw_schema()).repartition(2).write.mode("append").parquet(str(tmp_path / "in"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    seen = []

    def refresh(wh):
        seen.append(sorted({r.employees_count for r in jobs.read_current(wh, spec).collect()}))
        if len(seen) == 1:
            raise Stopped

    run = lambda: extracts.run_extract_archiving(spark, wh, {"headcount": str(tmp_path / "in")}, str(tmp_path / "checkpoint"), refresh)
    with pytest.raises(Exception, match="Stopped"):
        run()
    assert seen == [[0]] and wh.archive_dates("headcount") == [dt.date(2024, 1, 15)]
    run()
    assert seen == [[0], [0], [2]] and wh.read_archive("headcount", spec.typed_schema()).count() == 8
    run()
    assert len(seen) == 3


def test_as_of_views_end_at_the_current_warehouse(spark, small):
    by_batch = q.yearly_smb_metrics_by_batch(spark, small)
    last = by_batch.agg(F.max("batch_date")).first()[0]
    assert _rows(by_batch.where(F.col("batch_date") == last).drop("batch_date")) == _rows(q.yearly_smb_metrics(spark, small))


def test_approx_distinct_within_two_percent(spark, data_root):
    tables = str(data_root / "sf0.01")
    approx = {(r.feed, r.batch_date): r.approx_tins for r in q.approx_distinct_tins_per_batch(spark, tables).collect()}
    for spec in FEEDS.values():
        raw = read_feed_table(spark, tables, spec)
        exact = raw.where(F.col("tin") != "").groupBy("batch_date").agg(F.countDistinct("tin").alias("n")).collect()
        for r in exact:
            assert abs(approx[(spec.feed, r.batch_date)] - r.n) <= 0.02 * r.n
