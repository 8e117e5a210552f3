"""Tables kept current organisation by organisation: what counts as a change, and every state on the way."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from epochal import queries as q
from epochal.plans import jobs
from epochal.plans.incremental import HISTORY, KeptTable, changed_tins, line_fingerprints, update_history, update_profile
from epochal.plans.model import ProfileModel
from epochal.sources.feeds import FEEDS, read_feed_table
from epochal.sources.store import Warehouse
from tests.test_jobs import _rows


def test_vanished_organisations_leave_no_rows(spark, tmp_path):
    table = KeptTable(Warehouse(spark, str(tmp_path)), "t", "org_sk string, name string", per_bucket=1)
    rows = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "org_sk string, name string")

    def replace(orgs, new):
        with table.wh.run() as run:
            table.replace_organisations(run, orgs.select("org_sk"), new)
            run.publish()

    replace(rows, rows)
    replace(rows.where("org_sk = 'a'"), rows.limit(0))
    assert {(r.org_sk, r.name) for r in table.read().collect()} == {("b", "B"), ("c", "C")}
    replace(rows, rows.limit(0))
    assert table.read().count() == 0 and table.folders() == {}


def test_a_value_moved_between_optional_columns_is_a_change(spark):
    old = spark.createDataFrame([("1", "x", None), ("2", "y", None)], "tin string, area string, settlement string")
    new = spark.createDataFrame([("1", None, "x"), ("2", "y", None), ("3", "z", None)], "tin string, area string, settlement string")
    of = lambda df: line_fingerprints(df, ["area", "settlement"])
    assert sorted(r.tin for r in changed_tins(of(old), of(new)).collect()) == ["1", "3"]


def test_kept_tables_equal_a_full_build_after_every_arrival(spark, data_root, tmp_path):
    raws = {f: read_feed_table(spark, str(data_root / "sf0.001"), FEEDS[f]) for f in FEEDS}
    wh = Warehouse(spark, str(tmp_path))
    for d in sorted(r[0] for r in raws["registry"].select("batch_date").distinct().collect()):
        jobs.load_ods(wh, raws, d)
        w = jobs.current_warehouse_model(wh)
        # few organisations a bucket, so that some buckets stay and others are written
        assert _rows(update_history(wh, 20)) == _rows(w.dim_org_base)
        assert _rows(update_profile(wh, 20)) == _rows(ProfileModel.from_warehouse(w).org_year_profile)
    before = wh.tables()
    update_history(wh), update_profile(wh)
    assert wh.tables() == before
    assert _rows(q.incremental_refresh_histories(spark, str(data_root / "sf0.001"))) == _rows(w.dim_org_base)
    assert _rows(q.incremental_refresh_profile(spark, str(data_root / "sf0.001"))) == _rows(ProfileModel.from_warehouse(w).org_year_profile)


LATER = """
import sys
from epochal.plans.incremental import update_history
from epochal.session import build_session
from epochal.sources.store import Warehouse
spark = build_session("local[2]", **{"spark.sql.shuffle.partitions": "2", "spark.ui.enabled": "false"})
update_history(Warehouse(spark, sys.argv[1]))
"""


def test_another_process_goes_on_and_writes_only_what_changed(spark, data_root, tmp_path):
    spec, wh = FEEDS["registry"], Warehouse(spark, str(tmp_path))
    raw = read_feed_table(spark, str(data_root / "sf0.001"), spec)
    last = raw.agg(F.max("batch_date")).first()[0]
    lines = raw.where(F.col("batch_date") == last)
    jobs.load_batch(wh, lines, spec, last)
    update_history(wh, 10)
    table = KeptTable(wh, "dim_org_base", HISTORY)
    before, old = table.folders(), _rows(table.read())
    chosen = table.read().join(lines.select("tin", F.col("reg_number")).distinct(), "reg_number").select("tin").orderBy("tin").first().tin
    # one organisation takes a name made up for the test
    renamed = lines.withColumn("org_name", F.when(F.col("tin") == chosen, "Новое имя").otherwise(F.col("org_name")))
    jobs.load_batch(wh, renamed, spec, last)
    root = str(Path(__file__).resolve().parents[1])
    subprocess.run([sys.executable, "-c", LATER, str(tmp_path)], check=True, cwd=root, env=os.environ | {"PYTHONPATH": root}, timeout=300)
    after = table.folders()
    assert len(before) > 2 and len([n for n in before if before[n] != after.get(n)]) == 1
    assert _rows(table.read()) == _rows(jobs.current_warehouse_model(wh).dim_org_base) != old


def test_a_stopped_update_changes_nothing(spark, data_root, tmp_path, monkeypatch):
    spec, wh = FEEDS["registry"], Warehouse(spark, str(tmp_path))
    raw = read_feed_table(spark, str(data_root / "sf0.001"), spec)
    dates = sorted(r[0] for r in raw.select("batch_date").distinct().collect())
    assert jobs.try_load(wh, raw, spec, dates[0]).accepted
    old = _rows(update_history(wh))
    jobs.load_feed_batch(wh, raw, spec, dates[-1])
    before = wh.tables()

    def stopped(changes):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(wh, "publish", stopped)
        update_history(wh)
    assert wh.tables() == before and _rows(KeptTable(wh, "dim_org_base", HISTORY).read()) == old
    assert _rows(update_history(wh)) == _rows(jobs.current_warehouse_model(wh).dim_org_base) != old


def test_quarantine_holds_whole_lines_and_forgets_erased_organisations(spark, data_root):
    raw = read_feed_table(spark, str(data_root / "sf0.001"), FEEDS["headcount"])
    wh = q.standing_warehouse(spark, str(data_root / "sf0.001"), "test-quarantine")
    update_profile(wh)
    kept = jobs.quarantine_lines(wh, raw, FEEDS["headcount"])
    assert kept.columns == raw.columns and 0 < kept.count() < raw.count()
    jobs.erase_organizations(wh, lambda tin: tin.isNotNull())
    assert wh.read("quarantine/headcount").where("tin IS NOT NULL").isEmpty()
    assert update_profile(wh).isEmpty()
