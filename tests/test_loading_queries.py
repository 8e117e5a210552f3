"""Queries that load extracts and build stored layers, against the same tables worked out in memory."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epochal import queries as q
from epochal.operators.validation import key_violations
from epochal.plans.batches import load_feed_inputs
from epochal.plans.model import DDS_KEYS, TABLE_KEYS

from .test_jobs import _rows


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def inputs(spark, small):
    return load_feed_inputs(spark, small)


@pytest.mark.parametrize("feed", ["registry", "finance", "headcount"])
def test_a_loaded_batch_is_the_current_one(spark, small, inputs, feed):
    want = inputs[feed].typed_current().drop("batch_date")
    got = getattr(q, f"load_{feed}_batch")(spark, small)
    assert _rows(got.select(want.columns)) == _rows(want)


def test_feeds_load_each_on_its_own(spark, small, inputs):
    for day in (dt.date(2024, 1, 15), dt.date(2024, 7, 15)):
        want = {(f, d, lines) for f, i in inputs.items() for d, lines, bad in i.acceptance if d == day and not bad}
        got = q.load_ods_layer(spark, small, day).collect()
        assert {(r.feed, day, r.rows) for r in got if r.accepted} == want and {r.feed for r in got} == set(inputs) and len(want) < 3


@pytest.mark.parametrize("feed", ["registry", "headcount"])
def test_archives_hold_every_accepted_batch(spark, small, inputs, feed):
    got = getattr(q, f"snapshot_archive_{feed}")(spark, small).groupBy("input_data_date").count().collect()
    assert {tuple(r) for r in got} == {(d, lines) for d, lines, bad in inputs[feed].acceptance if not bad}


def test_stored_layers_equal_the_tables_in_memory(spark, small):
    model = q.current_model(spark, small)
    assert {tuple(r) for r in q.build_dds_layer(spark, small).collect()} == {(n, getattr(model, n).count()) for n in DDS_KEYS}
    assert _rows(q.build_cdm_layer(spark, small)) == _rows(q.org_year_profile(spark, small))
    mart = _rows(q.yearly_smb_metrics(spark, small))
    assert _rows(q.build_dm_layer(spark, small)) == mart and _rows(q.build_profile_and_mart(spark, small)) == mart


def test_keys_hold_and_broken_ones_are_counted(spark, small):
    got = {r.table_name: (r.duplicate_keys, r.null_keys) for r in q.warehouse_key_check(spark, small).collect()}
    assert got == {n: (0, 0) for n in TABLE_KEYS}
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 1), ("b", 1), (None, 1), (None, 1), ("c", None)], "k string, n int")
    assert tuple(key_violations(rows, ["k", "n"]).first()) == (2, 3)
    assert tuple(key_violations(rows.where(F.lit(False)), ["k"]).first()) == (0, 0)
