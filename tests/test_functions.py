"""Surrogate keys, float text and cell rules against independent Python computations."""

import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epochal.functions.cells import is_unparseable, parse_cell
from epochal.functions.floats import with_float_text
from epochal.functions.keys import date_text, surrogate_key


def test_key_vectors(spark):
    df = spark.createDataFrame([("0012345678",)], "tin string").select(
        surrogate_key("org_sk", F.col("tin")).alias("org_sk"),
        surrogate_key("org_fin_sk", F.col("tin"), F.lit(2020).cast("string")).alias("fin"),
    )
    df = df.select("*", surrogate_key("org_base_sk", F.col("org_sk"), date_text(F.lit("2020-03-01").cast("date"))).alias("base"))
    r = df.first()
    assert r.org_sk == "be686ad2-ad4f-541d-8ea9-6caa65e3ae52"
    assert r.fin == "9ea2caa9-507d-5d6c-a201-6ac735f00dcc"
    assert r.base == "653ef1b5-36f3-5e19-9f59-80c3cd53e35a"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=20))
def test_keys_equal_python_uuid5(spark, names):
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", surrogate_key("org_fin_sk", F.col("n")).alias("k")).collect()
    ns = uuid.UUID("5" * 32)
    for r in rows:
        assert r.k == str(uuid.uuid5(ns, r.n))


def _pg_text(v: float) -> str:
    r = repr(v)
    if r in ("0.0", "-0.0"):
        return r[:-2]
    m, _, e = r.partition("e")
    neg = m.startswith("-")
    m = m.lstrip("-")
    ip, _, fp = m.partition(".")
    digs = ip + fp
    lead = len(digs) - len(digs.lstrip("0"))
    exp = (int(e) if e else 0) + len(ip) - 1 - lead
    digs = digs.strip("0")
    if -4 <= exp < 15:
        if exp < 0:
            body = "0." + "0" * (-exp - 1) + digs
        elif len(digs) <= exp + 1:
            body = digs + "0" * (exp + 1 - len(digs))
        else:
            body = digs[: exp + 1] + "." + digs[exp + 1:]
    else:
        body = digs[0] + ("." + digs[1:] if len(digs) > 1 else "") + "e" + ("-" if exp < 0 else "+") + "%02d" % abs(exp)
    return ("-" if neg else "") + body


def test_float_text_examples(spark):
    vals = [37.0, 0.0001, 0.00001, 55.75, -55.7512, 180.0, 0.0, -0.0, 1e15, 1.5e20, 12345678.9, 0.00012345]
    rows = with_float_text(spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double"), {"t": "v"}).collect()
    texts = [r.t for r in rows]
    assert texts[:3] == ["37", "0.0001", "1e-05"]
    assert texts[6:8] == ["0", "-0"]
    for v, t in zip(vals, texts):
        assert t == _pg_text(v), v
    assert texts[-1] is None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-180, max_value=180, allow_nan=False).map(lambda x: round(x, 7)), min_size=1, max_size=50))
def test_float_text_matches_shortest_repr(spark, vals):
    rows = with_float_text(spark.createDataFrame([(v,) for v in vals], "v double"), {"t": "v"}).collect()
    for r in rows:
        assert r.t == _pg_text(r.v)


@pytest.mark.parametrize(
    "kind,cell,value,bad",
    [
        ("int", " 12 ", 12, False), ("int", "+7", 7, False), ("int", "1.0", None, True), ("int", "малое", None, True),
        ("int", "", None, False), ("int", None, None, False), ("int", "12.5", None, True), ("int", "около 10", None, True),
        ("decimal", "1.2e+07", 1.2e7, False), ("decimal", " 500000 ", 500000.0, False), ("decimal", "1234,56", None, True),
        ("decimal", "55,7", None, True), ("decimal", "1.5d", None, True), ("decimal", "NaN", None, True),
        ("date", "2020-01-05", "2020-01-05", False), ("date", "05.01.2020", None, True), ("date", "2020", None, True),
        ("date", "2020-02-30", None, True), ("date", "2020-01-05 junk", None, True), ("int", "2020г", None, True),
    ],
)
def test_cell_rules(spark, kind, cell, value, bad):
    r = spark.createDataFrame([(cell,)], "c string").select(
        parse_cell(F.col("c"), kind).alias("v"), is_unparseable(F.col("c"), kind).alias("bad")
    ).first()
    assert (str(r.v) if kind == "date" and r.v is not None else r.v) == value
    assert r.bad == bad
