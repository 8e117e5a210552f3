"""Location keys: the documented key vector, equal keys for equal coordinates, and collisions."""

import datetime as dt

import pytest

from epochal.operators.validation import type_lines
from epochal.plans.dds import dim_regions, location_key_collisions, with_location_key
from epochal.plans.model import WarehouseModel
from epochal.queries import LocationKeyCollision, check_dim_regions
from epochal.sources.feeds import LOCATION_COLUMNS, REGISTRY

SCHEMA = "region string, area string, settlement string, settlement_type string, oktmo string, lat double, lon double"


def test_key_vector(spark):
    df = spark.createDataFrame([("Москва", None, None, None, None, 55.75, 37.0)], SCHEMA)
    assert with_location_key(df).first().geo_sk == "152c342d-6983-5c77-a4e6-5c207e28d985"


def _registry(spark, locations):
    rows = []
    for i, loc in enumerate(locations):
        cells = dict(tin=f"{i:010d}", reg_number="R", category="1", org_name="N", org_short_name="S",
                     activity_code_main="01", address_raw="a", start_date="2020-01-01", end_date="2020-12-31",
                     **dict(zip(LOCATION_COLUMNS, loc)))
        rows.append((dt.date(2025, 1, 15), *[cells[n] for n in REGISTRY.names]))
    return type_lines(spark.createDataFrame(rows, REGISTRY.raw_schema()), REGISTRY)


def test_trailing_zeros_give_one_location_key(spark):
    reg = _registry(spark, [("R", None, None, None, None, "55.7500", "37"), ("R", None, None, None, None, "55.75", "37.0")])
    keys = {r.geo_sk for r in with_location_key(reg).collect()}
    assert len(keys) == 1
    assert dim_regions(reg).count() == 1


def test_parts_without_separator_collide(spark):
    # ('ab', 'c') and ('a', 'bc') concatenate to the same key text
    reg = _registry(spark, [("R", "ab", "c", None, None, None, None), ("R", "a", "bc", None, None, None, None)])
    clashes = location_key_collisions(reg).collect()
    assert len(clashes) == 1 and clashes[0].tuples == 2
    with pytest.raises(LocationKeyCollision):
        check_dim_regions(WarehouseModel(reg, None, None, materialize_shared=False))
