"""Versions of the warehouse: many tables change at once, or none does."""

import pytest

from epochal.session import fresh_warehouse_root
from epochal.sources.store import Warehouse


def test_tables_of_a_run_appear_together(spark):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "test-versions"))
    with wh.run() as run:
        run.write("a", spark.range(3))
        run.write("b", spark.range(4))
        assert wh.tables() == {}
        run.publish()
    old = wh.read("a")
    with pytest.raises(ZeroDivisionError), wh.run() as run:
        run.write("a", spark.range(30))
        1 / 0
    assert (wh.read("a").count(), wh.read("b").count()) == (3, 4) and len(wh.list(f"{wh.root}/data/{run.folder.split('/')[-1]}")) == 0
    with wh.run() as run:
        run.write("a", spark.range(5))
        run.publish()
    # who began to read the older version still can
    assert (old.count(), wh.read("a").count(), wh.read("b").count()) == (3, 5, 4)
    assert len(wh.superseded()) == 1 and wh.drop_superseded() == [] and wh.superseded() == []


def test_versions_made_at_the_same_time_are_both_kept(spark, monkeypatch):
    root = fresh_warehouse_root(spark, "test-race")
    one, other = Warehouse(spark, root), Warehouse(spark, root)
    names = one._versions

    def slow():
        found = names()
        monkeypatch.setattr(one, "_versions", names)
        other.publish({"b": "there"})
        return found

    monkeypatch.setattr(one, "_versions", slow)
    one.publish({"a": "here"})
    assert one.tables() == {"a": "here", "b": "there"}


def test_only_own_folders_are_deleted(spark):
    root = fresh_warehouse_root(spark, "test-own")
    first = Warehouse(spark, root)
    with first.run() as run:
        run.write("a", spark.range(3))
        run.publish()
    second = Warehouse(spark, root)
    with second.run() as run:
        run.write("a", spark.range(4))
        run.publish()
    left = second.drop_superseded()
    assert len(left) == 1 and second.exists(left[0])
    with pytest.raises(ValueError):
        second.delete_made(left[0])
