"""Delimited extract files: columns by name in every file, cells exactly as given. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from epochal.plans import jobs
from epochal.session import fresh_warehouse_root
from epochal.sources.feeds import FEEDS, MissingColumns, read_feed_csv
from epochal.sources.store import Warehouse

FINANCE = FEEDS["finance"]


def test_files_bind_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('tin;year;revenue;expenditure\n0012;2020;"1;5"; 7 \n', encoding="utf-8")
    (tmp_path / "b.csv").write_text('﻿note;expenditure;revenue;tin;year;note\nx;"say ""hi""\nthere";null;;2021;y\n', encoding="utf-8")
    (tmp_path / "c.csv").write_text("tin;year;revenue;expenditure\n", encoding="utf-8")
    (tmp_path / "_hidden").write_text("anything")
    rows = read_feed_csv(spark, str(tmp_path), FINANCE, "2024-01-15").drop("batch_date").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("0012", "2020", "1;5", " 7 "), (None, "2021", "null", 'say "hi"\nthere')], key=str)


@pytest.mark.parametrize("header", ["tin;year;revenue", "tin;year;revenue;expenditure;tin", ""])
def test_a_lacking_column_changes_nothing(spark, tmp_path, header):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "test-csv"))
    for feed, spec in FEEDS.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "good.csv").write_text(";".join(spec.names) + "\n")
    (tmp_path / "finance" / "bad.csv").write_text(header + "\n")
    with pytest.raises(MissingColumns):
        jobs.refresh_from_csv(wh, {f: str(tmp_path / f) for f in FEEDS}, "2024-01-15")
    assert wh.tables() == {}


def test_lines_with_lacking_cells_fail_the_load(spark, tmp_path):
    wh = Warehouse(spark, fresh_warehouse_root(spark, "test-short"))
    (tmp_path / "a.csv").write_text("year;revenue;expenditure;tin\n2020;1;2;0012\n2020;1\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.load_batch(wh, read_feed_csv(spark, str(tmp_path), FINANCE), FINANCE, "2024-01-15")
    assert wh.tables() == {}


def test_odd_cells_come_back_exactly(spark, tmp_path):
    cells = ["00", " a ", '"', '""', ';"', "\n", "a\r\nb", "null", "\\", '\\"', "'", "a\tb", ",", "ё", "#x", '"a"b', " "]
    quoted = lambda c: '"' + c.replace('"', '""') + '"' if any(x in c for x in ';"\r\n') else c
    lines = [f"{i};{quoted(c)};x;{quoted(c)}" for i, c in enumerate(cells)]
    (tmp_path / "a.csv").write_bytes(("year;tin;revenue;expenditure\n" + "\n".join(lines) + "\n").encode())
    got = {int(r.year): (r.tin, r.expenditure) for r in read_feed_csv(spark, str(tmp_path), FINANCE).where(F.col("revenue") == "x").collect()}
    assert got == {i: (c, c) for i, c in enumerate(cells)}
