"""Keeping tables of a standing warehouse current as extracts arrive, rewriting only what changed.

Once a batch is loaded, `update_history` and `update_profile` bring their table up to the current feed
tables. Next to a kept table stands a fingerprint of each organisation's lines it was built from (a sum of row
hashes and a line count). Organisations whose fingerprint differs from their current lines' are built
anew; no earlier extract is read again, and any later process can go on from there.

A kept table is stored in buckets by a hash of `org_sk`. Only buckets that hold a changed organisation
are written, into new folders, and one version of the warehouse switches them together with the fingerprints:
a stopped update leaves the table as it was, and the next one makes it good.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.plans import jobs
from epochal.plans.dds import dim_org_base, org_key
from epochal.plans.model import ProfileModel, WarehouseModel
from epochal.session import Scratch
from epochal.sources.feeds import FEEDS
from epochal.sources.store import KEPT, Run, Warehouse

# One task writes a bucket, so this bounds its work. An organisation has few rows, whatever its lines.
ORGANISATIONS_PER_BUCKET = 100_000

HISTORY = "org_base_sk string, org_sk string, reg_number string, org_name string, org_short_name string, start_dt date, end_dt date, load_ts timestamp"
PROFILE = "org_sk string, year int, category int, region string, main_okved_class string, revenue double, expenditure double, employees_count int"

LINE_COLUMNS = {
    "registry": [
        "reg_number", "category", "org_name", "org_short_name", "activity_code_main", "region", "area",
        "settlement", "settlement_type", "oktmo", "lat", "lon", "start_date", "end_date",
    ],
    "finance": ["year", "revenue", "expenditure"],
    "headcount": ["year", "employees_count"],
}


def line_fingerprints(typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(tin, lines, fingerprint): an order-independent summary of each organisation's lines."""
    # the hash skips NULLs, so a value moved to a column that was NULL shows in the flags only
    h = F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])
    return typed.groupBy("tin").agg(F.count(F.lit(1)).alias("lines"), F.sum(h.cast("decimal(38,0)")).alias("fingerprint"))


def changed_tins(old: DataFrame, new: DataFrame) -> DataFrame:
    """tins whose fingerprints differ, including tins present on one side only."""
    of = lambda side: side.select("tin", F.struct("lines", "fingerprint").alias("summary"))
    both = of(old).join(of(new).withColumnRenamed("summary", "now"), "tin", "full")
    return both.where(~F.col("summary").eqNullSafe(F.col("now"))).select("tin")


class KeptTable:
    """A stored table with `org_sk`, updated one set of organisations at a time."""

    def __init__(self, wh: Warehouse, name: str, schema: str, per_bucket: int = ORGANISATIONS_PER_BUCKET) -> None:
        self.wh, self.name, self.schema, self.per_bucket = wh, f"{KEPT}/{name}/rows", schema, per_bucket
        self.sources = f"{KEPT}/{name}/built from"

    def folders(self) -> dict[str, str]:
        return {n: path for n, path in self.wh.tables().items() if n.startswith(f"{self.name}/")}

    def _read(self, folders: Sequence[str]) -> DataFrame:
        spark = self.wh.spark
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read(list(self.folders().values()))

    def replace_organisations(self, run: Run, orgs: DataFrame, rows: DataFrame) -> None:
        """In `run`, the rows of the organisations in `orgs` (column org_sk) become exactly `rows`."""
        stored = self.folders()
        # the number of buckets is part of their names, and chosen anew only when none is left
        n = int(next(iter(stored)).rpartition(" of ")[2]) if stored else max(-(-orgs.count() // self.per_bucket), 1)
        bucket = F.format_string(f"%d of {n}", F.pmod(F.xxhash64("org_sk"), F.lit(n)))
        touched = {f"{self.name}/{r[0]}" for r in orgs.select(bucket).distinct().collect()}
        others = self._read([stored[t] for t in touched if t in stored]).join(orgs, "org_sk", "left_anti")
        content = rows.select(*others.columns[1:], "org_sk").unionByName(others).withColumn("bucket", bucket)
        filled = run.write_parts(self.name, content.repartition("bucket"), "bucket")
        for emptied in touched - filled:
            run.drop(emptied)

    def changed(self, run: Run, feed: str, typed: DataFrame) -> DataFrame:
        """tins whose lines of a feed are not those the table was built from; `run` notes the new state."""
        name = f"{self.sources}/{feed}"
        new = run.write(name, line_fingerprints(typed, LINE_COLUMNS[feed]))
        return changed_tins(self.wh.read(name, new.schema), new)


def _only(df: DataFrame, tins: DataFrame) -> DataFrame:
    """The lines of some organisations. One may hold a large share of all lines: with a second join key, Spark doesn't
    take the lines as dealt out for the groupings that follow, so it can split that organisation's and spread them anew."""
    spread = F.xxhash64("tin")
    return df.withColumn("_spread", spread).join(tins.withColumn("_spread", spread), ["tin", "_spread"], "left_semi").select(df.columns)


def _keys(tins: DataFrame) -> DataFrame:
    return tins.select(org_key(F.col("tin")).alias("org_sk"))


def update_history(wh: Warehouse, per_bucket: int = ORGANISATIONS_PER_BUCKET) -> DataFrame:
    """Brings the kept name and registration history up to the current registry table; returns it."""
    table = KeptTable(wh, "dim_org_base", HISTORY, per_bucket)
    registry = jobs.read_current(wh, FEEDS["registry"])
    with Scratch(wh.spark) as scratch, wh.run() as run:
        changed = scratch.save(table.changed(run, "registry", registry))
        if not changed.isEmpty():
            model = WarehouseModel(_only(registry, changed), None, None)
            table.replace_organisations(run, _keys(changed), dim_org_base(model.clean_registry_periods))
            run.publish()
    return table.read()


def update_profile(wh: Warehouse, per_bucket: int = ORGANISATIONS_PER_BUCKET) -> DataFrame:
    """Brings the kept organisation-by-year profile up to the current feed tables; returns it.

    The years of every organisation depend on the range of years that all facts span, so a new range
    builds all of them anew."""
    table = KeptTable(wh, "org_year_profile", PROFILE, per_bucket)
    typed = {f: jobs.read_current(wh, FEEDS[f]) for f in LINE_COLUMNS}
    years = f"{table.sources}/years"
    with Scratch(wh.spark) as scratch, wh.run() as run:
        found = ProfileModel.from_warehouse(WarehouseModel(*typed.values())).fact_year_bounds.select("min_year", "max_year")
        bounds = run.write(years, found)
        changed = [table.changed(run, f, typed[f]) for f in typed]
        if bounds.collect() != wh.read(years, bounds.schema).collect():
            before = wh.read(f"{table.sources}/registry", typed["registry"].select("tin").schema)
            changed += [typed["registry"].select("tin"), before]
        tins = changed[0]
        for more in changed[1:]:
            tins = tins.union(more)
        tins = scratch.save(tins.distinct())
        if not tins.isEmpty():
            model = WarehouseModel(*[_only(t, tins) for t in typed.values()])
            table.replace_organisations(run, _keys(tins), ProfileModel.from_warehouse(model, bounds).org_year_profile)
            run.publish()
    return table.read()
