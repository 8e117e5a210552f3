"""All warehouse tables of one set of typed inputs, built lazily and shared.

Each property is a lazy DataFrame; asking for the profile builds the plan for everything it
depends on once, and Spark reuses identical shuffles inside one query plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.functions.keys import key_bytes, key_text
from epochal.plans import cdm, dds
from epochal.session import materialize

# Warehouse tables and their keys, in build order.
DDS_KEYS = {
    "dim_organizations": ["org_sk"],
    "dim_regions": ["geo_sk"],
    "dim_org_base": ["org_base_sk"],
    "dim_org_activity": ["org_activity_sk"],
    "dim_org_cat": ["org_cat_sk"],
    "dim_org_geo": ["org_geo_sk"],
    "fct_org_finance": ["org_fin_sk"],
    "fct_org_employees": ["org_empl_sk"],
}
PROFILE_KEY = ["org_sk", "year"]
MART_KEY = ["year", "category", "region", "main_okved_class"]
TABLE_KEYS = {**DDS_KEYS, "org_year_profile": PROFILE_KEY, "yearly_smb_metrics": MART_KEY}


class WarehouseModel:
    """Typed current registry, finance and headcount lines -> every warehouse table."""

    def __init__(
        self,
        registry: DataFrame | None = None,
        finance: DataFrame | None = None,
        headcount: DataFrame | None = None,
        scope: Sequence[str] = (),
        materialize_shared: bool = True,
    ) -> None:
        self.registry = registry
        self.finance = finance
        self.headcount = headcount
        self.scope = list(scope)
        self.materialize_shared = materialize_shared

    def _shared(self, df: DataFrame) -> DataFrame:
        """The clean periods feed four histories through a plan with several shuffles; they are
        written once (see session.materialize). Facts are cheap and stay lazy: the year bounds
        and the profile reuse their shuffles inside one query plan."""
        return materialize(df) if self.materialize_shared else df

    # registry cleaning
    @cached_property
    def deduplicated_registry(self) -> DataFrame:
        return dds.deduplicated_registry(self.registry, self.scope)

    @cached_property
    def month_periods(self) -> DataFrame:
        return dds.month_periods(self.deduplicated_registry)

    @cached_property
    def empty_period_rows(self) -> DataFrame:
        return dds.empty_period_rows(self.deduplicated_registry)

    @cached_property
    def overlapping_period_rows(self) -> DataFrame:
        return dds.overlapping_period_rows(self.month_periods, self.scope)

    @cached_property
    def clean_registry_periods(self) -> DataFrame:
        return self._shared(dds.clean_registry_periods(self.registry, self.scope))

    @cached_property
    def conflicting_same_date_rows(self) -> DataFrame:
        return dds.conflicting_same_date_rows(self.deduplicated_registry, self.scope)

    # dimensions
    @cached_property
    def dim_organizations(self) -> DataFrame:
        return dds.dim_organizations(self.registry, self.finance, self.headcount, self.scope)

    @cached_property
    def dim_regions(self) -> DataFrame:
        return dds.dim_regions(self.registry, self.scope)

    @cached_property
    def location_key_collisions(self) -> DataFrame:
        return dds.location_key_collisions(self.registry, self.scope)

    @cached_property
    def dim_org_base(self) -> DataFrame:
        return dds.dim_org_base(self.clean_registry_periods, self.scope)

    @cached_property
    def dim_org_activity(self) -> DataFrame:
        return dds.dim_org_activity(self.clean_registry_periods, self.scope)

    @cached_property
    def dim_org_cat(self) -> DataFrame:
        return dds.dim_org_cat(self.clean_registry_periods, self.scope)

    @cached_property
    def dim_org_geo(self) -> DataFrame:
        return dds.dim_org_geo(self.clean_registry_periods, self.scope)

    # facts
    @cached_property
    def deduplicated_finance(self) -> DataFrame:
        return dds.deduplicated_finance(self.finance, self.scope)

    @cached_property
    def finance_conflicts(self) -> DataFrame:
        return dds.finance_conflicts(self.deduplicated_finance, self.scope)

    @cached_property
    def fct_org_finance(self) -> DataFrame:
        return dds.fct_org_finance(self.finance, self.scope)

    @cached_property
    def deduplicated_headcount(self) -> DataFrame:
        return dds.deduplicated_headcount(self.headcount, self.scope)

    @cached_property
    def headcount_conflicts(self) -> DataFrame:
        return dds.headcount_conflicts(self.deduplicated_headcount, self.scope)

    @cached_property
    def fct_org_employees(self) -> DataFrame:
        return dds.fct_org_employees(self.headcount, self.scope)

    def dds_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DDS_KEYS}


class ProfileModel:
    """Stored or lazily built dimension and fact tables -> profile and mart."""

    def __init__(self, tables: dict[str, DataFrame], scope: Sequence[str] = (), bounds: DataFrame | None = None) -> None:
        self.t = tables
        self.scope = list(scope)
        self._bounds = bounds

    @classmethod
    def from_warehouse(cls, w: WarehouseModel, bounds: DataFrame | None = None) -> ProfileModel:
        """Profile tables over a warehouse model; `bounds` overrides the fact year range, for
        building the profile of some organisations inside the range of all of them."""
        return cls(_LazyTables(w), w.scope, bounds)

    @cached_property
    def fact_year_bounds(self) -> DataFrame:
        if self._bounds is not None:
            return self._bounds
        return cdm.fact_year_bounds(self.t["fct_org_finance"], self.t["fct_org_employees"], self.scope)

    @cached_property
    def year_calendar(self) -> DataFrame:
        return cdm.year_calendar(self.fact_year_bounds, self.scope)

    @cached_property
    def org_year_spans(self) -> DataFrame:
        return cdm.org_year_spans(self.t["dim_org_base"], self.scope)

    @cached_property
    def org_year_spine(self) -> DataFrame:
        return cdm.org_year_spine(self.org_year_spans, self.fact_year_bounds, self.scope)

    @cached_property
    def category_periods_extended(self) -> DataFrame:
        return cdm.category_periods_extended(self.t["dim_org_cat"], self.scope)

    @cached_property
    def category_by_year(self) -> DataFrame:
        return cdm.category_by_year(self.t["dim_org_cat"], self.fact_year_bounds, self.scope)

    @cached_property
    def region_history(self) -> DataFrame:
        return cdm.region_history(self.t["dim_org_geo"], self.t["dim_regions"], self.scope)

    @cached_property
    def region_by_year(self) -> DataFrame:
        return cdm.region_by_year(self.region_history, self.fact_year_bounds, self.scope)

    @cached_property
    def activity_class_history(self) -> DataFrame:
        return cdm.activity_class_history(self.t["dim_org_activity"], self.scope)

    @cached_property
    def activity_class_by_year(self) -> DataFrame:
        return cdm.activity_class_by_year(self.activity_class_history, self.fact_year_bounds, self.scope)

    @cached_property
    def org_year_profile(self) -> DataFrame:
        """Everything is shuffled by organisation for it, so the organisations' keys are packed on the way."""
        packed = ProfileModel(_PackedTables(self.t), self.scope, self.fact_year_bounds)
        profile = cdm.org_year_profile(
            packed.org_year_spine,
            packed.category_by_year,
            packed.region_by_year,
            packed.activity_class_by_year,
            packed.t["fct_org_finance"],
            packed.t["fct_org_employees"],
            self.scope,
        )
        return profile.withColumn("org_sk", key_text(F.col("org_sk")))

    @cached_property
    def yearly_smb_metrics(self) -> DataFrame:
        return cdm.yearly_smb_metrics(self.org_year_profile, self.scope)

    @cached_property
    def profile_sentinel_counts(self) -> DataFrame:
        return cdm.profile_sentinel_counts(self.org_year_profile, self.scope)


class _LazyTables(dict):
    def __init__(self, w: WarehouseModel) -> None:
        super().__init__()
        self.w = w

    def __missing__(self, name: str) -> DataFrame:
        return getattr(self.w, name)


class _PackedTables(dict):
    """The tables with `org_sk` as bytes."""

    def __init__(self, tables: dict[str, DataFrame]) -> None:
        super().__init__()
        self.tables = tables

    def __missing__(self, name: str) -> DataFrame:
        table = self.tables[name]
        return table.withColumn("org_sk", key_bytes(F.col("org_sk"))) if "org_sk" in table.columns else table
