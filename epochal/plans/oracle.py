"""DuckDB statements that restate each warehouse query, used to test the Spark jobs.

`warehouse_tables.sql` defines every table as a common table expression over the raw feed
tables; each statement below appends the final projection of one table.
"""

from __future__ import annotations

from pathlib import Path

WAREHOUSE_TABLES_SQL = (Path(__file__).parent / "sql" / "warehouse_tables.sql").read_text()


def _uuid5_sql(digit: str, name_sql: str) -> str:
    """DuckDB text of the version 5 UUID of `name_sql` in the namespace `digit` * 32."""
    h = f"sha1(unhex('{digit * 32}') || encode({name_sql}))"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
        f"translate(substr({h}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr({h}, 18, 3) || '-' || "
        f"substr({h}, 21, 12))"
    )


def _period_key(digit: str) -> str:
    return _uuid5_sql(digit, "org_sk || strftime(start_dt, '%Y-%m-%d')")


REGISTRY_LINE = (
    "tin, reg_number, category, org_name, org_short_name, activity_code_main, region, area, settlement, "
    "settlement_type, oktmo, lat, lon, start_date, end_date"
)

FINAL_SELECTS = {
    "feed_cell_violations": "SELECT feed, batch_date, tin, column_name, cell, problem FROM feed_cell_violations",
    "batch_acceptance": "SELECT feed, batch_date, lines::BIGINT AS lines, bad_cells, accepted FROM batch_acceptance",
    "mandatory_null_counts": "SELECT feed, batch_date, column_name, nulls FROM mandatory_null_counts",
    "deduplicated_registry": f"SELECT {REGISTRY_LINE}, copies::BIGINT AS copies FROM deduplicated_registry",
    "month_periods": f"SELECT {REGISTRY_LINE}, start_dt, end_dt FROM month_periods",
    "empty_period_rows": f"SELECT {REGISTRY_LINE}, start_dt, end_dt FROM empty_period_rows",
    "overlapping_period_rows": f'SELECT {REGISTRY_LINE}, start_dt, end_dt, "overlaps"::BIGINT AS "overlaps" FROM overlapping_period_rows',
    "clean_registry_periods": f"SELECT {REGISTRY_LINE}, start_dt, end_dt FROM clean_registry_periods",
    "conflicting_same_date_rows": "SELECT tin, start_date, end_date, versions::BIGINT AS versions FROM conflicting_same_date_rows",
    "dim_organizations": "SELECT org_sk, tin FROM dim_organizations",
    "dim_regions": "SELECT geo_sk, region, area, settlement, settlement_type, oktmo, lat, lon FROM dim_regions",
    "organizations_without_registry": "SELECT tin, org_sk, registry_lines::BIGINT AS registry_lines FROM organizations_without_registry",
    "dim_org_base": f"SELECT {_period_key('1')} AS org_base_sk, org_sk, reg_number, org_name, org_short_name, start_dt, end_dt FROM dim_org_base",
    "dim_org_activity": f"SELECT {_period_key('2')} AS org_activity_sk, org_sk, activity_code_main, start_dt, end_dt FROM dim_org_activity",
    "dim_org_cat": f"SELECT {_period_key('3')} AS org_cat_sk, org_sk, category, start_dt, end_dt FROM dim_org_cat",
    "dim_org_geo": f"SELECT {_period_key('4')} AS org_geo_sk, org_sk, geo_sk, start_dt, end_dt FROM dim_org_geo",
    "deduplicated_finance": "SELECT tin, \"year\", revenue, expenditure, copies::BIGINT AS copies FROM deduplicated_finance",
    "finance_conflicts": "SELECT tin, \"year\", versions::BIGINT AS versions FROM finance_conflicts",
    "fct_org_finance": f"SELECT {_uuid5_sql('5', 'tin || CAST(\"year\" AS VARCHAR)')} AS org_fin_sk, org_sk, \"year\", revenue, expenditure FROM fct_org_finance JOIN org_keys USING (org_sk)",
    "deduplicated_headcount": "SELECT tin, \"year\", employees_count, copies::BIGINT AS copies FROM deduplicated_headcount",
    "headcount_conflicts": "SELECT tin, \"year\", versions::BIGINT AS versions FROM headcount_conflicts",
    "fct_org_employees": f"SELECT {_uuid5_sql('6', 'tin || CAST(\"year\" AS VARCHAR)')} AS org_empl_sk, org_sk, \"year\", employees_count FROM fct_org_employees JOIN org_keys USING (org_sk)",
    "fact_year_bounds": "SELECT min_year, max_year FROM fact_year_bounds",
    "year_calendar": "SELECT \"year\" FROM year_calendar",
    "org_year_spans": "SELECT org_sk, CAST(start_year AS INTEGER) AS start_year, CAST(end_year AS INTEGER) AS end_year FROM org_year_spans",
    "org_year_spine": "SELECT org_sk, \"year\" FROM org_year_spine",
    "category_periods_extended": "SELECT org_sk, category, start_dt, end_dt FROM category_periods_extended",
    "category_by_year": "SELECT org_sk, \"year\", category FROM category_by_year",
    "region_history": "SELECT org_sk, region, start_dt, end_dt FROM region_history",
    "region_by_year": "SELECT org_sk, \"year\", region FROM region_by_year",
    "activity_class_history": "SELECT org_sk, main_okved_class, start_dt, end_dt FROM activity_class_history",
    "activity_class_by_year": "SELECT org_sk, \"year\", main_okved_class FROM activity_class_by_year",
    "org_year_profile": "SELECT org_sk, \"year\", category, region, main_okved_class, revenue, expenditure, employees_count FROM org_year_profile",
    "yearly_smb_metrics": "SELECT * FROM yearly_smb_metrics",
    "profile_sentinel_counts": "SELECT * FROM profile_sentinel_counts",
    "organizations_as_of_date": """SELECT org_sk, tin, reg_number, org_name, org_short_name, category, activity_code_main,
        region, area, settlement, settlement_type, oktmo, lat, lon FROM clean_registry_periods JOIN org_keys USING (tin),
        (SELECT batch_date AS d FROM current_dates WHERE feed = 'registry') WHERE start_dt <= d AND d < end_dt""",
    "extract_completeness": """, known AS (
        SELECT batch_date, tin, max(try_cast(trim(end_date) AS DATE)) AS until FROM registry_feed
        WHERE batch_date IN (SELECT batch_date FROM batch_acceptance WHERE feed = 'registry' AND accepted) GROUP BY ALL),
    compared AS (SELECT d.batch_date, tin, bool_or(k.batch_date = d.batch_date) AS here, arg_max(until, k.batch_date) FILTER (WHERE k.batch_date < d.batch_date) AS until
        FROM known k JOIN (SELECT DISTINCT batch_date FROM known) d ON k.batch_date <= d.batch_date GROUP BY ALL)
    SELECT batch_date, count(*) FILTER (WHERE here) AS organizations, count(until) FILTER (WHERE here) AS "returning",
        count(*) FILTER (WHERE here AND until IS NULL) AS "new", count(*) FILTER (WHERE NOT here AND until >= batch_date) AS missing_registered,
        count(*) FILTER (WHERE NOT here AND until < batch_date) AS missing_ended FROM compared GROUP BY ALL""",
    "registration_survival": """SELECT cohort::INTEGER AS cohort, main_okved_class, y::INTEGER AS "year", count(*) FILTER (WHERE held) AS registered,
        count(*) FILTER (WHERE NOT held AND later) AS paused, count(*) FILTER (WHERE NOT held AND NOT later) AS gone
        FROM (SELECT e.org_sk, year(e.first) AS cohort, split_part(a.activity_code_main, '.', 1) AS main_okved_class, y,
                bool_or(b.start_dt <= make_date(y, 1, 1) AND make_date(y, 1, 1) < b.end_dt) AS held, bool_or(b.start_dt > make_date(y, 1, 1)) AS later
            FROM (SELECT org_sk, min(start_dt) AS first FROM dim_org_base GROUP BY org_sk) e
            JOIN dim_org_activity a ON a.org_sk = e.org_sk AND a.start_dt = e.first JOIN dim_org_base b ON b.org_sk = e.org_sk
            JOIN (SELECT unnest(range(1900, 2100)) AS y) years ON y > year(e.first)
            WHERE make_date(y, 1, 1) <= (SELECT batch_date FROM current_dates WHERE feed = 'registry') GROUP BY ALL) GROUP BY ALL""",
    "category_transitions_by_year": """SELECT b."year", a.category AS category_before, b.category, count(*) AS organizations_count
        FROM org_year_profile a JOIN org_year_profile b ON a.org_sk = b.org_sk AND b."year" = a."year" + 1 GROUP BY ALL""",
    "like_for_like_growth": """SELECT b."year", b.region, b.main_okved_class, count(a.revenue + b.revenue) AS revenue_organizations,
        sum(a.revenue) FILTER (WHERE b.revenue IS NOT NULL) AS revenue_before, sum(b.revenue) FILTER (WHERE a.revenue IS NOT NULL) AS revenue_after,
        count(a.employees_count + b.employees_count) AS headcount_organizations,
        (sum(a.employees_count) FILTER (WHERE b.employees_count IS NOT NULL))::BIGINT AS employees_before,
        (sum(b.employees_count) FILTER (WHERE a.employees_count IS NOT NULL))::BIGINT AS employees_after
        FROM org_year_profile a JOIN org_year_profile b ON a.org_sk = b.org_sk AND b."year" = a."year" + 1
        GROUP BY ALL HAVING count(a.revenue + b.revenue) + count(a.employees_count + b.employees_count) > 0""",
    "revenue_rank_among_peers": """SELECT org_sk, "year", region, main_okved_class, revenue, count(*) OVER peers AS peers,
        rank() OVER (peers ORDER BY revenue DESC) AS revenue_rank, median(revenue) OVER peers AS median_revenue FROM org_year_profile
        WHERE revenue IS NOT NULL AND region <> 'UNKOWN' AND main_okved_class <> 'UNKOWN' WINDOW peers AS (PARTITION BY "year", region, main_okved_class)""",
    "reconcile_facts_with_mart": """, filed AS (
        SELECT 'finance' AS feed, "year", tin, sum(copies) AS n, count(*) AS versions FROM deduplicated_finance GROUP BY ALL
        UNION ALL SELECT 'headcount', "year", tin, sum(copies), count(*) FROM deduplicated_headcount GROUP BY ALL),
    facts AS (SELECT 'finance' AS feed, org_sk, "year", revenue AS v FROM fct_org_finance UNION ALL SELECT 'headcount', org_sk, "year", employees_count FROM fct_org_employees)
    SELECT feed, "year", sum(n)::BIGINT AS lines, coalesce(sum(n) FILTER (WHERE versions > 1), 0)::BIGINT AS disputed_lines,
        coalesce(sum(n - 1) FILTER (WHERE versions = 1), 0)::BIGINT AS repeated_lines, count(p.org_sk) FILTER (WHERE versions = 1) AS profiled_facts,
        count(*) FILTER (WHERE versions = 1 AND p.org_sk IS NULL) AS unprofiled_facts, sum(v) FILTER (WHERE p.org_sk IS NOT NULL)::DOUBLE AS profiled_sum,
        sum(v) FILTER (WHERE p.org_sk IS NULL)::DOUBLE AS unprofiled_sum
    FROM filed JOIN org_keys USING (tin) LEFT JOIN facts f USING (feed, org_sk, "year") LEFT JOIN org_year_profile p USING (org_sk, "year") GROUP BY ALL""",
    "region_name_variants": """, names AS (SELECT batch_date, region, count(*) AS lines, rtrim(lower(nfc_normalize(region)), ' ') AS form FROM registry_feed WHERE region <> '' GROUP BY ALL)
    SELECT batch_date, region, first_value(region) OVER (PARTITION BY batch_date, form ORDER BY lines DESC, region) AS main_region, lines
    FROM names QUALIFY count(*) OVER (PARTITION BY batch_date, form) > 1""",
    "tins_missing_leading_zero": """, tins AS (SELECT tin, 'r' AS feed FROM registry_feed UNION ALL SELECT tin, 'f' FROM finance_feed UNION ALL SELECT tin, 'h' FROM headcount_feed)
    SELECT tin, '0' || tin AS full_tin, '0' || tin IN (SELECT tin FROM tins WHERE tin IS NOT NULL) AS full_tin_known, count(*) FILTER (WHERE feed = 'r') AS registry_lines,
        count(*) FILTER (WHERE feed = 'f') AS finance_lines, count(*) FILTER (WHERE feed = 'h') AS headcount_lines
    FROM tins WHERE regexp_full_match(tin, '[0-9]{9}|[0-9]{11}') GROUP BY tin""",
    "recover_unknown_tins": """, texts AS (SELECT tin, org_name, address_raw, nullif(lower(trim(regexp_replace(org_name, ' +', ' ', 'g'), ' ')), '') AS a,
            nullif(lower(trim(regexp_replace(address_raw, ' +', ' ', 'g'), ' ')), '') AS b FROM registry_feed),
    lost AS (SELECT org_name, address_raw, a, b, count(*) AS lines FROM texts WHERE tin = '0000000000' GROUP BY ALL)
    SELECT l.org_name, l.address_raw, l.lines, count(DISTINCT k.tin) AS candidates, CASE WHEN count(DISTINCT k.tin) = 1 THEN min(k.tin) END AS tin
    FROM lost l LEFT JOIN texts k ON k.a = l.a AND k.b = l.b AND k.tin <> '0000000000' AND k.tin <> '' GROUP BY ALL""",
}


def oracle_statements() -> dict[str, str]:
    """Complete DuckDB statement per query name."""
    return {name: WAREHOUSE_TABLES_SQL + "\n" + select for name, select in FINAL_SELECTS.items()}
