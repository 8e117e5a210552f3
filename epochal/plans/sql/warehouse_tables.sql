-- Every warehouse table as a DuckDB common table expression over the raw feed tables
-- registry_feed, finance_feed and headcount_feed. It restates the rules independently of the
-- Spark code (overlaps here are found pairwise) and serves as a test oracle: append
-- "SELECT ... FROM <table>" to get one table.
WITH
cells AS (
    SELECT 'registry' AS feed, batch_date, tin, c.* FROM registry_feed,
    LATERAL (VALUES
        ('tin', tin, 'text', TRUE), ('reg_number', reg_number, 'text', FALSE),
        ('category', category, 'int', TRUE), ('org_name', org_name, 'text', TRUE),
        ('org_short_name', org_short_name, 'text', FALSE), ('activity_code_main', activity_code_main, 'text', TRUE),
        ('region', region, 'text', TRUE), ('area', area, 'text', FALSE), ('settlement', settlement, 'text', FALSE),
        ('settlement_type', settlement_type, 'text', FALSE), ('oktmo', oktmo, 'text', FALSE),
        ('lat', lat, 'decimal', FALSE), ('lon', lon, 'decimal', FALSE), ('address_raw', address_raw, 'text', TRUE),
        ('start_date', start_date, 'date', TRUE), ('end_date', end_date, 'date', TRUE)
    ) AS c(column_name, cell, kind, mandatory)
    UNION ALL
    SELECT 'finance', batch_date, tin, c.* FROM finance_feed,
    LATERAL (VALUES
        ('tin', tin, 'text', TRUE), ('year', "year", 'int', TRUE),
        ('revenue', revenue, 'decimal', TRUE), ('expenditure', expenditure, 'decimal', TRUE)
    ) AS c(column_name, cell, kind, mandatory)
    UNION ALL
    SELECT 'headcount', batch_date, tin, c.* FROM headcount_feed,
    LATERAL (VALUES
        ('tin', tin, 'text', TRUE), ('year', "year", 'int', TRUE), ('employees_count', employees_count, 'int', FALSE)
    ) AS c(column_name, cell, kind, mandatory)
),
cells_trimmed AS (
    SELECT *, regexp_replace(cell, '^\s+|\s+$', '', 'g') AS s FROM cells
),
feed_cell_violations AS (
    SELECT feed, batch_date, tin, column_name, cell, problem FROM (
        SELECT *, CASE
            WHEN mandatory AND (cell IS NULL OR cell = '') THEN 'missing'
            WHEN kind = 'text' OR cell IS NULL OR cell = '' THEN NULL
            WHEN kind = 'int' AND regexp_full_match(s, '[+-]?[0-9]+') AND try_cast(s AS INTEGER) IS NOT NULL THEN NULL
            WHEN kind = 'decimal' AND regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(s AS DOUBLE)) THEN NULL
            WHEN kind = 'date' AND regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(s AS DATE) IS NOT NULL THEN NULL
            ELSE 'unparseable' END AS problem
        FROM cells_trimmed) t
    WHERE problem IS NOT NULL
),
feed_lines AS (
    SELECT 'registry' AS feed, batch_date, count(*) AS lines FROM registry_feed GROUP BY ALL
    UNION ALL SELECT 'finance', batch_date, count(*) FROM finance_feed GROUP BY ALL
    UNION ALL SELECT 'headcount', batch_date, count(*) FROM headcount_feed GROUP BY ALL
),
batch_acceptance AS (
    SELECT l.feed, l.batch_date, l.lines, coalesce(v.bad, 0)::BIGINT AS bad_cells, coalesce(v.bad, 0) = 0 AS accepted
    FROM feed_lines l LEFT JOIN (SELECT feed, batch_date, count(*) AS bad FROM feed_cell_violations GROUP BY ALL) v
      ON l.feed = v.feed AND l.batch_date = v.batch_date
),
mandatory_null_counts AS (
    SELECT feed, batch_date, column_name, count(*) FILTER (WHERE cell IS NULL OR cell = '')::BIGINT AS nulls
    FROM cells WHERE mandatory GROUP BY ALL
),
current_dates AS (
    SELECT feed, max(batch_date) AS batch_date FROM batch_acceptance WHERE accepted GROUP BY feed
),
registry AS (
    SELECT nullif(tin, '') AS tin, nullif(reg_number, '') AS reg_number,
           CAST(trim(category) AS INTEGER) AS category, nullif(org_name, '') AS org_name,
           nullif(org_short_name, '') AS org_short_name, nullif(activity_code_main, '') AS activity_code_main,
           nullif(region, '') AS region, nullif(area, '') AS area, nullif(settlement, '') AS settlement,
           nullif(settlement_type, '') AS settlement_type, nullif(oktmo, '') AS oktmo,
           CAST(nullif(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '') AS DOUBLE) AS lat,
           CAST(nullif(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '') AS DOUBLE) AS lon,
           nullif(address_raw, '') AS address_raw,
           CAST(regexp_replace(start_date, '^\s+|\s+$', '', 'g') AS DATE) AS start_date,
           CAST(regexp_replace(end_date, '^\s+|\s+$', '', 'g') AS DATE) AS end_date
    FROM registry_feed WHERE batch_date = (SELECT batch_date FROM current_dates WHERE feed = 'registry')
),
finance AS (
    SELECT tin, CAST(regexp_replace("year", '^\s+|\s+$', '', 'g') AS INTEGER) AS "year",
           CAST(regexp_replace(revenue, '^\s+|\s+$', '', 'g') AS DOUBLE) AS revenue,
           CAST(regexp_replace(expenditure, '^\s+|\s+$', '', 'g') AS DOUBLE) AS expenditure
    FROM finance_feed WHERE batch_date = (SELECT batch_date FROM current_dates WHERE feed = 'finance')
),
headcount AS (
    SELECT tin, CAST(regexp_replace("year", '^\s+|\s+$', '', 'g') AS INTEGER) AS "year",
           CAST(nullif(regexp_replace(employees_count, '^\s+|\s+$', '', 'g'), '') AS INTEGER) AS employees_count
    FROM headcount_feed WHERE batch_date = (SELECT batch_date FROM current_dates WHERE feed = 'headcount')
),
deduplicated_registry AS (
    SELECT tin, reg_number, category, org_name, org_short_name, activity_code_main, region, area, settlement,
           settlement_type, oktmo, lat, lon, start_date, end_date, count(*) AS copies
    FROM registry GROUP BY ALL
),
widened AS (
    SELECT * EXCLUDE (copies),
           date_trunc('month', start_date)::DATE AS start_dt,
           (date_trunc('month', end_date) + INTERVAL 1 MONTH)::DATE AS end_dt
    FROM deduplicated_registry
),
month_periods AS (SELECT * FROM widened WHERE start_dt < end_dt),
empty_period_rows AS (SELECT * FROM widened WHERE NOT (start_dt < end_dt)),
numbered AS (SELECT *, row_number() OVER () AS rid FROM month_periods),
overlap_pairs AS (
    SELECT x.rid, count(*) AS "overlaps"
    FROM numbered x JOIN numbered y
      ON x.tin = y.tin AND x.rid <> y.rid AND x.start_dt < y.end_dt AND y.start_dt < x.end_dt
    GROUP BY x.rid
),
overlapping_period_rows AS (
    SELECT n.* EXCLUDE (rid), o."overlaps" FROM numbered n JOIN overlap_pairs o USING (rid)
),
clean_registry_periods AS (
    SELECT * EXCLUDE (rid) FROM numbered WHERE rid NOT IN (SELECT rid FROM overlap_pairs)
),
conflicting_same_date_rows AS (
    SELECT tin, start_date, end_date, count(*) AS versions FROM deduplicated_registry GROUP BY ALL HAVING count(*) >= 2
),
locations AS (
    SELECT DISTINCT region, area, settlement, settlement_type, oktmo, lat, lon,
        coalesce(regexp_replace(CAST(lat AS VARCHAR), '\.0$', ''), '__null__') AS lat_text,
        coalesce(regexp_replace(CAST(lon AS VARCHAR), '\.0$', ''), '__null__') AS lon_text
    FROM registry
),
location_hashes AS (
    SELECT *, sha1(unhex('99999999999999999999999999999999') || encode(region || coalesce(area, '__null__')
        || coalesce(settlement, '__null__') || coalesce(settlement_type, '__null__') || coalesce(oktmo, '__null__')
        || lat_text || lon_text)) AS h
    FROM locations
),
dim_regions AS (
    SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
        || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(h, 18, 3) || '-'
        || substr(h, 21, 12) AS geo_sk, region, area, settlement, settlement_type, oktmo, lat, lon
    FROM location_hashes
),
located AS (
    SELECT *,
        coalesce(regexp_replace(CAST(lat AS VARCHAR), '\.0$', ''), '__null__') AS lat_text,
        coalesce(regexp_replace(CAST(lon AS VARCHAR), '\.0$', ''), '__null__') AS lon_text
    FROM clean_registry_periods
),
geo_hashed AS (
    SELECT *, sha1(unhex('99999999999999999999999999999999') || encode(region || coalesce(area, '__null__')
        || coalesce(settlement, '__null__') || coalesce(settlement_type, '__null__') || coalesce(oktmo, '__null__')
        || lat_text || lon_text)) AS h
    FROM located
),
geo_periods AS (
    SELECT *, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
        || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(h, 18, 3) || '-'
        || substr(h, 21, 12) AS geo_sk
    FROM geo_hashed
),
-- gaps and islands: a period continues its predecessor's run when they touch and agree
base_flags AS (
    SELECT tin, reg_number, org_name, org_short_name, start_dt, end_dt,
        CASE WHEN lag(end_dt) OVER w = start_dt AND lag(reg_number) OVER w = reg_number
              AND lag(org_name) OVER w = org_name AND lag(org_short_name) OVER w = org_short_name
             THEN 0 ELSE 1 END AS new_run
    FROM clean_registry_periods WINDOW w AS (PARTITION BY tin ORDER BY start_dt)
),
base_runs AS (
    SELECT tin, min(reg_number) AS reg_number, min(org_name) AS org_name, min(org_short_name) AS org_short_name,
           min(start_dt) AS start_dt, max(end_dt) AS end_dt
    FROM (SELECT *, sum(new_run) OVER (PARTITION BY tin ORDER BY start_dt) AS run FROM base_flags) t
    GROUP BY tin, run
),
activity_runs AS (
    SELECT tin, min(activity_code_main) AS activity_code_main, min(start_dt) AS start_dt, max(end_dt) AS end_dt
    FROM (SELECT *, sum(new_run) OVER (PARTITION BY tin ORDER BY start_dt) AS run FROM (
        SELECT tin, activity_code_main, start_dt, end_dt,
            CASE WHEN lag(end_dt) OVER w = start_dt AND lag(activity_code_main) OVER w = activity_code_main
                 THEN 0 ELSE 1 END AS new_run
        FROM clean_registry_periods WINDOW w AS (PARTITION BY tin ORDER BY start_dt)) f) t
    GROUP BY tin, run
),
category_runs AS (
    SELECT tin, min(category) AS category, min(start_dt) AS start_dt, max(end_dt) AS end_dt
    FROM (SELECT *, sum(new_run) OVER (PARTITION BY tin ORDER BY start_dt) AS run FROM (
        SELECT tin, category, start_dt, end_dt,
            CASE WHEN lag(end_dt) OVER w = start_dt AND lag(category) OVER w = category THEN 0 ELSE 1 END AS new_run
        FROM clean_registry_periods WINDOW w AS (PARTITION BY tin ORDER BY start_dt)) f) t
    GROUP BY tin, run
),
geo_runs AS (
    SELECT tin, min(geo_sk) AS geo_sk, min(region) AS region, min(start_dt) AS start_dt, max(end_dt) AS end_dt
    FROM (SELECT *, sum(new_run) OVER (PARTITION BY tin ORDER BY start_dt) AS run FROM (
        SELECT tin, geo_sk, region, start_dt, end_dt,
            CASE WHEN lag(end_dt) OVER w = start_dt AND lag(geo_sk) OVER w = geo_sk THEN 0 ELSE 1 END AS new_run
        FROM geo_periods WINDOW w AS (PARTITION BY tin ORDER BY start_dt)) f) t
    GROUP BY tin, run
),
org_keys AS (
    SELECT tin, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
        || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(h, 18, 3) || '-'
        || substr(h, 21, 12) AS org_sk
    FROM (SELECT tin, sha1(unhex('00000000000000000000000000000000') || encode(tin)) AS h FROM (
        SELECT tin FROM registry UNION SELECT tin FROM finance UNION SELECT tin FROM headcount) u) k
),
dim_organizations AS (SELECT org_sk, tin FROM org_keys),
organizations_without_registry AS (
    SELECT o.tin, o.org_sk, (SELECT count(*) FROM registry r WHERE r.tin = o.tin) AS registry_lines
    FROM org_keys o WHERE o.tin NOT IN (SELECT tin FROM base_runs)
),
dim_org_base AS (
    SELECT k.org_sk, r.reg_number, r.org_name, r.org_short_name, r.start_dt, r.end_dt
    FROM base_runs r JOIN org_keys k USING (tin)
),
dim_org_activity AS (
    SELECT k.org_sk, r.activity_code_main, r.start_dt, r.end_dt FROM activity_runs r JOIN org_keys k USING (tin)
),
dim_org_cat AS (
    SELECT k.org_sk, r.category, r.start_dt, r.end_dt FROM category_runs r JOIN org_keys k USING (tin)
),
dim_org_geo AS (
    SELECT k.org_sk, r.geo_sk, r.start_dt, r.end_dt FROM geo_runs r JOIN org_keys k USING (tin)
),
deduplicated_finance AS (
    SELECT tin, "year", revenue, expenditure, count(*) AS copies FROM finance GROUP BY ALL
),
finance_versions AS (
    SELECT tin, "year", count(*) AS versions, min(revenue) AS revenue, min(expenditure) AS expenditure
    FROM deduplicated_finance GROUP BY tin, "year"
),
finance_conflicts AS (SELECT tin, "year", versions FROM finance_versions WHERE versions >= 2),
fct_org_finance AS (
    SELECT k.org_sk, v."year", v.revenue, v.expenditure
    FROM finance_versions v JOIN org_keys k USING (tin) WHERE versions = 1
),
deduplicated_headcount AS (
    SELECT tin, "year", employees_count, count(*) AS copies FROM headcount GROUP BY ALL
),
headcount_versions AS (
    SELECT tin, "year", count(*) AS versions, min(employees_count) AS employees_count
    FROM deduplicated_headcount GROUP BY tin, "year"
),
headcount_conflicts AS (SELECT tin, "year", versions FROM headcount_versions WHERE versions >= 2),
fct_org_employees AS (
    SELECT k.org_sk, v."year", v.employees_count
    FROM headcount_versions v JOIN org_keys k USING (tin) WHERE versions = 1
),
fact_year_bounds AS (
    SELECT min("year") AS min_year, max("year") AS max_year
    FROM (SELECT "year" FROM fct_org_finance UNION ALL SELECT "year" FROM fct_org_employees) f
),
year_calendar AS (
    SELECT CAST(y AS INTEGER) AS "year"
    FROM fact_year_bounds, generate_series(min_year, max_year) AS g(y)
    WHERE min_year IS NOT NULL
),
org_year_spans AS (
    SELECT org_sk, year(min(start_dt)) AS start_year, year(max(end_dt)) AS end_year FROM dim_org_base GROUP BY org_sk
),
org_year_spine AS (
    SELECT s.org_sk, c."year" FROM org_year_spans s JOIN year_calendar c
      ON c."year" BETWEEN s.start_year AND s.end_year
),
-- outer edges of each history move out to whole calendar years
category_periods_extended AS (
    SELECT org_sk, category,
        CASE WHEN start_dt = min(start_dt) OVER (PARTITION BY org_sk)
             THEN date_trunc('year', start_dt)::DATE ELSE start_dt END AS start_dt,
        CASE WHEN end_dt = max(end_dt) OVER (PARTITION BY org_sk)
             THEN (date_trunc('year', end_dt - 1) + INTERVAL 1 YEAR)::DATE ELSE end_dt END AS end_dt
    FROM dim_org_cat
),
category_by_year AS (
    SELECT p.org_sk, c."year", p.category FROM category_periods_extended p JOIN year_calendar c
      ON p.start_dt <= make_date(c."year", 1, 1) AND p.end_dt >= make_date(c."year" + 1, 1, 1)
),
region_flags AS (
    SELECT g.org_sk, r.region, g.start_dt, g.end_dt,
        CASE WHEN lag(g.end_dt) OVER w = g.start_dt AND lag(r.region) OVER w = r.region THEN 0 ELSE 1 END AS new_run
    FROM dim_org_geo g LEFT JOIN (SELECT DISTINCT geo_sk, region FROM geo_periods) r USING (geo_sk)
    WINDOW w AS (PARTITION BY g.org_sk ORDER BY g.start_dt)
),
region_history AS (
    SELECT org_sk, min(region) AS region, min(start_dt) AS start_dt, max(end_dt) AS end_dt
    FROM (SELECT *, sum(new_run) OVER (PARTITION BY org_sk ORDER BY start_dt) AS run FROM region_flags) t
    GROUP BY org_sk, run
),
region_extended AS (
    SELECT org_sk, region,
        CASE WHEN start_dt = min(start_dt) OVER (PARTITION BY org_sk)
             THEN date_trunc('year', start_dt)::DATE ELSE start_dt END AS start_dt,
        CASE WHEN end_dt = max(end_dt) OVER (PARTITION BY org_sk)
             THEN (date_trunc('year', end_dt - 1) + INTERVAL 1 YEAR)::DATE ELSE end_dt END AS end_dt
    FROM region_history
),
region_by_year AS (
    SELECT p.org_sk, c."year", p.region FROM region_extended p JOIN year_calendar c
      ON p.start_dt <= make_date(c."year", 1, 1) AND p.end_dt >= make_date(c."year" + 1, 1, 1)
),
class_flags AS (
    SELECT org_sk, split_part(activity_code_main, '.', 1) AS main_okved_class, start_dt, end_dt,
        CASE WHEN lag(end_dt) OVER w = start_dt
              AND lag(split_part(activity_code_main, '.', 1)) OVER w = split_part(activity_code_main, '.', 1)
             THEN 0 ELSE 1 END AS new_run
    FROM dim_org_activity WINDOW w AS (PARTITION BY org_sk ORDER BY start_dt)
),
activity_class_history AS (
    SELECT org_sk, min(main_okved_class) AS main_okved_class, min(start_dt) AS start_dt, max(end_dt) AS end_dt
    FROM (SELECT *, sum(new_run) OVER (PARTITION BY org_sk ORDER BY start_dt) AS run FROM class_flags) t
    GROUP BY org_sk, run
),
class_extended AS (
    SELECT org_sk, main_okved_class,
        CASE WHEN start_dt = min(start_dt) OVER (PARTITION BY org_sk)
             THEN date_trunc('year', start_dt)::DATE ELSE start_dt END AS start_dt,
        CASE WHEN end_dt = max(end_dt) OVER (PARTITION BY org_sk)
             THEN (date_trunc('year', end_dt - 1) + INTERVAL 1 YEAR)::DATE ELSE end_dt END AS end_dt
    FROM activity_class_history
),
activity_class_by_year AS (
    SELECT p.org_sk, c."year", p.main_okved_class FROM class_extended p JOIN year_calendar c
      ON p.start_dt <= make_date(c."year", 1, 1) AND p.end_dt >= make_date(c."year" + 1, 1, 1)
),
org_year_profile AS (
    SELECT s.org_sk, s."year",
        coalesce(cy.category, -1) AS category,
        coalesce(ry.region, 'UNKOWN') AS region,
        coalesce(ay.main_okved_class, 'UNKOWN') AS main_okved_class,
        f.revenue, f.expenditure, e.employees_count
    FROM org_year_spine s
    LEFT JOIN category_by_year cy ON cy.org_sk = s.org_sk AND cy."year" = s."year"
    LEFT JOIN region_by_year ry ON ry.org_sk = s.org_sk AND ry."year" = s."year"
    LEFT JOIN activity_class_by_year ay ON ay.org_sk = s.org_sk AND ay."year" = s."year"
    LEFT JOIN fct_org_finance f ON f.org_sk = s.org_sk AND f."year" = s."year"
    LEFT JOIN fct_org_employees e ON e.org_sk = s.org_sk AND e."year" = s."year"
),
yearly_smb_metrics AS (
    SELECT "year", category, region, main_okved_class,
        count(*)::BIGINT AS organizations_count,
        sum(revenue) AS revenue_sum, sum(expenditure) AS expenditure_sum,
        sum(employees_count)::BIGINT AS employees_count_sum
    FROM org_year_profile GROUP BY ALL
),
profile_sentinel_counts AS (
    SELECT "year", count(*)::BIGINT AS "rows",
        count(*) FILTER (WHERE category = -1)::BIGINT AS unknown_category,
        count(*) FILTER (WHERE region = 'UNKOWN')::BIGINT AS unknown_region,
        count(*) FILTER (WHERE main_okved_class = 'UNKOWN')::BIGINT AS unknown_class,
        count(*) FILTER (WHERE category = -1 AND region = 'UNKOWN' AND main_okved_class = 'UNKOWN')::BIGINT AS all_unknown
    FROM org_year_profile GROUP BY "year"
)
