"""DuckDB queries for the completeness reports."""

from millrace.functions.duckdb_sql import utc_time, whole_number

FILES_LANDED_VS_INGESTED = """
SELECT *, files_landed - files_ingested AS difference
FROM (
    SELECT (SELECT count(*) FROM landed_files) AS files_landed,
        (SELECT count(DISTINCT input_file_name) FROM raw_events) AS files_ingested)
"""

FILES_OUT_OF_STEP = """
SELECT file_name,
    CASE WHEN size_bytes > 0 AND file_name LIKE '%.json' THEN 'not_loaded' ELSE 'no_data' END
        AS status,
    size_bytes, modified_at, 0::BIGINT AS row_count
FROM landed_files ANTI JOIN raw_events ON file_name = input_file_name
UNION ALL
SELECT input_file_name, 'gone', NULL, NULL, count(*)
FROM raw_events ANTI JOIN landed_files ON file_name = input_file_name
GROUP BY input_file_name
"""

RECONCILE_RAW_CLEAN = f"""
WITH raw AS (
    SELECT {whole_number("app")} AS app, event_type, count(DISTINCT uuid) AS n
    FROM raw_events GROUP BY 1, 2),
clean AS (
    SELECT {whole_number("id_app")} AS app, event_type, count(*) AS n
    FROM warehouse_events GROUP BY 1, 2)
SELECT coalesce(raw.app, clean.app) AS app,
    coalesce(raw.event_type, clean.event_type) AS event_type,
    coalesce(raw.n, 0) AS raw_uuids, coalesce(clean.n, 0) AS clean_rows,
    raw_uuids - clean_rows AS difference
FROM raw FULL JOIN clean ON raw.app IS NOT DISTINCT FROM clean.app
    AND raw.event_type IS NOT DISTINCT FROM clean.event_type
"""

RECONCILE_EVENTS = """
WITH raw AS (
    SELECT uuid, count(*) AS n,
        list_sort(list(DISTINCT to_json([app, event_type, user_id]))) AS versions
    FROM raw_events WHERE uuid IS NOT NULL GROUP BY uuid),
warehouse AS (
    SELECT uuid, count(*) AS n,
        list_sort(list(DISTINCT to_json([id_app, event_type, id_user]))) AS versions
    FROM warehouse_events WHERE uuid IS NOT NULL GROUP BY uuid)
SELECT uuid,
    CASE WHEN warehouse.n IS NULL THEN 'raw_only' WHEN raw.n IS NULL THEN 'warehouse_only'
        ELSE 'different' END AS status,
    coalesce(raw.n, 0) AS raw_rows, coalesce(warehouse.n, 0) AS warehouse_rows
FROM raw FULL JOIN warehouse USING (uuid)
WHERE raw.versions IS DISTINCT FROM warehouse.versions
"""

RECONCILE_DAILY_COUNTS = f"""
WITH raw AS (
    SELECT DISTINCT uuid, {utc_time("event_time")}::DATE AS event_date
    FROM raw_events WHERE uuid IS NOT NULL),
warehouse AS (
    SELECT DISTINCT uuid,
        CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS event_date
    FROM warehouse_events WHERE uuid IS NOT NULL)
SELECT event_date, count(*) FILTER (side = 'raw') AS raw_uuids,
    count(*) FILTER (side = 'warehouse') AS warehouse_uuids,
    count(*) FILTER (side = 'both') AS shared_uuids
FROM (
    SELECT *, 'raw' AS side FROM raw
    UNION ALL SELECT *, 'warehouse' FROM warehouse
    UNION ALL SELECT *, 'both' FROM (FROM raw INTERSECT FROM warehouse))
GROUP BY event_date
"""

COMPARE_CLEAN_ROUTES = f"""
SELECT number AS app, event_type, count(*) AS raw_rows, count(DISTINCT [uuid]) AS upsert_rows,
    count(uuid) AS silver_rows, count(uuid) - count(DISTINCT uuid) AS repeated_rows,
    count(*) FILTER (uuid IS NULL) AS null_uuid_rows
FROM (SELECT {whole_number("app")} AS number, event_type, uuid FROM raw_events)
WHERE number IS NOT NULL AND event_type <> ''
GROUP BY number, event_type
"""
