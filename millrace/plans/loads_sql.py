"""DuckDB reference queries for the expected table contents after each load."""

from millrace.events_sql import CLEAN_PROJECTION, pair_predicate
from millrace.functions.duckdb_sql import json_text, number

_HAS_TITLE = f"({json_text('event_properties', 'current_page_title')} IS NOT NULL)"
_HAS_CLICKS = f"({number(json_text('event_properties', 'click_count'))} > 0)"

SCAN_RAW_PARTITION = (
    f"SELECT * FROM raw_events WHERE {pair_predicate('listing_page_viewed')}"
)

UPSERT_REPLAY = f"""
SELECT DISTINCT uuid, CASE WHEN uuid IS NULL THEN 2 ELSE 1 END::BIGINT AS copies
FROM raw_events WHERE {pair_predicate("listing_page_viewed")}
"""

SILVER_TABLE_REFRESH = f"""
SELECT * REPLACE (nullif(id_app, '') AS id_app, nullif(event_type, '') AS event_type)
FROM ({CLEAN_PROJECTION}) WHERE uuid IS NOT NULL
"""

SILVER_TABLES_PER_EVENT_TYPE = f"""
SELECT '170698_' || event_type || '_silver' AS table_name, *
FROM ({SILVER_TABLE_REFRESH})
WHERE {pair_predicate("listing_page_viewed", "id_app")} OR {pair_predicate("home_page_viewed", "id_app")}
"""

EXPECT_DROP = """
SELECT input_file_name, count(uuid) AS passed_records,
    count(*) FILTER (uuid IS NULL) AS failed_records, count(uuid) AS written_records
FROM raw_events
GROUP BY input_file_name
"""

EXPECT_KEEP = f"""
SELECT app, event_type, count(*) FILTER ({_HAS_TITLE}) AS passed_records,
    count(*) FILTER (NOT {_HAS_TITLE}) AS failed_records, count(*) AS written_records
FROM raw_events
GROUP BY app, event_type
"""

EXPECT_FAIL = f"""
SELECT app, event_type, CASE WHEN failed_records > 0 THEN 'failed' ELSE 'completed' END AS status,
    checked_records, failed_records,
    CASE WHEN failed_records > 0 THEN 0 ELSE checked_records END AS published_records
FROM (
    SELECT app, event_type, count(*) AS checked_records,
        count(*) FILTER ({_HAS_CLICKS} IS NOT TRUE) AS failed_records
    FROM raw_events GROUP BY app, event_type)
"""

EXPECTATION_LOG = f"""
SELECT 'bronze' AS dataset, 'valid_uuid' AS expectation, count(uuid) AS passing_records,
    count(*) - count(uuid) AS failing_records, count(*) - count(uuid) AS dropped_records,
    count(uuid) AS output_rows
FROM raw_events
UNION ALL
SELECT 'silver', 'valid_current_page_title',
    count(*) FILTER ({_HAS_TITLE}), count(*) FILTER (NOT {_HAS_TITLE}), 0, count(*)
FROM raw_events WHERE uuid IS NOT NULL
"""
