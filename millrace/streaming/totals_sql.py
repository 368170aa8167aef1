"""DuckDB equivalents of the streaming aggregates, computed in one batch over the full input."""

from millrace.functions.duckdb_sql import utc_time, whole_number
from millrace.reports.run_log_sql import FLOW_STATUS, OUTPUT_ROWS

STREAM_HOURLY_COUNTS = f"""
SELECT date_trunc('hour', {utc_time("event_time")}) AS hour_start, app, event_type,
    count(*) AS row_count, count(DISTINCT uuid) AS event_count
FROM raw_events WHERE hour_start IS NOT NULL
GROUP BY ALL
"""

STREAM_FLOW_STATUS = f"""
SELECT flow_name,
    first(reported ORDER BY timestamp DESC, id DESC) FILTER (reported IS NOT NULL) AS status,
    first(update_id ORDER BY timestamp DESC, id DESC) FILTER (reported IS NOT NULL) AS update_id,
    max(timestamp) AS last_seen, count(*) FILTER (reported = 'FAILED') AS failure_count,
    coalesce(sum({whole_number("written")}), 0)::BIGINT AS output_rows
FROM (
    SELECT id, timestamp, origin.*, {FLOW_STATUS} AS reported, {OUTPUT_ROWS} AS written
    FROM run_log WHERE event_type = 'flow_progress')
WHERE flow_name IS NOT NULL
GROUP BY flow_name
"""
