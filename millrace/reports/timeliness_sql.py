"""DuckDB queries for the timeliness reports."""

from millrace.functions.duckdb_sql import seconds_between, utc_time

ARRIVAL_LAG_BY_DAY = f"""
WITH times AS (
    SELECT platform, {utc_time("event_time")} AS happened,
        {utc_time("server_received_time")} AS received
    FROM raw_events),
lags AS (SELECT *, {seconds_between("happened", "received")} AS seconds FROM times)
SELECT happened::DATE AS event_date, platform, count(*) AS row_count,
    count(*) FILTER (seconds > 3600) AS late_count, count(*) FILTER (seconds < 0) AS early_count,
    avg(seconds) AS avg_lag_seconds, max(seconds) AS max_lag_seconds
FROM lags WHERE seconds IS NOT NULL
GROUP BY ALL
"""

PARTITION_FRESHNESS = f"""
WITH times AS (
    SELECT DISTINCT app, event_type, {utc_time("processed_time")} AS processed
    FROM raw_events WHERE processed IS NOT NULL),
steps AS (
    SELECT *, max(processed) OVER () AS newest,
        lag(processed) OVER (PARTITION BY app, event_type ORDER BY processed) AS earlier
    FROM times)
SELECT app, event_type, max(processed) AS last_processed,
    min({seconds_between("processed", "newest")}) AS seconds_behind,
    max({seconds_between("earlier", "processed")}) AS longest_gap_seconds
FROM steps
GROUP BY ALL
"""

REPEAT_DELAYS = f"""
WITH copies AS (
    SELECT uuid, {utc_time("processed_time")} AS processed
    FROM raw_events WHERE uuid IS NOT NULL AND processed IS NOT NULL),
repeats AS (
    SELECT processed, min(processed) OVER (PARTITION BY uuid) AS earliest
    FROM copies QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY processed) > 1)
SELECT horizon_hours,
    (SELECT count(*) FROM repeats WHERE processed < earliest + to_hours(horizon_hours))
        AS repeats_within,
    (SELECT count(*) FROM repeats WHERE processed >= earliest + to_hours(horizon_hours))
        AS repeats_beyond
FROM (SELECT unnest([1, 6, 24, 72, 168, 720]) AS horizon_hours)
"""
