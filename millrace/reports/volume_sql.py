"""DuckDB queries for the volume reports."""

from millrace.functions.duckdb_sql import utc_time

WAREHOUSE_VOLUME = """
SELECT count(*) AS total_rows, count(DISTINCT [year, month, day]) AS day_count,
    total_rows / nullif(day_count, 0) AS avg_rows_per_day
FROM warehouse_events
"""

DISTINCT_EVENTS_PER_APP = """
SELECT id_app, count(uuid) AS event_count
FROM (SELECT DISTINCT id_app, uuid FROM warehouse_events)
GROUP BY id_app
ORDER BY event_count DESC
"""

DAILY_VOLUME_MODEL = f"""
WITH days AS (
    SELECT app, event_date, count(*) AS row_count,
        event_date - DATE '1970-01-01' AS x, dayofweek(event_date) AS weekday
    FROM (SELECT app, {utc_time("event_time")}::DATE AS event_date FROM raw_events)
    WHERE event_date IS NOT NULL
    GROUP BY app, event_date),
weekdays AS (
    SELECT app, weekday, avg(x) AS mean_x, avg(row_count) AS mean_y,
        sum(regr_sxy(row_count, x)) OVER (PARTITION BY app)
            / nullif(sum(regr_sxx(row_count, x)) OVER (PARTITION BY app), 0) AS slope
    FROM days GROUP BY app, weekday)
SELECT days.app, event_date, row_count, mean_y + coalesce(slope, 0) * (x - mean_x) AS expected_rows
FROM days
JOIN weekdays ON days.app IS NOT DISTINCT FROM weekdays.app AND days.weekday = weekdays.weekday
"""
