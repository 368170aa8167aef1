"""DuckDB queries for the visitor identity group and retention reports."""

from millrace.events_sql import CLEAN_PROJECTION

VISITOR_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT device_id, nullif(user_id, '') AS user_id
    FROM raw_events WHERE device_id <> ''),
reachable AS (
    SELECT device_id, device_id AS other FROM links
    UNION
    SELECT reachable.device_id, shared.device_id
    FROM reachable
    JOIN links AS own ON own.device_id = reachable.other
    JOIN links AS shared ON shared.user_id = own.user_id),
members AS (SELECT device_id, min(other) AS group_id FROM reachable GROUP BY device_id),
sizes AS (
    SELECT group_id, count(DISTINCT device_id) AS device_count,
        count(DISTINCT user_id) AS user_count
    FROM members JOIN links USING (device_id) GROUP BY group_id)
SELECT device_id, group_id, device_count, user_count FROM members JOIN sizes USING (group_id)
"""

VISITOR_RETENTION = f"""
WITH seen AS (
    SELECT id_amplitude, ts_event, up_utm_source, date_trunc('week', ts_event)::DATE AS monday
    FROM ({CLEAN_PROJECTION}) WHERE uuid NOTNULL AND ts_event NOTNULL AND id_amplitude NOTNULL),
firsts AS (
    SELECT DISTINCT ON (id_amplitude)
        id_amplitude, monday AS cohort_week, up_utm_source AS first_source
    FROM seen ORDER BY id_amplitude, ts_event, up_utm_source),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, first_source) AS cohort_size FROM firsts)
SELECT cohort_week, first_source, ((monday - cohort_week) / 7)::INT AS week_number, cohort_size,
    count(DISTINCT id_amplitude) AS active_visitors, active_visitors / cohort_size AS retention_rate
FROM seen JOIN sized USING (id_amplitude)
GROUP BY 1, 2, 3, 4
"""
