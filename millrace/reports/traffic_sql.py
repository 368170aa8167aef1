"""DuckDB queries for the traffic reports."""

from millrace.events_sql import CLEAN_PROJECTION, pair_predicate
from millrace.functions.duckdb_sql import json_text

_VISIT_EVENTS = f"""
FROM ({CLEAN_PROJECTION})
WHERE uuid IS NOT NULL AND ts_event IS NOT NULL AND id_device <> '' AND id_session NOT IN ('', '-1')
"""

UTM_FIELDS = f"""
SELECT {json_text("user_properties", "entrance_uri")} AS entrance_uri,
    up_utm_source, up_utm_medium, up_utm_campaign, up_utm_content, up_utm_term,
    count(*) AS row_count
FROM ({CLEAN_PROJECTION})
GROUP BY ALL
"""

CAMPAIGN_TRAFFIC_DAILY = f"""
SELECT ts_event::DATE AS event_date, up_utm_source, up_utm_medium, up_utm_campaign,
    count(DISTINCT uuid) AS event_count, count(DISTINCT id_amplitude) AS visitor_count,
    count(DISTINCT id_amplitude) FILTER (is_paying) AS paying_visitor_count
FROM ({CLEAN_PROJECTION}) WHERE uuid IS NOT NULL
GROUP BY ALL
"""

TOP_LISTINGS_DAILY = f"""
WITH houses AS (
    SELECT ts_event::DATE AS event_date, ep_house_id, count(DISTINCT uuid) AS view_count,
        count(DISTINCT id_amplitude) AS visitor_count
    FROM ({CLEAN_PROJECTION})
    WHERE {pair_predicate("listing_page_viewed", "id_app")}
        AND uuid IS NOT NULL AND ts_event IS NOT NULL AND ep_house_id IS NOT NULL
    GROUP BY ALL)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY view_count DESC, ep_house_id))::INTEGER
        AS position,
    ep_house_id, view_count, visitor_count
FROM houses
QUALIFY position <= 10
"""

SESSION_SUMMARY = f"""
SELECT id_device AS device_id, id_session AS session_id,
    min(ts_event) AS started_at, max(ts_event) AS ended_at,
    count(DISTINCT uuid) AS event_count, count(DISTINCT ep_house_id) AS house_count,
    first(up_utm_source ORDER BY ts_event, up_utm_source) AS entry_source
FROM ({_VISIT_EVENTS})
GROUP BY ALL
"""

HOME_TO_LISTING_FUNNEL = f"""
WITH visit_events AS ({_VISIT_EVENTS}),
entries AS (
    SELECT id_device, id_session, min(ts_event) AS entered
    FROM visit_events WHERE {pair_predicate("home_page_viewed", "id_app")} GROUP BY ALL),
outcomes AS (
    SELECT entered::DATE AS event_date, EXISTS (
        FROM visit_events AS later
        WHERE {pair_predicate("listing_page_viewed", "id_app")} AND later.ts_event > entered
            AND later.id_device = entries.id_device AND later.id_session = entries.id_session
    ) AS converted
    FROM entries)
SELECT event_date, count(*) AS home_sessions, count(*) FILTER (converted) AS converted_sessions,
    converted_sessions / home_sessions AS conversion_rate
FROM outcomes
GROUP BY event_date
"""
