"""DuckDB SQL for the clean projection and for parsing export lines into raw events."""

from millrace.events import CLEAN_COLUMNS, EVENT_FIELDS
from millrace.functions.duckdb_sql import (
    flag,
    json_object,
    json_text,
    utc_time,
    utm_tag,
    whole_number,
)

_URI = json_text("user_properties", "entrance_uri")
_DERIVED = {
    "id_amplitude": "amplitude_id",
    "ids_amplitude_attributed": "amplitude_attribution_ids",
    "id_user": "user_id",
    "id_device": "device_id",
    "id_event": "event_id",
    "id_app": "app",
    "id_session": "session_id",
    "id_schema": "'$schema'",
    "id_inserted": "'$insert_id'",
    "up_utm_source": utm_tag(_URI, "source"),
    "up_utm_medium": utm_tag(_URI, "medium"),
    "up_utm_campaign": utm_tag(_URI, "campaign"),
    "up_utm_content": utm_tag(_URI, "content"),
    "up_utm_term": utm_tag(_URI, "term"),
    "ep_house_id": json_text("event_properties", "house_id"),
    "is_paying": flag("paying"),
    "ts_server_received": utc_time("server_received_time"),
    "ts_event": utc_time("event_time"),
    "ts_server_uploaded": utc_time("server_upload_time"),
    "ts_user_created": utc_time("user_creation_time"),
    "ts_client_event": utc_time("client_event_time"),
    "ts_client_uploaded": utc_time("client_upload_time"),
    "ts_processed": utc_time("processed_time"),
}


def pair_predicate(event_type: str, app_column: str = "app") -> str:
    """Build a SQL predicate that matches ``event_type`` events in the main app."""
    return f"({whole_number(app_column)} = 170698 AND event_type = '{event_type}')"


def line_fields(*names: str) -> str:
    """Build a select list that extracts top-level JSON fields from ``line`` as strings."""
    return ", ".join(f"{json_text('line', name)} AS {name}" for name in names)


LOADED_EVENTS = rf"""
SELECT * REPLACE (nullif(app, '') AS app, nullif(event_type, '') AS event_type)
FROM (
    SELECT {line_fields(*EVENT_FIELDS)}, file_name AS input_file_name
    FROM export_lines WHERE regexp_matches(line, '\S'))
"""

CLEAN_PROJECTION = f"""
SELECT {", ".join(f"{_DERIVED.get(name, name)} AS {name}" for name in CLEAN_COLUMNS)}
FROM raw_events
"""

CLEAN_SOURCE_IDS = f"""
SELECT object ->> 'uuid' AS uuid, object ->> 'app' AS id_app, object ->> 'event_type' AS event_type,
    object ->> '/$schema' AS id_schema, object ->> '/$insert_id' AS id_inserted
FROM (SELECT {json_object("line")} AS object FROM export_lines)
WHERE object IS NOT NULL
"""
