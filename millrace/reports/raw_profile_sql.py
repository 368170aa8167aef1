"""DuckDB queries for the raw table profiling reports."""

from millrace.events import TIMESTAMP_COLUMNS
from millrace.functions.duckdb_sql import flag, json_object, utc_time

PARTITION_VALUES = """
SELECT nullif(app, '') AS app, nullif(event_type, '') AS event_type, count(*) AS row_count
FROM raw_events GROUP BY 1, 2
"""

CAST_FAILURE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL) AS null_count,
        count(converted) AS converted_count,
        count({name}) FILTER (converted IS NULL) AS failed_count
    FROM (SELECT {name}, {cast_fn(name)} AS converted FROM raw_events)
    """
    for name, cast_fn in {
        "paying": flag,
        **dict.fromkeys(TIMESTAMP_COLUMNS.values(), utc_time),
    }.items()
)

DUPLICATE_AUDIT = """
WITH versions AS (
    SELECT uuid, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (input_file_name) FROM raw_events) GROUP BY uuid)
SELECT uuid, count(*) AS copies, count(DISTINCT input_file_name) AS file_count, version_count,
    count(DISTINCT [app, event_type]) AS pair_count
FROM raw_events JOIN versions USING (uuid)
GROUP BY uuid, version_count
HAVING count(*) > 1
"""

PROPERTY_KEY_PROFILE = f"""
WITH objects AS (
    SELECT row_number() OVER () AS object_id, *
    FROM (
        SELECT event_type, 'event_properties' AS source_column, event_properties AS text
        FROM raw_events
        UNION ALL SELECT event_type, 'user_properties', user_properties FROM raw_events)),
properties AS (
    SELECT object_id, event_type, source_column, entry.key AS property,
        arg_max(entry.type, entry.id) AS kind
    FROM objects, json_each({json_object("text")}) AS entry
    GROUP BY ALL)
SELECT event_type, source_column, property, count(*) AS row_count,
    count(*) FILTER (kind <> 'NULL') AS filled_count
FROM properties
GROUP BY ALL
"""
