"""DuckDB queries for schema discovery and type inference."""

from millrace.functions.duckdb_sql import json_object

DISCOVER_TEXT_SCHEMA = f"""
WITH fields AS (
    SELECT line_id, file_name, entry.key AS field, arg_max(entry.type, entry.id) AS kind
    FROM export_lines, json_each({json_object("line")}) AS entry
    GROUP BY ALL)
SELECT field, count(*) AS line_count, count(*) FILTER (kind <> 'NULL') AS filled_count,
    count(DISTINCT file_name) AS file_count, min(file_name) AS first_file
FROM fields
GROUP BY field
"""

DIALER_INFER_TYPES = f"""
WITH lines AS (
    SELECT *, 1 AS part FROM dialer_lines UNION ALL SELECT *, 2 FROM dialer_lookup_lines),
fields AS (
    SELECT part, line_id, folder, entry.key AS field,
        nullif(replace(arg_max(entry.type, entry.id), 'UBIGINT', 'BIGINT'), 'NULL') AS kind
    FROM lines, json_each({json_object("line")}) AS entry
    GROUP BY ALL)
SELECT folder, field,
    CASE string_agg(DISTINCT kind, ' ' ORDER BY kind)
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint'
        WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT DOUBLE' THEN 'double'
        WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' ELSE 'string' END AS data_type,
    count(kind) AS filled_count
FROM fields
GROUP BY folder, field
"""
