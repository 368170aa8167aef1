"""DuckDB queries for the run log reports."""

from millrace.functions.duckdb_sql import json_object, json_text, number, whole_number

FLAT_COLUMNS = "id, timestamp, event_type, level, message, origin.*, details"
FLOW_STATUS = json_text("details", "flow_progress.status")
OUTPUT_ROWS = json_text("details", "flow_progress.metrics.num_output_rows")

_DROPPED_RECORDS = json_text("details", "flow_progress.data_quality.dropped_records")
_STATE = json_text("details", "update_progress.state")


def _strict_count(field: str) -> str:
    is_integer = f"json_type(outcome, '{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(outcome ->> '{field}' AS INTEGER) END"


LATEST_UPDATE_ID = """
SELECT origin.update_id, timestamp AS created_at
FROM run_log WHERE event_type = 'create_update'
QUALIFY row_number() OVER (ORDER BY timestamp DESC, id DESC) = 1
"""

_LATEST_UPDATE_SUBQUERY = f"(SELECT update_id FROM ({LATEST_UPDATE_ID}))"

_OUTCOMES = f"""
SELECT timestamp, update_id, outcome ->> 'dataset' AS dataset, outcome ->> 'name' AS expectation,
    {_strict_count("passed_records")} AS passed, {_strict_count("failed_records")} AS failed,
    outcome ->> 'passed_records' AS passed_text, outcome ->> 'failed_records' AS failed_text
FROM (
    SELECT timestamp, origin.update_id, unnest(json_extract(
        {json_object("details")}, '$.flow_progress.data_quality.expectations[*]')) AS outcome
    FROM run_log WHERE event_type = 'flow_progress')
"""

_DEFINITIONS = f"""
SELECT id, timestamp, origin.update_id,
    {json_text("details", "flow_definition.output_dataset")} AS dataset,
    list_distinct({json_text("details", "flow_definition.input_datasets[*]")}) AS inputs
FROM run_log WHERE event_type = 'flow_definition' AND dataset IS NOT NULL
"""

# All walks in the current lineage graph. Hops are capped at the dataset count so cycles terminate.
_LINEAGE_PATH_CTES = f"""
current AS (
    FROM ({_DEFINITIONS})
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY timestamp DESC, id DESC) = 1),
edges AS (SELECT unnest(inputs) AS upstream, dataset AS downstream FROM current),
walks AS (
    SELECT *, 1 AS hops FROM edges
    UNION
    SELECT walks.upstream, edges.downstream, hops + 1
    FROM walks JOIN edges ON walks.downstream = edges.upstream
    WHERE hops < (SELECT count(*) FROM current))
"""

RUN_LOG_SNAPSHOT = f"SELECT {FLAT_COLUMNS} FROM run_log"

RUN_LOG_NEWEST = f"{RUN_LOG_SNAPSHOT} ORDER BY timestamp DESC, id DESC LIMIT 100"

UPDATE_PROGRESS_EVENTS = f"""
SELECT id, timestamp, origin.update_id, level, message, {_STATE} AS state, details
FROM run_log WHERE event_type = 'update_progress' AND origin.update_id = {_LATEST_UPDATE_SUBQUERY}
"""

FLOW_PROGRESS_EVENTS = f"""
SELECT {FLAT_COLUMNS}, {FLOW_STATUS} AS status FROM run_log WHERE event_type = 'flow_progress'
"""

FLOW_METRICS_BY_DAY = f"""
SELECT origin.flow_name, timestamp::DATE AS date,
    sum({number(OUTPUT_ROWS)}) AS num_output_rows, sum({number(_DROPPED_RECORDS)}) AS dropped_records
FROM run_log WHERE event_type = 'flow_progress' AND {OUTPUT_ROWS} IS NOT NULL
GROUP BY ALL
ORDER BY 1 NULLS FIRST, 2
"""

USER_ACTIONS = f"""
SELECT timestamp, {json_text("details", "user_action.action")} AS action,
    {json_text("details", "user_action.user_name")} AS user_name
FROM run_log WHERE event_type = 'user_action'
"""

UPDATE_SUMMARY = f"""
SELECT update_id, min(job_name) AS job_name,
    min(timestamp) AS started_at, max(timestamp) AS ended_at,
    CASE WHEN 'FAILED' IN list(state) THEN 'FAILED' WHEN 'CANCELED' IN list(state) THEN 'CANCELED'
        WHEN 'COMPLETED' IN list(state) THEN 'COMPLETED' ELSE 'UNFINISHED' END AS outcome,
    count(DISTINCT flow_name) AS flow_count,
    coalesce(sum({whole_number("written")}), 0)::BIGINT AS output_rows,
    count(*) FILTER (level = 'ERROR') AS error_count
FROM (
    SELECT origin.*, timestamp, level,
        CASE WHEN event_type = 'update_progress' THEN {_STATE} END AS state,
        CASE WHEN event_type = 'flow_progress' THEN {OUTPUT_ROWS} END AS written
    FROM run_log)
WHERE update_id IS NOT NULL
GROUP BY update_id
"""

DATA_QUALITY_LATEST_UPDATE = f"""
SELECT dataset, expectation,
    sum(passed)::BIGINT AS passing_records, sum(failed)::BIGINT AS failing_records
FROM ({_OUTCOMES}) WHERE update_id = {_LATEST_UPDATE_SUBQUERY}
GROUP BY ALL
"""

DATA_QUALITY_BY_DAY = f"""
WITH days AS (
    SELECT timestamp::DATE AS date, dataset, expectation,
        coalesce(sum(passed), 0)::BIGINT AS passing_records,
        coalesce(sum(failed), 0)::BIGINT AS failing_records
    FROM ({_OUTCOMES}) GROUP BY ALL),
rates AS (
    SELECT *, failing_records / nullif(passing_records + failing_records, 0) AS failure_rate
    FROM days)
SELECT *, lag(failure_rate) OVER (PARTITION BY dataset, expectation ORDER BY date) AS previous_rate
FROM rates
"""

RUN_LOG_REPORT = f"""
WITH datasets AS (
    SELECT update_id, dataset, len(list_distinct(flatten(list(inputs)))) AS input_count
    FROM ({_DEFINITIONS}) WHERE update_id = {_LATEST_UPDATE_SUBQUERY} GROUP BY ALL),
flows AS (
    SELECT origin.update_id, origin.flow_name AS dataset,
        sum({whole_number(OUTPUT_ROWS)}) AS written, sum({whole_number(_DROPPED_RECORDS)}) AS dropped
    FROM run_log WHERE event_type = 'flow_progress' GROUP BY ALL),
rules AS (
    SELECT update_id, dataset, sum({whole_number("passed_text")}) AS passing,
        sum({whole_number("failed_text")}) AS failing
    FROM ({_OUTCOMES}) GROUP BY ALL)
SELECT update_id, dataset, input_count,
    coalesce(written, 0)::BIGINT AS output_rows, coalesce(dropped, 0)::BIGINT AS dropped_records,
    coalesce(passing, 0)::BIGINT AS passing_records, coalesce(failing, 0)::BIGINT AS failing_records
FROM datasets
LEFT JOIN flows USING (update_id, dataset)
LEFT JOIN rules USING (update_id, dataset)
"""

LINEAGE_LATEST_UPDATE = f"""
SELECT {json_text("details", "flow_definition.output_dataset")} AS output_dataset,
    nullif(json_extract({json_object("details")}, '$.flow_definition.input_datasets')::VARCHAR,
        'null') AS input_datasets
FROM run_log WHERE event_type = 'flow_definition' AND origin.update_id = {_LATEST_UPDATE_SUBQUERY}
"""

LINEAGE_CHANGES = f"""
WITH steps AS (
    SELECT id, timestamp AS changed_at, update_id, dataset, inputs,
        lag(inputs) OVER (PARTITION BY dataset ORDER BY timestamp, id) AS earlier
    FROM ({_DEFINITIONS})),
candidates AS (SELECT *, unnest(inputs || earlier) AS input_dataset FROM steps)
SELECT id, changed_at, update_id, dataset, input_dataset,
    CASE WHEN input_dataset IN inputs THEN 'added' ELSE 'removed' END AS change
FROM candidates WHERE (input_dataset IN inputs) <> (input_dataset IN earlier)
"""

LINEAGE_CLOSURE = f"""
WITH RECURSIVE {_LINEAGE_PATH_CTES}
SELECT upstream, downstream, min(hops) AS hops FROM walks GROUP BY ALL
"""

LINEAGE_REFRESH_ORDER = f"""
WITH RECURSIVE {_LINEAGE_PATH_CTES},
datasets AS (SELECT dataset FROM current UNION SELECT upstream FROM edges),
reached AS (
    SELECT downstream AS dataset, max(hops) AS depth,
        bool_or(upstream IN (SELECT upstream FROM walks WHERE upstream = downstream)) AS after_loop
    FROM walks GROUP BY downstream)
SELECT dataset, coalesce(len(inputs), 0) AS input_count,
    CASE WHEN after_loop THEN NULL ELSE coalesce(depth, 0) END AS stage,
    coalesce(after_loop, false) AS blocked
FROM datasets LEFT JOIN current USING (dataset) LEFT JOIN reached USING (dataset)
"""

FAILURE_IMPACT = f"""
WITH RECURSIVE {_LINEAGE_PATH_CTES},
statuses AS (
    SELECT origin.flow_name, {FLOW_STATUS} AS status
    FROM run_log WHERE event_type = 'flow_progress' AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY origin.flow_name ORDER BY timestamp DESC, id DESC) = 1),
failed AS (SELECT flow_name FROM statuses WHERE status = 'FAILED' AND flow_name IS NOT NULL),
reached AS (
    SELECT flow_name AS dataset, flow_name AS failed_flow, 0 AS hops FROM failed
    UNION ALL
    SELECT downstream, upstream, hops FROM walks WHERE upstream IN (FROM failed))
FROM reached QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY hops, failed_flow) = 1
"""
