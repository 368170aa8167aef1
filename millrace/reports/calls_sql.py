"""DuckDB reference queries for the call-centre reports."""

from millrace.functions.duckdb_sql import (
    json_object,
    json_text,
    number,
    seconds_between,
    utc_time,
    whole_number,
)


def _text(name: str) -> str:
    return json_text("line", name)


def _id_column_sql(name: str) -> str:
    return f"{whole_number(_text(name))} AS {name}"


def _latest_records_sql(table: str, folder: str, key: str, *columns: str) -> str:
    return f"""
    SELECT unnest(arg_max(record, line_id))
    FROM (
        SELECT line_id, {_id_column_sql(key)}, {", ".join(columns)} FROM {table} WHERE folder = '{folder}'
    ) AS record
    WHERE {key} IS NOT NULL
    GROUP BY {key}
    """


def _unknown_ids_sql(field: str, folder: str) -> str:
    return f"""
    SELECT '{field}' AS field, {field} AS id, count(*) AS call_count
    FROM ({_latest_records_sql("dialer_lines", "AttemptsRawData", "call_id", _id_column_sql(field))})
    ANTI JOIN (
        SELECT {_id_column_sql(field)} FROM (FROM dialer_lines UNION ALL FROM dialer_lookup_lines)
        WHERE folder = '{folder}') USING ({field})
    WHERE {field} IS NOT NULL
    GROUP BY ALL
    """


_CALLS = _latest_records_sql(
    "dialer_lines",
    "AttemptsRawData",
    "call_id",
    _id_column_sql("campaign_id"),
    _id_column_sql("talk_seconds"),
    f"{_text('started_at')} AS started_at",
    f"{_text('answered')} = 'true' AS answered",
)
_LEGS = _latest_records_sql(
    "dialer_lines",
    "PbxBillingData",
    "leg_id",
    _id_column_sql("call_id"),
    f"{number(_text('cost'))} AS cost",
)
_LOOKUPS = "dialer_lookup_lines"
_CAMPAIGNS = _latest_records_sql(
    _LOOKUPS, "Campaign", "campaign_id", f"{_text('name')} AS campaign_name"
)
_AGENTS = _latest_records_sql(
    _LOOKUPS, "Users", "agent_id", f"{_text('name')} AS agent_name"
)
_STATUSES = _latest_records_sql(
    _LOOKUPS, "Info_AgentStatus", "status_id", f"{_text('description')} AS status_name"
)

DIALER_CAMPAIGN_DAILY = f"""
WITH legs AS ({_LEGS})
SELECT campaign_id, {utc_time("started_at")}::DATE AS call_date, campaign_name,
    count(*) AS call_count, count(*) FILTER (answered) AS answered_count,
    coalesce(sum(talk_seconds), 0)::BIGINT AS talk_seconds,
    coalesce(sum((SELECT sum(cost) FROM legs WHERE legs.call_id = calls.call_id)), 0) AS cost
FROM ({_CALLS}) AS calls LEFT JOIN ({_CAMPAIGNS}) USING (campaign_id)
GROUP BY 1, 2, 3
"""

DIALER_AGENT_STATUS_TIME = f"""
WITH states AS (
    SELECT {_id_column_sql("agent_id")}, {_id_column_sql("status_id")},
        {_text("started_at")} AS started_at, {_text("ended_at")} AS ended_at
    FROM dialer_lines WHERE folder = 'AgentStateRawData'),
spells AS (
    SELECT DISTINCT agent_id, status_id,
        {utc_time("started_at")} AS started, {utc_time("ended_at")} AS ended
    FROM states)
SELECT agent_id, status_id, agent_name, status_name, count(*) AS spell_count,
    sum({seconds_between("started", "ended")}) AS total_seconds
FROM spells
LEFT JOIN ({_AGENTS}) USING (agent_id)
LEFT JOIN ({_STATUSES}) USING (status_id)
WHERE agent_id IS NOT NULL AND ended >= started
GROUP BY ALL
"""

DIALER_UNKNOWN_IDS = f"""
{_unknown_ids_sql("campaign_id", "Campaign")} UNION ALL
{_unknown_ids_sql("agent_id", "Users")} UNION ALL
{_unknown_ids_sql("direction_id", "Info_CallDirection")} UNION ALL
{_unknown_ids_sql("disposition_id", "Disposition")} UNION ALL
{_unknown_ids_sql("mailing_id", "MailingInformation")}
"""

_ANSWERED = f"({json_object('line')} -> 'answered')::VARCHAR"
_CALL_DETAILS = _latest_records_sql(
    "dialer_lines",
    "AttemptsRawData",
    "call_id",
    *map(
        _id_column_sql,
        ("mailing_id", "campaign_id", "agent_id", "disposition_id", "talk_seconds"),
    ),
    f"{_text('started_at')} AS started_at",
    f"CASE {_ANSWERED} WHEN 'true' THEN true WHEN 'false' THEN false END AS answered",
)
_LEADS = _latest_records_sql(
    "dialer_lines", "MailingInformation", "mailing_id", f"{_text('user_id')} AS user_id"
)
_DISPOSITIONS = _latest_records_sql(
    _LOOKUPS, "Disposition", "disposition_id", f"{_text('name')} AS disposition_name"
)

DIALER_CALLS_CLEAN = f"""
SELECT call_id, mailing_id, campaign_id, agent_id, disposition_id,
    {utc_time("started_at")} AS started_at, answered, talk_seconds,
    campaign_name, agent_name, disposition_name, user_id,
    coalesce(leg_count, 0) AS leg_count, coalesce(cost, 0) AS cost
FROM ({_CALL_DETAILS})
LEFT JOIN ({_CAMPAIGNS}) USING (campaign_id)
LEFT JOIN ({_AGENTS}) USING (agent_id)
LEFT JOIN ({_DISPOSITIONS}) USING (disposition_id)
LEFT JOIN ({_LEADS}) USING (mailing_id)
LEFT JOIN (
    SELECT call_id, count(*) AS leg_count, sum(cost) AS cost FROM ({_LEGS}) GROUP BY call_id
) USING (call_id)
"""

DIALER_LEAD_OUTCOMES = f"""
WITH leads AS (
    SELECT mailing_id, user_id, count(call_id) AS call_count,
        min({utc_time("started_at")}) FILTER (answered) AS reached_at
    FROM ({_LEADS}) LEFT JOIN ({_CALL_DETAILS}) USING (mailing_id)
    GROUP BY 1, 2),
used AS (
    SELECT user_id AS account, uuid, {utc_time("event_time")} AS used_at
    FROM raw_events WHERE user_id <> '' AND uuid NOTNULL)
SELECT leads.*, count(DISTINCT uuid) AS events_after, min(used_at) AS returned_at
FROM leads LEFT JOIN used ON account = user_id AND used_at > reached_at
GROUP BY ALL
"""
