"""Call-centre activity reports built from export lines: ``line_id, folder, line``.

A record may be re-exported after an update. The line with the highest ``line_id`` is the latest.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, zeroifnull

from millrace.functions.binding import expand_struct
from millrace.functions.casts import (
    number,
    seconds_between,
    utc_date,
    utc_time,
    whole_number,
)
from millrace.functions.json_text import json_boolean, json_fields
from millrace.operators.joins import sum_by_keys, join_null_safe
from millrace.sources.tables import read_dataset

FieldParser = Callable[[Column], Column]

CALLS = "AttemptsRawData"
LEGS = "PbxBillingData"
LEADS = "MailingInformation"

# Maps each foreign key in a call attempt to the export folder it references.
CALL_REFERENCES = {
    "campaign_id": "Campaign",
    "agent_id": "Users",
    "direction_id": "Info_CallDirection",
    "disposition_id": "Disposition",
    "mailing_id": LEADS,
}


def as_text(text: Column) -> Column:
    return text


def answered(_: Column) -> Column:
    """Parse ``answered`` from the raw line, as extracted text can't tell booleans from strings."""
    return json_boolean(col("line"), "answered")


def parse_records(lines_df: DataFrame, folder: str, **fields: FieldParser) -> DataFrame:
    """Parse the folder's lines into ``line_id`` and ``fields``, applying each field's parser."""
    extracted_df = lines_df.where(col("folder") == folder).select(
        "line_id", "line", expand_struct(json_fields(col("line"), list(fields)))
    )
    parsed_cols = (parser(col(name)).alias(name) for name, parser in fields.items())
    return extracted_df.select("line_id", *parsed_cols)


def get_latest_records(
    lines_df: DataFrame, folder: str, key: str, **fields: FieldParser
) -> DataFrame:
    """Return the latest record in ``folder`` for each non-null integer ``key``."""
    return (
        parse_records(lines_df, folder, **{key: whole_number}, **fields)
        .where(col(key).isNotNull())
        .groupBy(key)
        .agg(*(max_by(name, "line_id").alias(name) for name in fields))
    )


def daily_campaign_metrics(lines_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Aggregate calls, answered calls, talk time and cost per campaign and day.

    Billing legs are summed per call before the join, and campaign names are joined after the
    aggregation, so neither a call with many legs nor a dominant campaign causes join skew.
    """
    calls_df = get_latest_records(
        lines_df,
        CALLS,
        "call_id",
        campaign_id=whole_number,
        started_at=utc_date,
        answered=lambda text: text == "true",
        talk_seconds=whole_number,
    )
    legs_df = get_latest_records(
        lines_df, LEGS, "leg_id", call_id=whole_number, cost=number
    )
    costs_df = legs_df.groupBy("call_id").agg(F.sum("cost").alias("cost"))
    daily_df = (
        calls_df.join(costs_df, "call_id", "left")
        .groupBy("campaign_id", col("started_at").alias("call_date"))
        .agg(
            count("*").alias("call_count"),
            count_if("answered").alias("answered_count"),
            zeroifnull(F.sum("talk_seconds")).alias("talk_seconds"),
            zeroifnull(F.sum("cost")).alias("cost"),
        )
    )
    enriched_df = _join_lookup_name(
        daily_df, lookups_df, "Campaign", "campaign_id", "name", "campaign_name"
    )
    return enriched_df.select(
        "campaign_id", "call_date", "campaign_name", *daily_df.columns[2:]
    )


def agent_status_time(lines_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Return the interval count and total seconds per agent and status.

    Intervals are deduplicated. Those with no end time, or that end before they start, are excluded.
    """
    intervals_df = parse_records(
        lines_df,
        "AgentStateRawData",
        agent_id=whole_number,
        status_id=whole_number,
        started_at=utc_time,
        ended_at=utc_time,
    )
    duration = seconds_between(col("started_at"), col("ended_at"))
    totals_df = (
        intervals_df.where("agent_id IS NOT NULL AND ended_at >= started_at")
        .drop("line_id")
        .distinct()
        .groupBy("agent_id", "status_id")
        .agg(
            count("*").alias("spell_count"),
            F.sum(duration).cast("double").alias("total_seconds"),
        )
    )
    enriched_df = _join_lookup_name(
        totals_df, lookups_df, "Users", "agent_id", "name", "agent_name"
    )
    enriched_df = _join_lookup_name(
        enriched_df,
        lookups_df,
        "Info_AgentStatus",
        "status_id",
        "description",
        "status_name",
    )
    return enriched_df.select(
        "agent_id", "status_id", "agent_name", "status_name", *totals_df.columns[2:]
    )


def find_dangling_references(lines_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Find foreign keys in calls with no matching record, indicating a missing or stale export."""
    id_parsers = dict.fromkeys(CALL_REFERENCES, whole_number)
    calls_df = get_latest_records(lines_df, CALLS, "call_id", **id_parsers)
    references_df = calls_df.unpivot([], list(id_parsers), "field", "id").withColumn(
        "call_count", lit(1)
    )
    definition_dfs = (
        parse_records(
            lines_df.unionByName(lookups_df), folder, **{field: whole_number}
        ).select(
            lit(field).alias("field"),
            col(field).alias("id"),
            lit(1).alias("definitions"),
        )
        for field, folder in CALL_REFERENCES.items()
    )
    counts_df = sum_by_keys(["field", "id"], references_df, *definition_dfs)
    return counts_df.where("id IS NOT NULL AND definitions = 0").drop("definitions")


def dialer_campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily campaign metrics for the call-centre exports in ``data_dir``."""
    return daily_campaign_metrics(*_read_exports(spark, data_dir))


def dialer_agent_status_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's time per status for the call-centre exports in ``data_dir``."""
    return agent_status_time(*_read_exports(spark, data_dir))


def dialer_unknown_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched IDs and their call counts for the call-centre exports in ``data_dir``."""
    return find_dangling_references(*_read_exports(spark, data_dir))


def _join_lookup_name(
    df: DataFrame, lookups_df: DataFrame, folder: str, key: str, field: str, alias: str
) -> DataFrame:
    names_df = get_latest_records(lookups_df, folder, key, **{field: as_text})
    return join_null_safe(df, names_df.withColumnRenamed(field, alias), [key])


def _read_exports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_dataset(spark, data_dir, name)
        for name in ("dialer_lines", "dialer_lookup_lines")
    ]
