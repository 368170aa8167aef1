"""Streaming aggregates updated on every micro-batch, with no cutoff for late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.casts import truncate_to_hour, utc_time
from millrace.reports.updates import summarize_flows
from millrace.sources.tables import dataset_path, stream_table
from millrace.sources.workspace import Workspace
from millrace.streaming.dedup import count_and_flag_first_occurrences
from millrace.streaming.revisions import (
    latest_revisions_sql,
    with_revision,
    open_revisions_table,
)
from millrace.streaming.runner import AVAILABLE_NOW, append_stateful_stream

HOURLY_KEYS = ("hour_start", "app", "event_type")


def upsert_aggregate_stream(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    view_name: str,
    progress: str,
    *,
    every: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert a streaming aggregate and expose its current rows through ``view_name``.

    Each batch appends only its changed rows to ``<view_name>_revisions``, and the view selects the
    latest revision per key. Writes are append-only, so concurrent readers are unaffected.
    """
    spark = aggregate_df.sparkSession
    revisions_table = open_revisions_table(spark, view_name, aggregate_df.schema)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {view_name} AS {latest_revisions_sql(view_name, keys)}"
    )
    return append_stateful_stream(
        aggregate_df,
        revisions_table,
        progress,
        every=every,
        prepare=lambda batch: with_revision(batch.rows, batch),
        output_mode="update",
    )


def hourly_counts(raw_df: DataFrame) -> DataFrame:
    """Count rows and distinct events by hour of ``event_time``, app and event type.

    Structured Streaming does not support distinct counts, so count first occurrences instead.
    """
    hour_start = truncate_to_hour(col("time")).alias("hour_start")
    events_df = (
        raw_df.select(
            utc_time(col("event_time")).alias("time"), "app", "event_type", "uuid"
        )
        .dropna(subset=["time"])
        .select(hour_start, "app", "event_type", "uuid")
    )
    is_first = col("is_first")
    return (
        count_and_flag_first_occurrences(events_df)
        .groupBy(*HOURLY_KEYS)
        .agg(
            F.sum(when(~is_first, col("copies"))).alias("row_count"),
            count(when(is_first, col("uuid"))).alias("event_count"),
        )
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw events in ``data_dir`` into an hourly counts view and return its rows."""
    workspace = Workspace.create(spark)
    view_name = workspace.table("hourly_counts")
    raw_df = stream_table(spark, dataset_path(data_dir, "raw_events"))
    upsert_aggregate_stream(
        hourly_counts(raw_df),
        HOURLY_KEYS,
        view_name,
        workspace.progress("hourly_counts"),
    )
    return spark.table(view_name)


def stream_flow_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log in ``data_dir`` into a flow status view and return its rows."""
    workspace = Workspace.create(spark)
    view_name = workspace.table("flow_status")
    log_df = stream_table(spark, dataset_path(data_dir, "run_log"))
    upsert_aggregate_stream(
        summarize_flows(log_df),
        ["flow_name"],
        view_name,
        workspace.progress("flow_status"),
    )
    return spark.table(view_name)
