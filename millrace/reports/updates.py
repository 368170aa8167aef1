"""Run log reports on job updates, flow output and user actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    struct,
    when,
    zeroifnull,
)

from millrace.functions.casts import number, whole_number
from millrace.operators.graph import nearest_origins
from millrace.operators.joins import union_by_name
from millrace.reports.data_quality import extract_flow_counts, extract_rule_outcomes
from millrace.reports.lineage import (
    get_current_lineage_edges,
    parse_dataset_definitions,
)
from millrace.reports.log_entries import details_of, get_entries_by_type
from millrace.sources.tables import read_dataset

# Terminal update states in order of precedence, in case an update reports more than one.
TERMINAL_STATES = ("FAILED", "CANCELED", "COMPLETED")


def user_audit(log_df: DataFrame) -> DataFrame:
    """Return the timestamp, action and user name of each user action."""
    return get_entries_by_type(log_df, "user_action").select(
        "timestamp", "action", "user_name"
    )


def flow_volumes(log_df: DataFrame) -> DataFrame:
    """Sum output and dropped rows by flow and day, using only entries that report output."""
    output_rows = col("metrics.num_output_rows")
    return (
        get_entries_by_type(log_df, "flow_progress")
        .where(output_rows.isNotNull())
        .groupBy("origin.flow_name", col("timestamp").cast("date").alias("date"))
        .agg(
            F.sum(number(output_rows)).alias("num_output_rows"),
            F.sum(number(col("data_quality.dropped_records"))).alias("dropped_records"),
        )
        .orderBy("flow_name", "date")
    )


def summarize_updates(log_df: DataFrame) -> DataFrame:
    """Return each update's start and end times, outcome, and flow, output row and error counts."""
    entries_df = log_df.where("origin.update_id IS NOT NULL").select(
        "origin.*",
        "timestamp",
        "level",
        details_of("update_progress")["state"].alias("state"),
        details_of("flow_progress")["metrics"]["num_output_rows"].alias("written"),
    )
    reached_states = (
        when(bool_or(col("state") == state), state) for state in TERMINAL_STATES
    )
    return entries_df.groupBy("update_id").agg(
        F.min("job_name").alias("job_name"),
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        coalesce(*reached_states, lit("UNFINISHED")).alias("outcome"),
        count_distinct("flow_name").alias("flow_count"),
        zeroifnull(F.sum(whole_number(col("written")))).alias("output_rows"),
        count_if(col("level") == "ERROR").alias("error_count"),
    )


def summarize_datasets(log_df: DataFrame) -> DataFrame:
    """Summarize inputs, row counts and rule outcomes for each update and dataset it defines."""
    definitions_df = parse_dataset_definitions(log_df).select(
        "update_id",
        "dataset",
        lit(True).alias("defined"),
        explode_outer("inputs").alias("input"),
    )
    outcomes_df = extract_rule_outcomes(log_df, count_type="string").select(
        "origin.update_id",
        "dataset",
        whole_number(col("passed_records")).alias("passing_records"),
        whole_number(col("failed_records")).alias("failing_records"),
    )
    metric_cols = (
        "output_rows",
        "dropped_records",
        "passing_records",
        "failing_records",
    )
    return (
        union_by_name(definitions_df, extract_flow_counts(log_df), outcomes_df)
        .groupBy("update_id", "dataset")
        .agg(
            bool_or("defined").alias("defined"),
            count_distinct("input").alias("input_count"),
            *(zeroifnull(F.sum(name)).alias(name) for name in metric_cols),
        )
        .where("defined")
        .drop("defined")
    )


def summarize_flows(log_df: DataFrame) -> DataFrame:
    """Return each flow's latest status by entry timestamp, and its totals across all updates."""
    progress_df = get_entries_by_type(
        log_df.where("origin.flow_name IS NOT NULL"), "flow_progress"
    )
    status = col("status")
    output_rows = whole_number(col("metrics.num_output_rows"))
    status_entry = struct("timestamp", "id", status, "origin.update_id")
    return (
        progress_df.groupBy("origin.flow_name")
        .agg(
            F.max(when(status.isNotNull(), status_entry)).alias("newest"),
            F.max("timestamp").alias("last_seen"),
            count_if(status == "FAILED").alias("failure_count"),
            zeroifnull(F.sum(output_rows)).alias("output_rows"),
        )
        .select(
            "flow_name",
            "newest.status",
            "newest.update_id",
            "last_seen",
            "failure_count",
            "output_rows",
        )
    )


def find_stale_datasets(log_df: DataFrame) -> DataFrame:
    """Find datasets that are stale because their own or an upstream flow last reported a failure.

    Each row includes the nearest ``failed_flow``, which should be fixed first.
    """
    failed_df = (
        summarize_flows(log_df)
        .where("status = 'FAILED'")
        .select(col("flow_name").alias("origin"))
    )
    stale_df = nearest_origins(get_current_lineage_edges(log_df).dropna(), failed_df)
    return stale_df.selectExpr("node AS dataset", "origin AS failed_flow", "hops")


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audit trail of user actions for the run log in ``data_dir``."""
    return user_audit(read_dataset(spark, data_dir, "run_log"))


def flow_metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts per flow for the run log in ``data_dir``."""
    return flow_volumes(read_dataset(spark, data_dir, "run_log"))


def update_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize updates for the run log in ``data_dir``."""
    return summarize_updates(read_dataset(spark, data_dir, "run_log"))


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report datasets blocked by failed flows, according to the run log in ``data_dir``."""
    return find_stale_datasets(read_dataset(spark, data_dir, "run_log"))
