"""Reports on the data quality rule results recorded in the run log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, lag, try_divide, zeroifnull

from millrace.functions.binding import expand_struct
from millrace.functions.casts import whole_number
from millrace.functions.json_text import UNLIMITED_PARSER_OPTIONS
from millrace.operators.joins import sum_by_keys, join_null_safe
from millrace.reports.log_entries import get_entries_by_type, filter_by_latest_update
from millrace.sources.tables import read_dataset


def extract_rule_outcomes(log: DataFrame, count_type: str = "int") -> DataFrame:
    """Return one row per flow progress entry and rule.

    Counts that cannot be parsed as ``count_type`` are null.
    """
    count_fields = f"passed_records {count_type}, failed_records {count_type}"
    schema = f"dataset string, name string, {count_fields}"
    return (
        get_entries_by_type(log, "flow_progress")
        .select(
            "timestamp", "origin", explode("data_quality.expectations").alias("outcome")
        )
        .select(
            "timestamp",
            "origin",
            expand_struct(from_json("outcome", schema, UNLIMITED_PARSER_OPTIONS)),
        )
        .withColumnRenamed("name", "expectation")
    )


def extract_flow_counts(log: DataFrame) -> DataFrame:
    """Return ``update_id, dataset, output_rows, dropped_records`` for each flow progress entry."""
    return get_entries_by_type(log, "flow_progress").select(
        "origin.update_id",
        col("origin.flow_name").alias("dataset"),
        whole_number(col("metrics.num_output_rows")).alias("output_rows"),
        whole_number(col("data_quality.dropped_records")).alias("dropped_records"),
    )


def rule_totals(log: DataFrame) -> DataFrame:
    """Sum the passing and failing record counts per dataset and rule."""
    return (
        extract_rule_outcomes(log)
        .groupBy("dataset", "expectation")
        .agg(
            F.sum("passed_records").alias("passing_records"),
            F.sum("failed_records").alias("failing_records"),
        )
    )


def rule_and_flow_totals(log: DataFrame) -> DataFrame:
    """Join ``rule_totals`` with the dropped and output row counts of each dataset's flow."""
    flow_counts = extract_flow_counts(log).select(
        "dataset", "dropped_records", "output_rows"
    )
    return join_null_safe(
        rule_totals(log), sum_by_keys(["dataset"], flow_counts), ["dataset"]
    )


def daily_failure_rates(log: DataFrame) -> DataFrame:
    """Return each rule's daily failure rate and its rate on the previous day with results."""
    passing = col("passing_records")
    failing = col("failing_records")
    rule_window = Window.partitionBy("dataset", "expectation").orderBy("date")
    return (
        extract_rule_outcomes(log)
        .groupBy(col("timestamp").cast("date").alias("date"), "dataset", "expectation")
        .agg(
            zeroifnull(F.sum("passed_records")).alias("passing_records"),
            zeroifnull(F.sum("failed_records")).alias("failing_records"),
        )
        .withColumn("failure_rate", try_divide(failing, passing + failing))
        .withColumn("previous_rate", lag("failure_rate").over(rule_window))
    )


def data_quality_latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update's rule totals from the run log in ``data_dir``."""
    return rule_totals(
        filter_by_latest_update(read_dataset(spark, data_dir, "run_log"))
    )


def data_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's daily failure rate from the run log in ``data_dir``."""
    return daily_failure_rates(read_dataset(spark, data_dir, "run_log"))
