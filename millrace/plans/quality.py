"""Load data with quality rules that drop invalid rows, only count them, or fail the load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from millrace.events import RAW_PARTITIONS
from millrace.functions.binding import bind_once
from millrace.functions.casts import number
from millrace.functions.json_text import json_field
from millrace.operators.append import append
from millrace.operators.joins import sum_by_keys, join_null_safe, broadcast_if_small
from millrace.operators.rules import OnViolation, Rule, count_rule_results
from millrace.session import materialize
from millrace.sources.catalog import TableSpec, create_table
from millrace.sources.exports import SOURCE_FILE
from millrace.sources.tables import dataset_path, read_dataset, stream_table
from millrace.sources.workspace import Workspace
from millrace.streaming.runner import AVAILABLE_NOW, Batch, run_stream


def valid_uuid() -> Rule:
    """Return a rule that drops events without a uuid."""
    return Rule("valid_uuid", "uuid IS NOT NULL", OnViolation.DROP)


def valid_page_title() -> Rule:
    """Return a rule that counts events without a page title but keeps them."""
    title = json_field(col("event_properties"), "current_page_title")
    return Rule("valid_current_page_title", title.isNotNull(), OnViolation.KEEP)


def valid_click_count() -> Rule:
    """Return a rule that fails the load if any event lacks a positive click count."""
    click_count = bind_once(json_field(col("event_properties"), "click_count"), number)
    return Rule("valid_count", click_count > 0, OnViolation.FAIL)


def load_with_rule(
    stream: DataFrame,
    table: str,
    checkpoint_dir: str,
    rule: Rule,
    *,
    count_by: Sequence[str],
    every: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append ``stream`` to ``table``, applying ``rule``.

    Each batch also appends pass/fail counts, grouped by ``count_by``, to ``<table>_rule_counts``.
    """
    spark = stream.sparkSession
    spec = TableSpec(table, comment=f"Rows loaded under the rule {rule.name}")
    target_table = create_table(spark, spec, stream.schema)
    spec = TableSpec(
        _rule_counts_table_name(table), comment=f"Outcomes of the rules of {table}"
    )
    counts_table = create_table(
        spark, spec, count_rule_results(stream, rule, count_by).schema
    )

    def write_batch(batch: Batch) -> None:
        batch.append(batch.rows, target_table, [rule])
        batch.append(count_rule_results(batch.rows, rule, count_by), counts_table)

    return run_stream(
        stream, write_batch, name=table, progress=checkpoint_dir, every=every
    )


def summarize_rule_counts(
    spark: SparkSession, table: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the pass/fail counts from ``load_with_rule`` and the current row count, per group."""
    return sum_by_keys(
        group_cols,
        spark.table(_rule_counts_table_name(table)).select(
            *group_cols, "passed_records", "failed_records"
        ),
        spark.table(table).select(*group_cols, lit(1).alias("written_records")),
    )


def publish_passing_loads(
    df: DataFrame,
    table: str,
    rule: Rule,
    group_cols: Sequence[str],
    checkpoint_dir: str,
) -> DataFrame:
    """Treat each group in ``df`` as a load and append those with no violations to ``table``.

    All loads are validated in one pass and published in another. Returns one row per load, with the
    ``rule``, its counts, and a ``status`` of ``completed`` or ``failed``. These rows are also
    appended to ``<table>_verdicts``.

    ``checkpoint_dir`` identifies this particular input batch: calling again with the same
    directory only completes the writes that an earlier call did not finish.
    """
    spark = df.sparkSession
    status = when(col("failed_records") == 0, "completed").otherwise("failed")
    results_df = materialize(
        count_rule_results(df, rule, group_cols).withColumn("status", status)
    )
    passing_keys_df = broadcast_if_small(
        results_df.where("status = 'completed'").select(*group_cols)
    )
    spec = TableSpec(
        table, comment=f"Loads in which every row met the rule {rule.name}"
    )
    target_table = create_table(spark, spec, df.schema)
    valid_df = join_null_safe(df, passing_keys_df, group_cols, "semi")
    append(
        valid_df,
        target_table,
        load=rule.name,
        receipt=f"{checkpoint_dir}/published.json",
    )
    spec = TableSpec(
        f"{table}_verdicts", comment=f"Which loads of {table} passed which rule"
    )
    results_table = create_table(spark, spec, results_df.schema)
    append(
        results_df,
        results_table,
        load=rule.name,
        receipt=f"{checkpoint_dir}/verdicts.json",
    )
    return results_df


def expect_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw events from ``data_dir``, dropping those without a uuid; return counts per file."""
    return _load_and_summarize(spark, data_dir, valid_uuid(), [SOURCE_FILE])


def expect_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw events from ``data_dir``; count missing page titles per app and event type."""
    return _load_and_summarize(spark, data_dir, valid_page_title(), RAW_PARTITIONS)


def expect_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw events for each app and event type only if all their click counts are valid."""
    workspace = Workspace.create(spark)
    table = workspace.table("published")
    checkpoint_dir = workspace.progress("published")
    raw_df = read_dataset(spark, data_dir, "raw_events")
    results_df = publish_passing_loads(
        raw_df, table, valid_click_count(), RAW_PARTITIONS, checkpoint_dir
    )
    published_counts_df = spark.table(table).groupBy(*RAW_PARTITIONS).count()
    return join_null_safe(results_df, published_counts_df, RAW_PARTITIONS).select(
        *RAW_PARTITIONS,
        "status",
        (col("passed_records") + col("failed_records")).alias("checked_records"),
        "failed_records",
        zeroifnull("count").alias("published_records"),
    )


def _load_and_summarize(
    spark: SparkSession, data_dir: str, rule: Rule, group_cols: Sequence[str]
) -> DataFrame:
    workspace = Workspace.create(spark)
    table = workspace.table("events")
    raw_stream = stream_table(spark, dataset_path(data_dir, "raw_events"))
    load_with_rule(
        raw_stream, table, workspace.progress("events"), rule, count_by=group_cols
    )
    return summarize_rule_counts(spark, table, group_cols)


def _rule_counts_table_name(table: str) -> str:
    return f"{table}_rule_counts"
