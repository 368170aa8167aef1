"""Monitoring job: snapshot a stored run log and publish reports derived from it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.reports.data_quality import rule_totals
from millrace.reports.lineage import extract_flow_definitions
from millrace.reports.log_entries import (
    flatten_origin,
    filter_by_update,
    register_log_view,
    register_latest_update_id,
)
from millrace.reports.updates import summarize_datasets, flow_volumes, user_audit
from millrace.session import run_concurrently
from millrace.sources.catalog import Table, TableSpec, replace_table
from millrace.sources.layout import TableLayout
from millrace.sources.tables import dataset_path
from millrace.sources.workspace import Workspace
from millrace.streaming.run_log import run_log_path


@dataclass(frozen=True)
class MonitoringReports:
    """Results of one monitoring run. Each report is stored in a table named after its field."""

    latest_update_id: str | None
    run_log_snapshot: Table
    flow_volumes: Table
    user_audit: Table
    latest_lineage: Table
    latest_rule_totals: Table
    latest_datasets: Table


def snapshot_run_log(spark: SparkSession, path: str, table: str) -> Table:
    """Copy the run log at ``path`` to ``table``, overwriting any previous snapshot."""
    log_df = spark.read.parquet(f"{path}/{TableLayout.of(spark, path).folder()}")
    return replace_table(log_df, TableSpec(table, comment="Snapshot of the run log"))


def monitor_run_log(
    spark: SparkSession, storage: str, database: str
) -> MonitoringReports:
    """Rebuild the monitoring tables in ``database`` from the run log under ``storage``.

    All reports read the same snapshot, so they are consistent even while jobs keep logging. The
    ``event_log`` view and ``${latest_update.id}`` variable stay in the session for later queries.
    """
    snapshot = snapshot_run_log(
        spark, run_log_path(storage), f"{database}.run_log_snapshot"
    )
    log_df = snapshot.read()
    register_log_view(log_df)
    update_id = register_latest_update_id(log_df)
    latest_update_df = filter_by_update(log_df, update_id)
    reports = {
        "flow_volumes": flow_volumes(log_df),
        "user_audit": user_audit(log_df),
        "latest_lineage": extract_flow_definitions(latest_update_df),
        "latest_rule_totals": rule_totals(latest_update_df),
        "latest_datasets": summarize_datasets(latest_update_df),
    }

    def publish_report(name: str) -> Table:
        return replace_table(reports[name], TableSpec(f"{database}.{name}"))

    report_tables = run_concurrently(spark, publish_report, reports)
    return MonitoringReports(update_id, snapshot, **dict(zip(reports, report_tables)))


def run_log_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the run log in ``data_dir`` to a table and return its rows."""
    table = Workspace.create(spark).table("run_log_snapshot")
    return flatten_origin(
        snapshot_run_log(spark, dataset_path(data_dir, "run_log"), table).read()
    )
