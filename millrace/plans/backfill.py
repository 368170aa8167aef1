"""Backfill the warehouse table, which a legacy loader maintains, from the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, day, month, year

from millrace.functions.casts import utc_date
from millrace.operators.append import written_by
from millrace.operators.insert_only import insert_missing
from millrace.operators.rules import AuditCounts
from millrace.sources.catalog import Table, TableSpec, replace_table
from millrace.sources.tables import read_dataset
from millrace.sources.workspace import Workspace

BACKFILL = "backfill"


def backfill_warehouse(raw_df: DataFrame, warehouse: Table) -> AuditCounts:
    """Insert one row, under its UTC event date, for each raw uuid missing from ``warehouse``."""
    rows = raw_df.withColumn("date", utc_date(col("event_time"))).select(
        "uuid",
        col("app").alias("id_app"),
        "event_type",
        col("user_id").alias("id_user"),
        year("date").alias("year"),
        month("date").alias("month"),
        day("date").alias("day"),
    )
    return insert_missing(rows, warehouse, "uuid", load=BACKFILL)


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the warehouse table in ``data_dir``; return it with new rows flagged."""
    spec = TableSpec(Workspace.create(spark).table("warehouse_events"))
    warehouse = replace_table(read_dataset(spark, data_dir, "warehouse_events"), spec)
    backfill_warehouse(read_dataset(spark, data_dir, "raw_events"), warehouse)
    return warehouse.read().withColumn("inserted", written_by(BACKFILL))
