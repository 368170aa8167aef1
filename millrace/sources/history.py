"""Table write history, stored in the table directory so it persists as long as the data."""

import re
from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import StrEnum
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, row_number

from millrace.sources.layout import describe_table
from millrace.sources.storage import StoragePath
from millrace.sources.tables import create_local_dataframe

_HISTORY_SCHEMA = "written_at timestamp_ntz, writer string, run string, operation string, rows_added bigint"


class Operation(StrEnum):
    APPEND = "append"
    MERGE = "merge"
    COMPACT = "compact"
    # Full overwrite: this write replaces all existing rows.
    REPLACE = "replace"


@dataclass(frozen=True)
class Load:
    """Write metadata: the ``name`` used in file names, the operation and the job's ``run`` ID."""

    name: str
    operation: Operation = Operation.APPEND
    run: str = field(default_factory=lambda: uuid4().hex)


def record_write(
    spark: SparkSession,
    location: str,
    load: Load,
    rows_added: int,
    write_id: str | None = None,
) -> None:
    """Record a write in the history of the table at ``location``. Idempotent per ``write_id``."""
    entry_path = _folder(spark, location) / f"{write_id or uuid4().hex}.json"
    if not entry_path.exists():
        entry_path.write_json(
            {
                "written_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
                "writer": load.name,
                "run": load.run,
                "operation": load.operation,
                "rows_added": rows_added,
            }
        )


def get_write_history(spark: SparkSession, table_name: str) -> DataFrame:
    """Return one row per append, micro-batch, merge, compaction or replacement of the table.

    ``table_rows`` is the table's row count after each write, based only on recorded writes.
    """
    history_dir = _folder(spark, describe_table(spark, table_name)["location"])
    has_history = history_dir.exists()
    history_df = (
        spark.read.json(str(history_dir), _HISTORY_SCHEMA)
        if has_history
        else create_local_dataframe(spark, [], _HISTORY_SCHEMA)
    )
    order_by = ("written_at", "run", "writer")
    replacement_count = count_if(col("operation") == Operation.REPLACE.value)
    version_window = Window.partitionBy("era").orderBy(*order_by)
    return (
        history_df.withColumn("era", replacement_count.over(Window.orderBy(*order_by)))
        .withColumn("table_rows", F.sum("rows_added").over(version_window))
        .drop("era")
    )


def get_run_history(spark: SparkSession, table_name: str) -> DataFrame:
    """Aggregate ``get_write_history`` to one row per job run and operation, numbered from 1."""
    runs = get_write_history(spark, table_name).groupBy("run", "operation")
    return runs.agg(
        F.max("written_at").alias("ended_at"),
        count("*").alias("write_count"),
        F.sum("rows_added").alias("rows_added"),
        max_by("table_rows", "written_at").alias("table_rows"),
    ).withColumn("run_number", row_number().over(Window.orderBy("ended_at", "run")))


def _folder(spark: SparkSession, location: str) -> StoragePath:
    """Return the history directory, which all versions of a fully overwritten table share."""
    return StoragePath(spark, re.sub(r"/version-\w{32}$", "", location)) / "_history"
