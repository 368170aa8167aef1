"""Batch-level and file-level load history for streams."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, regexp_extract, substring_index
from pyspark.sql.types import StructType

from millrace.operators.rules import AuditCounts
from millrace.sources.catalog import Table, TableSpec, create_table
from millrace.sources.exports import SOURCE_FILE, SOURCE_URI
from millrace.sources.files import decode_path, relative_to
from millrace.sources.storage import StoragePath
from millrace.streaming.runner import AfterWrite, Batch, commit_markers_folder

_COMMIT_MARKER_SCHEMA = (
    "load string, written_at timestamp_ntz, table_name string,"
    " counts struct<input_rows: bigint, output_rows: bigint, failed: map<string, bigint>>"
)
_FILE_HISTORY_SCHEMA = (
    f"stream string, batch_id bigint, loaded_at timestamp_ntz, batch_rows bigint,"
    f" {SOURCE_FILE} string, source_folder string, path string, row_count bigint"
)


def get_batch_history(spark: SparkSession, progress: str) -> DataFrame:
    """Return one row per table and batch written by the stream that uses ``progress``.

    Available for every stream, since it is read from the commit markers that make writes idempotent.
    """
    commit_markers_df = spark.read.schema(_COMMIT_MARKER_SCHEMA).json(
        commit_markers_folder(progress)
    )
    return commit_markers_df.select(
        "table_name",
        regexp_extract("load", r"(.*)-\d+", 1).alias("stream"),
        substring_index("load", "-", -1).cast("bigint").alias("batch_id"),
        "written_at",
        "counts.input_rows",
        "counts.output_rows",
        col("counts.failed").alias("failed_by_rule"),
    )


def open_file_history(raw_table: Table) -> Table:
    """Open or create ``<raw_table>_files``, which records the batch that loaded each source file.

    ``path`` is relative to ``source_folder``, and ``row_count`` counts the file's non-blank lines.
    """
    comment = f"The export files of {raw_table.name}, by the batch that loaded them"
    spec = TableSpec(
        f"{raw_table.name}_files",
        comment=comment,
        location=f"{raw_table.location}/_files/rows",
    )
    return create_table(raw_table.spark, spec, StructType.fromDDL(_FILE_HISTORY_SCHEMA))


def get_loaded_files(raw_table: Table, source: str) -> DataFrame:
    """Return the file history rows for files loaded from the folder ``source``."""
    source_folder = StoragePath(raw_table.spark, source).qualified()
    return (
        open_file_history(raw_table).read().where(col("source_folder") == source_folder)
    )


def file_history_recorder(raw_table: Table, source: str) -> AfterWrite:
    """Return a post-write hook that records files loaded from ``source`` in the file history."""
    history_table = open_file_history(raw_table)
    source_folder = StoragePath(raw_table.spark, source).qualified()
    relative_path = relative_to(raw_table.spark, source, decode_path(col(SOURCE_URI)))

    def record_loaded_files(batch: Batch, counts: AuditCounts) -> None:
        now = datetime.now(UTC).replace(tzinfo=None)
        files_df = batch.rows.groupBy(SOURCE_FILE, SOURCE_URI).agg(
            count("*").alias("row_count"),
            lit(source_folder).alias("source_folder"),
            relative_path.alias("path"),
            lit(batch.stream).alias("stream"),
            lit(batch.id).cast("bigint").alias("batch_id"),
            lit(now.isoformat()).cast("timestamp_ntz").alias("loaded_at"),
            lit(counts.output_rows).cast("bigint").alias("batch_rows"),
        )
        batch.append(files_df.drop(SOURCE_URI), history_table)

    return record_loaded_files
