"""Ingest directories of JSON event exports into the raw table, storing every field as a string.

Each non-blank line becomes one row, tagged with its source file name. The three loaders differ in
their schema: inferred from the files, read from the table, or fixed. All of them record the
ingested files in ``<table>_files``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    isnull,
    lit,
    map_filter,
    map_keys,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.events import (
    EVENT_FIELDS,
    LISTING_PAGE,
    RAW_COLUMNS,
    RAW_PARTITIONS,
    Pair,
)
from millrace.functions.binding import bind_once
from millrace.functions.json_text import string_schema
from millrace.operators.append import append, regroup
from millrace.operators.joins import union_by_name
from millrace.operators.rules import AuditCounts, Rule
from millrace.sources.catalog import Table, TableSpec, create_table, open_table
from millrace.sources.exports import (
    SOURCE_FILE,
    stream_lines,
    stream_records,
    with_parsed_fields,
)
from millrace.sources.tables import read_dataset, read_table
from millrace.sources.text_schema import (
    FieldNameStore,
    resolve_column_names,
    find_new_fields,
    text_columns,
)
from millrace.sources.workspace import Workspace
from millrace.streaming.history import file_history_recorder
from millrace.streaming.runner import HOURLY, AfterWrite, Batch, run_load

RESCUED_COLUMN = "rescued_fields"


def raw_table_spec(table: str | TableSpec) -> TableSpec:
    """Return the default raw table spec for a name, or a given ``TableSpec`` unchanged."""
    if isinstance(table, TableSpec):
        return table
    return TableSpec(
        table, RAW_PARTITIONS, "Visitor events as exported, every field as text"
    )


def load_raw_events(
    spark: SparkSession,
    source: str,
    table: str | TableSpec,
    progress: str,
    *,
    every: str | None = HOURLY,
    files_per_batch: int | None = 1,
    rules: Sequence[Rule] = (),
    after_write: AfterWrite | None = None,
) -> StreamingQuery:
    """Load new files from the ``source`` directory into ``table``, checkpointing to ``progress``.

    The schema starts with the standard event fields and evolves: new fields in a batch are added
    as columns before it is written, so no values are lost and the stream needs no restart. A
    malformed line produces a row of nulls, so it is still counted in the table.

    The stream triggers hourly by default until stopped. With ``every=AVAILABLE_NOW`` it processes
    the available files and returns. For a backlog, ``files_per_batch=None`` limits batches by size
    instead of file count.
    """
    field_store = FieldNameStore(spark, progress, expected=EVENT_FIELDS)

    def build_schema() -> StructType:
        return string_schema([*resolve_column_names(field_store.names), SOURCE_FILE])

    raw_table = create_table(spark, raw_table_spec(table), build_schema())

    def write_batch(batch: Batch) -> AuditCounts:
        if not batch.has_written(raw_table):
            field_store.add(find_new_fields(batch.rows, field_store.names))
        raw_table.add_columns(build_schema())
        df = batch.rows.select(*text_columns(field_store.names), SOURCE_FILE)
        return batch.append(regroup(df, raw_table.partition_by), raw_table, rules)

    records_df = stream_records(spark, source, files_per_batch)
    return _run_file_load(
        records_df, write_batch, source, raw_table, progress, every, after_write
    )


def load_with_table_schema(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    *,
    every: str | None = HOURLY,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Append new files to the existing raw ``table``, ignoring fields not in its schema."""
    raw_table = open_table(spark, table)
    fields = [name for name in raw_table.read().columns if name != SOURCE_FILE]

    def write_batch(batch: Batch) -> AuditCounts:
        df = batch.rows.select(*text_columns(fields), SOURCE_FILE)
        return batch.append(regroup(df, raw_table.partition_by), raw_table)

    records_df = stream_records(spark, source, files_per_batch)
    return _run_file_load(records_df, write_batch, source, raw_table, progress, every)


def load_with_rescue(
    spark: SparkSession,
    source: str,
    table: str | TableSpec,
    quarantine_table: str,
    progress: str,
    *,
    fields: Sequence[str],
    every: str | None = HOURLY,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Load new files using ``fields`` as a fixed schema, without losing data.

    Unknown fields are kept in each row's ``rescued_fields`` map. Malformed lines are written
    unchanged to ``quarantine_table``.
    """
    unknown_fields = map_filter("fields", lambda name, _: ~name.isin(*fields))
    columns = text_columns(fields, reserved=(SOURCE_FILE, RESCUED_COLUMN))

    def select_valid(df: DataFrame) -> DataFrame:
        rescued_col = bind_once(
            unknown_fields, lambda col: when(size(col) > 0, col)
        ).alias(RESCUED_COLUMN)
        return df.where("fields IS NOT NULL").select(*columns, SOURCE_FILE, rescued_col)

    def select_malformed(df: DataFrame) -> DataFrame:
        return df.where("fields IS NULL").select(SOURCE_FILE, "line")

    records_df = with_parsed_fields(stream_lines(spark, source, files_per_batch))
    records_df = records_df.withColumn("line", when(isnull("fields"), F.col("line")))
    raw_table = create_table(
        spark, raw_table_spec(table), select_valid(records_df).schema
    )
    spec = TableSpec(
        quarantine_table, comment="Export lines that are no complete JSON object"
    )
    quarantine = create_table(spark, spec, select_malformed(records_df).schema)

    def write_batch(batch: Batch) -> AuditCounts:
        batch.append(regroup(select_malformed(batch.rows)), quarantine)
        return batch.append(
            regroup(select_valid(batch.rows), raw_table.partition_by), raw_table
        )

    return _run_file_load(records_df, write_batch, source, raw_table, progress, every)


def get_rescued_and_quarantined_lines(
    raw_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Return the rows with unknown fields and the malformed lines from ``load_with_rescue``."""
    unknown_fields = array_join(array_sort(map_keys(RESCUED_COLUMN)), ",").alias(
        "unknown_fields"
    )
    return union_by_name(
        raw_df.where(F.col(RESCUED_COLUMN).isNotNull()).select(
            SOURCE_FILE, lit("rescued").alias("status"), "uuid", unknown_fields
        ),
        quarantine_df.select(SOURCE_FILE, lit("quarantined").alias("status"), "line"),
    )


def append_raw_events(events_df: DataFrame, table: str | TableSpec) -> Table:
    """Append events that already have the raw schema to ``table``, creating it if needed."""
    raw_table = create_table(
        events_df.sparkSession, raw_table_spec(table), events_df.schema
    )
    append(regroup(events_df, raw_table.partition_by), raw_table, load="import")
    return raw_table


def read_pair(spark: SparkSession, source: str, pair: Pair) -> DataFrame:
    """Read the pair's rows from a raw table, given by name or path, pruning other partitions."""
    return read_table(spark, source).where(pair.matches())


def scan_raw_partition(
    spark: SparkSession, data_dir: str, pair: Pair = LISTING_PAGE
) -> DataFrame:
    """Write the raw events in ``data_dir`` to a partitioned table and read back one pair's rows."""
    table = Workspace.create(spark).table("raw")
    append_raw_events(read_dataset(spark, data_dir, "raw_events"), table)
    return read_pair(spark, table, pair).select(*RAW_COLUMNS)


def _run_file_load(
    records_df: DataFrame,
    write_batch: Callable[[Batch], AuditCounts],
    source: str,
    raw_table: Table,
    progress: str,
    every: str | None,
    after_write: AfterWrite | None = None,
) -> StreamingQuery:
    record_files = file_history_recorder(raw_table, source)

    def process_batch(batch: Batch) -> None:
        counts = write_batch(batch)
        record_files(batch, counts)
        if after_write:
            after_write(batch, counts)

    return run_load(
        records_df, process_batch, raw_table, progress, every=every, cache=True
    )
