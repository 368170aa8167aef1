"""Load each call centre export folder into its own typed table.

Every row retains its raw source line. This preserves malformed records and allows column types to
change without rereading export files that may have expired.
"""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.types import StructType

from millrace.functions.casts import cast_lossless
from millrace.functions.json_text import json_field
from millrace.operators.joins import sum_by_keys, union_by_name
from millrace.session import run_concurrently
from millrace.sources.catalog import (
    Table,
    TableSpec,
    new_version_location,
    open_table,
    redefine_table,
)
from millrace.sources.exports import SOURCE_FILE, stream_lines
from millrace.sources.storage import VersionedJsonStore, StoragePath
from millrace.sources.tables import create_local_dataframe
from millrace.sources.typed_schema import (
    SOURCE_LINE,
    InferredSchemaStore,
    is_read_compatible,
    folder_progress_path,
    infer_schema,
    migrate_typed_rows,
    table_schema,
    parse_typed_rows,
)
from millrace.streaming.run_log import Update
from millrace.streaming.runner import AfterWrite, Batch, run_stream

# Export folders to load. InboundRawData is also exported, but is intentionally excluded.
DIALER_FOLDERS = (
    "AgentSupervisor",
    "AgentStateRawData",
    "Campaign",
    "CampaignCustomer",
    "ConfigReasons",
    "Customer",
    "Disposition",
    "DispositionDetail",
    "DispositionPlan",
    "Info_AgentStatus",
    "Info_CallDirection",
    "Info_CampaignType",
    "Info_DispositionType",
    "Info_PbxDisposition",
    "Info_ReasonType",
    "Info_StatusId",
    "LoginRawData",
    "MailingInformation",
    "AttemptsRawData",
    "Reason",
    "Users",
    "PbxBillingData",
)

# Fields and types expected by downstream consumers of the attempts and users tables.
ATTEMPT_TYPES = {
    "call_id": "bigint",
    "mailing_id": "bigint",
    "campaign_id": "bigint",
    "agent_id": "bigint",
    "direction_id": "bigint",
    "disposition_id": "bigint",
    "phone": "string",
    "started_at": "string",
    "ring_seconds": "double",
    "talk_seconds": "bigint",
    "answered": "boolean",
    "note": "string",
    "recording.stored": "boolean",
    "recording.kilobytes": "bigint",
}
USER_TYPES = {
    "agent_id": "bigint",
    "login": "string",
    "name": "string",
    "email": "string",
    "active": "boolean",
    "weekly_hours": "double",
    "created_at": "string",
}

_DOUBLE_PRECISION_LIMIT = 2.0**53


def load_dialer_folders(
    spark: SparkSession,
    root: str,
    database: str,
    progress: str,
    folders: Sequence[str] = DIALER_FOLDERS,
    log: Table | None = None,
) -> None:
    """Load new files from each ``root/<folder>`` into ``<database>.<folder>`` concurrently.

    A folder that does not exist yet gets an empty table. A failed load does not stop the others.
    If a run ``log`` is provided, the call is logged as one update with a flow per folder.
    """

    def load_folder(folder: str) -> None:
        spec = TableSpec(f"{database}.{folder}", comment=f"Call-centre export {folder}")
        progress_path = folder_progress_path(progress, folder)
        with update.flow(folder) if update else nullcontext() as log_batch:
            load_typed_folder(
                spark, f"{root}/{folder}", spec, progress_path, after_write=log_batch
            )

    with (
        Update(log, database, dict.fromkeys(folders, ())) if log else nullcontext()
    ) as update:
        run_concurrently(spark, load_folder, folders)


def load_typed_folder(
    spark: SparkSession,
    source: str,
    spec: TableSpec,
    progress: str,
    *,
    files_per_batch: int | None = None,
    after_write: AfterWrite | None = None,
) -> Table:
    """Load new files from ``source`` into a table whose schema is inferred from all lines.

    The result is the same regardless of how the files are split across batches and runs.
    """
    schema_store = InferredSchemaStore(spark, progress)
    layout_store = VersionedJsonStore(spark, f"{progress}/layout")
    table = None

    def load_batch(batch: Batch) -> None:
        nonlocal table
        schema_store.widen(infer_schema(batch.rows))
        table = _evolve_table_schema(spark, spec, schema_store.schema, layout_store)
        counts = batch.append(parse_typed_rows(batch.rows, schema_store.schema), table)
        if after_write:
            after_write(batch, counts)

    if StoragePath(spark, source).exists():
        lines_df = stream_lines(spark, source, files_per_batch)
        run_stream(lines_df, load_batch, name=spec.name, progress=progress, cache=True)
    return table or _evolve_table_schema(spark, spec, schema_store.schema, layout_store)


def summarize_folders(
    spark: SparkSession, database: str, folders: Sequence[str] = DIALER_FOLDERS
) -> DataFrame:
    """Return the row, source file and exported field counts for each folder's table."""
    dfs = {folder: spark.table(f"{database}.{folder}") for folder in folders}
    metadata_columns = {SOURCE_FILE, SOURCE_LINE}
    field_counts = [
        (folder, len(set(df.columns) - metadata_columns)) for folder, df in dfs.items()
    ]
    tagged_dfs = (
        dfs[folder].select(lit(folder).alias("folder"), SOURCE_FILE) for folder in dfs
    )
    counts_df = (
        union_by_name(*tagged_dfs)
        .groupBy("folder")
        .agg(
            count("*").alias("row_count"),
            count_distinct(SOURCE_FILE).alias("file_count"),
        )
    )
    return sum_by_keys(
        ["folder"],
        counts_df,
        create_local_dataframe(
            spark, field_counts, "folder string, field_count bigint"
        ),
    )


def select_typed_columns(table: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Project a folder's table onto a fixed schema, regardless of its inferred types.

    ``field_types`` maps field paths such as ``recording.stored`` to target types. Columns that
    already have the target type are read unchanged. All others, and doubles that may have been
    rounded, are cast from the source line, yielding null where the cast would be lossy.
    """

    def get_typed_column(path: str, data_type: str) -> Column:
        json_text = col(SOURCE_LINE)
        for name in path.split("."):
            json_text = json_field(json_text, name)
        cast_col = cast_lossless(json_text, data_type)
        stored_col = col(path)
        if _get_field_type(table.schema, path) != data_type:
            return cast_col
        if data_type == "double":
            return when(
                F.abs(stored_col) >= _DOUBLE_PRECISION_LIMIT, cast_col
            ).otherwise(stored_col)
        return stored_col

    columns = (
        get_typed_column(path, data_type).alias(path.replace(".", "_"))
        for path, data_type in field_types.items()
    )
    return table.select(*columns, SOURCE_FILE)


def _get_field_type(schema: StructType, path: str) -> str | None:
    for name in path.split("."):
        if not isinstance(schema, StructType) or name not in schema.names:
            return None
        schema = schema[name].dataType
    return schema.simpleString()


def _evolve_table_schema(
    spark: SparkSession,
    spec: TableSpec,
    schema: StructType,
    layout_store: VersionedJsonStore,
) -> Table:
    """Create or evolve the table to match ``schema``.

    Adding fields is a metadata-only change. A type change makes the existing files unreadable, so
    their source lines are reparsed and written to a new location. The saved layout (location and
    schema) is the source of truth: after a crash, the catalog is reconciled with it.
    """
    layout = layout_store.latest()
    if layout is None:
        if spark.catalog.tableExists(spec.name):
            raise ValueError(
                f"{spec.name} exists, but was not loaded with this progress folder"
            )
        stored_schema = None
        location = new_version_location(spark, spec)
    else:
        stored_schema = StructType.fromJson(layout["schema"])
        location = layout["location"]

    if stored_schema != schema:
        if stored_schema and not is_read_compatible(stored_schema, schema):
            folder = Table(spark, spec.name, location, ()).folder()
            existing_df = spark.read.schema(table_schema(stored_schema)).parquet(folder)
            location = new_version_location(spark, spec)
            migrate_typed_rows(existing_df, stored_schema, schema).write.parquet(
                location
            )
        StoragePath(spark, location).make_folder()
        layout_store.save({"schema": schema.jsonValue(), "location": location})
    elif spark.catalog.tableExists(spec.name):
        table = open_table(spark, spec.name)
        if table.location == location and table.read().schema == table_schema(schema):
            return table
    return redefine_table(spark, replace(spec, location=location), table_schema(schema))
