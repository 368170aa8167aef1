"""Batch and streaming readers for Parquet tables.

A *source* is a table name or, if it contains a slash, the path to a Parquet directory or file.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace.session import default_settings
from millrace.sources import layout
from millrace.sources.storage import StoragePath

# Splits a large backlog into micro-batches small enough to cache and to retry after a failure.
BYTES_PER_BATCH = 512 * 2**30

# By default, Spark skips new files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"

# Type inference would read the partition ``app=0170698`` as the number 170698.
_STRING_PARTITION_SETTINGS = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def literal_path(path: str) -> str:
    """Escape glob metacharacters so readers treat ``path`` literally."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset ``name`` from ``data_dir``."""
    return read_table(spark, dataset_path(data_dir, name))


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a table by name or by path.

    Reading by path merges the schemas from all file footers, since older files lack columns added
    later. Reading by name avoids that pass and lists only the partitions being scanned.
    """
    if "/" not in source:
        metadata = layout.describe_table(spark, source)
        return read_catalog_table(
            spark, source, metadata["location"], metadata.get("partition_columns", ())
        )
    if (root := StoragePath(spark, source)).is_file():
        return spark.read.parquet(source)
    table_layout = layout.TableLayout.of(spark, source)
    with default_settings(spark, _STRING_PARTITION_SETTINGS):
        if table_layout.compacted:
            folders = map(
                table_layout.folder,
                root.subfolders(len(_discover_partition_columns(root))),
            )
            file_globs = (
                f"{literal_path(str(root / folder))}/*.parquet" for folder in folders
            )
            df = spark.read.option("basePath", source).parquet(
                *file_globs, mergeSchema=True
            )
        else:
            reader = spark.read.option("pathGlobFilter", layout.APPENDED_FILES_GLOB)
            df = reader.parquet(source, mergeSchema=True)
    if table_layout.has_stand_ins:
        return layout.decode_partition_values(df)
    # Without placeholders, skip decoding so that partition pruning still applies.
    unused_columns = set(map(layout.exact_column, df.columns)).intersection(df.columns)
    return df.drop(*unused_columns) if unused_columns else df


def read_catalog_table(
    spark: SparkSession, name: str, location: str, partition_by: Sequence[str]
) -> DataFrame:
    """Read a catalog table, restoring the literal ``NULL_PARTITION`` the catalog cannot store."""
    df = spark.table(name)
    if partition_by and layout.TableLayout.of(spark, location).has_stand_ins:
        return df.replace(
            layout.NULL_PARTITION_PLACEHOLDER, layout.NULL_PARTITION, list(partition_by)
        )
    return df


def stream_table(
    spark: SparkSession,
    source: str,
    files_per_batch: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Stream an append-only table: existing rows first, then new appends.

    Each row is read from the file it was originally appended in, so compaction has no effect.
    Pass a filter on partition columns as ``where`` to enable partition pruning.
    """
    reader = file_stream_reader(spark, files_per_batch)
    reader = reader.option("pathGlobFilter", layout.APPENDED_FILES_GLOB)
    if "/" not in source:
        metadata = layout.describe_table(spark, source)
        schema = spark.table(source).schema
        path = metadata["location"]
        partition_by = metadata.get("partition_columns", ())
    elif (root := StoragePath(spark, source)).is_file():
        # File streams require a directory or glob, so express a single file as a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", source)
        partition_by = ()
        schema = spark.read.parquet(source).schema
    else:
        path = source
        partition_by = _discover_partition_columns(root)
        schema = read_table(spark, source).schema
    reader = reader.schema(layout.build_physical_schema(schema, partition_by))
    df = reader.parquet(path, recursiveFileLookup=not partition_by)
    if where is None:
        return layout.decode_partition_values(df)
    placeholder_filters = map(
        layout.is_stand_in, layout.string_partition_columns(schema, partition_by)
    )
    return layout.decode_partition_values(
        df.where(reduce(or_, placeholder_filters, where))
    ).where(where)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a reader that reads each file once, limiting batches by file count or else by size."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _discover_partition_columns(folder: StoragePath) -> list[str]:
    """Infer partition columns from the nested ``column=value`` directories under ``folder``."""
    name = folder.first_folder("[!_.]*=*")
    return (
        [name.partition("=")[0], *_discover_partition_columns(folder / name)]
        if name
        else []
    )
