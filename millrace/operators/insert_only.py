"""Insert-only merges: insert rows with new keys and never update existing rows."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, row_number, struct

from millrace.functions.names import quoted
from millrace.operators.append import append, regroup
from millrace.operators.joins import bloom_filter
from millrace.operators.rules import AuditCounts
from millrace.session import SHUFFLE_PARTITIONS_SETTING, default_settings
from millrace.sources.catalog import Table
from millrace.sources.history import Load, Operation

# Target number of input rows per merge task.
ROWS_PER_TASK = 100_000

# Cached packed rows take over ten times their Parquet size, so streams use small input splits.
PACKED_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def scaled_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that sets enough shuffle partitions for ``row_count`` rows.

    Spark coalesces small partitions automatically, but cannot split window partitions. With the
    session's fixed partition count, the size of each merge task would grow with the input.
    """
    required_partitions = ceil(row_count / ROWS_PER_TASK)
    conf = spark.conf
    current_partitions = conf.get(_INITIAL_PARTITIONS_SETTING, None) or conf.get(
        SHUFFLE_PARTITIONS_SETTING
    )
    settings = (
        {_INITIAL_PARTITIONS_SETTING: str(required_partitions)}
        if required_partitions > int(current_partitions)
        else {}
    )
    return default_settings(spark, settings)


def packed(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Pack each row into a single struct column alongside its merge ``keys``.

    A wide row is then cached, sorted and shuffled as one value instead of field by field.
    """
    return rows.select(*keys, struct("*").alias("packed"))


def unpack_rows(rows: DataFrame) -> DataFrame:
    """Expand the ``packed`` struct back into its original columns."""
    return rows.select("packed.*")


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep one complete row per key, treating null as a regular key value.

    The row with the smallest ``prefer`` values is kept, and the other columns break ties. Unlike
    ``dropDuplicates``, this is deterministic across task retries. Rows are deduplicated map-side
    before the shuffle, so a hot key does not overload a reducer.
    """
    sort_cols = (*map(asc_nulls_last, prefer), *map(quoted, rows.columns))
    window = Window.partitionBy(*keys).orderBy(*sort_cols)
    return (
        rows.withColumn("_copy", row_number().over(window))
        .where("_copy = 1")
        .drop("_copy")
    )


def find_missing_rows(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    *,
    row_count: int | None = None,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key in ``rows`` but not in ``stored``. Keys containing null never match.

    Only the key columns of ``stored`` are read, with a Bloom filter applied during the scan, so few
    non-matching keys are shuffled regardless of the size of either side. Pass ``row_count`` to
    avoid counting ``rows``. Evaluate the result inside ``scaled_shuffle_partitions``.
    """
    if stored.isEmpty():
        return deduplicate_by_key(rows, keys, prefer)
    stored_keys = bloom_filter(stored.select(*keys).dropna(), rows, keys, row_count)
    missing_df = deduplicate_by_key(rows, keys, prefer).join(
        stored_keys.distinct(), list(keys), "anti"
    )
    return missing_df.select(*map(quoted, rows.columns))


def insert_missing(
    rows: DataFrame, table: Table, key: str, *, load: str
) -> AuditCounts:
    """Idempotently append one row for each non-null ``key`` not already in ``table``."""
    table.refresh()
    non_null_df = rows.dropna(subset=[key])
    row_count = non_null_df.count()
    missing_df = find_missing_rows(
        non_null_df, table.read(), [key], row_count=row_count
    )
    missing_df = (
        regroup(missing_df, table.partition_by) if table.partition_by else missing_df
    )
    with scaled_shuffle_partitions(rows.sparkSession, row_count):
        return append(missing_df, table, load=Load(load, Operation.MERGE))
