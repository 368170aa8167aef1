"""Small-file compaction for tables fragmented by many small loads."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from heapq import heapreplace
from itertools import accumulate
from math import ceil
from operator import call
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    pmod,
    regexp_replace,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.operators.joins import sum_by_keys, broadcast_if_small
from millrace.session import WIDE_ROW_SETTINGS, run_concurrently, default_settings
from millrace.sources.catalog import (
    Table,
    switch_table_location,
    new_version_location,
    open_table,
    get_table_spec,
)
from millrace.sources.files import move_files, list_readable_files
from millrace.sources.history import Load, Operation, record_write
from millrace.sources.layout import (
    COMPACTED_PREFIX,
    build_physical_schema,
    encode_partition_values,
)
from millrace.sources.storage import ScratchFolder, StoragePath
from millrace.sources.tables import literal_path, create_local_dataframe

TARGET_FILE_BYTES = 256 * 2**20

# Shuffle data is several times larger than the source files. Partitions up to this fraction of the
# target size are shuffled anyway, so that any number of them can be compacted in a single job.
_SMALL_SIZE_RATIO = 1 / 8


class _PartitionSize(NamedTuple):
    files: int
    bytes: int

    def wanted_files(self, target_file_bytes: int) -> int:
        return ceil(self.bytes / target_file_bytes)


def partition_file_stats(table: Table) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per partition, from a listing."""
    return _build_partition_stats(
        table, _get_partition_sizes(table), "files bigint", "bytes bigint"
    )


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> Table:
    """Copy the table ``source`` to ``target``, in files of about ``target_file_bytes``.

    A partition below that size becomes exactly one file; a larger one uses one task per output
    file, each reading about that many bytes. ``target`` has the same schema, partitioning, comment
    and properties, and becomes visible only when complete. ``source`` is never modified, so an
    interruption loses no data.
    """
    if source.lower() == target.lower():
        raise ValueError("compact into another table, or use compact_in_place")
    table = open_table(spark, source)
    spec = replace(get_table_spec(spark, source), name=target, location=None)
    location = new_version_location(spark, spec)
    schema = table.read().schema
    _rewrite_partitions(table, _get_partition_sizes(table), target_file_bytes, location)
    compacted_df = spark.read.schema(schema).parquet(
        literal_path(location), recursiveFileLookup=True
    )
    return switch_table_location(
        spark, replace(spec, location=location), schema, compacted_df.count()
    )


def compact_in_place(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    thin_out: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Rewrite the partitions that have at least twice as many files as their size requires.

    The table keeps its name and definition. Each partition switches atomically to a new, complete
    subdirectory, so concurrent reads and interruptions cannot lose or duplicate rows, and streaming
    readers are unaffected; see ``sources.layout``. The old files are left in place.

    A partition that gains files during compaction is skipped until the next run. That check is safe
    against concurrent loads in this process; loads in other processes should be paused.

    ``thin_out`` is an optional transform that drops obsolete rows; use it only when no load is
    running. It needs all rows in one DataFrame, so it forces a shuffle even for large partitions.
    """
    spark = table.spark
    fragmented = {
        partition: size
        for partition, size in _get_partition_sizes(table).items()
        if size.files >= 2 * size.wanted_files(target_file_bytes)
    }
    rows_before = table.read().count() if thin_out else 0
    if fragmented:
        subfolder = _write_subfolders(table, fragmented, target_file_bytes, thin_out)
        with table.lock:
            sizes = _get_partition_sizes(table)
            table.switch_to(
                {
                    partition: subfolder
                    for partition in fragmented
                    if sizes[partition] == fragmented[partition]
                }
            )
    row_count_delta = table.read().count() - rows_before if thin_out else 0
    record_write(
        spark, table.location, Load("compaction", Operation.COMPACT), row_count_delta
    )


def compact_tables(
    spark: SparkSession,
    table_names: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the named tables in place and concurrently, skipping any that do not exist."""
    tables = [
        open_table(spark, name)
        for name in table_names
        if spark.catalog.tableExists(name)
    ]
    run_concurrently(
        spark, lambda table: compact_in_place(table, target_file_bytes), tables
    )


def partition_row_stats(table: Table, key: str = "uuid") -> DataFrame:
    """Count rows, distinct keys and ``files`` per partition. Returns one row if unpartitioned."""
    partition_cols = table.partition_by
    counts = (
        F.count("*").alias("row_count"),
        count_distinct(key).alias(f"{key}_count"),
    )
    counts_df = table.read().groupBy(*partition_cols).agg(*counts)
    return sum_by_keys(
        partition_cols, counts_df, partition_file_stats(table).drop("bytes")
    )


def compaction_report(before: Table, after: Table, key: str = "uuid") -> DataFrame:
    """Report each partition's retained rows and distinct keys, and file counts before and after."""
    partition_cols = after.partition_by
    return sum_by_keys(
        partition_cols,
        partition_row_stats(after, key).withColumnRenamed("files", "files_after"),
        partition_file_stats(before).select(
            *partition_cols, col("files").alias("files_before")
        ),
    ).select(
        *partition_cols, "row_count", f"{key}_count", "files_before", "files_after"
    )


def _files(table: Table) -> DataFrame:
    """List the table's files, including superseded ones, each with its relative ``folder``."""
    files_df = list_readable_files(table.spark, table.location)
    return files_df.withColumn("folder", regexp_replace("path", "/?[^/]*$", ""))


def _get_partition_sizes(table: Table) -> dict[str, _PartitionSize]:
    """Return the size of each partition that has files, keyed by partition directory."""
    layout = table.settled_layout()
    depth = len(table.partition_by)
    files_by_folder = _files(table).groupBy("folder")
    sizes = {}
    for folder, *size in files_by_folder.agg(
        F.count("*"), F.sum("size_bytes")
    ).collect():
        partition = "/".join(folder.split("/")[:depth])
        if folder == layout.folder(partition):
            sizes[partition] = _PartitionSize(*size)
    return sizes


def _build_partition_stats(
    table: Table, stats: Mapping[str, tuple], *column_defs: str
) -> DataFrame:
    """Build one row per partition directory in ``stats``: partition values, then statistics."""
    partition_cols = table.partition_by
    schema = table.read().schema
    rows = [
        (*table.partition_values(folder).values(), *values)
        for folder, values in stats.items()
    ]
    stats_df = create_local_dataframe(
        table.spark,
        rows,
        ", ".join([*(f"{key} string" for key in partition_cols), *column_defs]),
    )
    return stats_df.withColumns(
        {key: col(key).cast(schema[key].dataType) for key in partition_cols}
    )


def _rewrite_partitions(
    table: Table,
    sizes: Mapping[str, _PartitionSize],
    target_file_bytes: int,
    location: str,
    *,
    subfolder: str = "",
    prefix: str = "",
    thin_out: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Rewrite each partition in ``sizes`` to ``<location>/<partition>/<subfolder>``.

    For a large partition, one task coalesces each group of input files into an output file, with
    no shuffle or sort. The remaining partitions share a single shuffle.
    """
    spark = table.spark
    partition_cols = table.partition_by
    root = StoragePath(table.spark, location)
    file_groups = {} if thin_out else _plan_file_groups(table, sizes, target_file_bytes)
    remaining_sizes = {
        partition: size
        for partition, size in sizes.items()
        if partition not in file_groups
    }
    physical_schema = build_physical_schema(table.read().schema, partition_cols)
    file_schema = StructType(
        [field for field in physical_schema if field.name not in partition_cols]
    )
    staging = ScratchFolder(spark, f"{location}/_staging")

    def rewrite_file_group(partition: str, paths: Sequence[str]) -> None:
        staged_path = staging / uuid4().hex
        rows = spark.read.schema(file_schema).parquet(*map(literal_path, paths))
        rows.coalesce(1).write.parquet(str(staged_path))
        move_files(spark, staged_path, {"": root / partition / subfolder}, prefix)

    def rewrite_with_shuffle() -> None:
        staged_path = staging / uuid4().hex
        rows = _repartition_for_files(
            table, remaining_sizes, target_file_bytes, thin_out
        )
        encode_partition_values(rows, partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(str(staged_path))
        targets = {
            partition: root / partition / subfolder
            for partition in staged_path.subfolders(len(partition_cols))
        }
        move_files(spark, staged_path, targets, prefix)

    jobs = [
        partial(rewrite_file_group, partition, paths)
        for partition in file_groups
        for paths in file_groups[partition]
    ]
    if remaining_sizes or not file_groups:
        jobs.append(rewrite_with_shuffle)
    try:
        with default_settings(spark, WIDE_ROW_SETTINGS):
            run_concurrently(
                spark, call, jobs, threads=2 * spark.sparkContext.defaultParallelism
            )
    finally:
        staging.remove()


def _plan_file_groups(
    table: Table, sizes: Mapping[str, _PartitionSize], target_file_bytes: int
) -> dict[str, list[list[str]]]:
    """Group the input file paths of each large partition, with one group per output file.

    A partition is omitted if its files are so large that they must be split.
    """
    layout = table.settled_layout()
    max_small_bytes = _SMALL_SIZE_RATIO * target_file_bytes
    large_partitions = {
        layout.folder(partition): partition
        for partition, size in sizes.items()
        if size.bytes > max_small_bytes
    }
    if not large_partitions:
        return {}
    files_by_folder = (
        _files(table)
        .where(col("folder").isin(list(large_partitions)))
        .groupBy("folder")
    )
    file_groups = {}
    for folder, files in files_by_folder.agg(
        collect_list(struct("size_bytes", "path"))
    ).collect():
        partition = large_partitions[folder]
        bins = _balance_file_groups(
            files, sizes[partition].wanted_files(target_file_bytes)
        )
        if all(0 < size < 2 * target_file_bytes for size, _ in bins):
            file_groups[partition] = [
                [f"{table.location}/{path}" for path in paths] for _, paths in bins
            ]
    return file_groups


def _balance_file_groups(
    files: Sequence[tuple[int, str]], count: int
) -> list[tuple[int, list[str]]]:
    """Pack ``(bytes, path)`` pairs into ``count`` bins, largest first, each into the smallest."""
    bins = [(0, []) for _ in range(count)]
    for size, path in sorted(files, reverse=True):
        total_bytes, paths = bins[0]
        paths.append(path)
        heapreplace(bins, (total_bytes + size, paths))
    return bins


def _repartition_for_files(
    table: Table,
    sizes: Mapping[str, _PartitionSize],
    target_file_bytes: int,
    thin_out: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the partitions in ``sizes`` and repartition them into one task per output file."""
    file_counts = [size.wanted_files(target_file_bytes) for size in sizes.values()]
    file_ranges = dict(zip(sizes, zip(file_counts, accumulate(file_counts, initial=0))))
    label = _partition_label(table.partition_by)
    plan = _build_partition_stats(table, file_ranges, "_files int", "_first_file int")
    plan = plan.select(label.alias("_partition"), "_files", "_first_file")

    table.refresh()
    rows = table.read().where(label.isin([row["_partition"] for row in plan.collect()]))
    # A row's file path and index are stable, so a retried task partitions it deterministically.
    rows = rows.withColumn(
        "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    partition_id = col("_first_file") + pmod("_place", "_files")
    return (
        (thin_out(rows) if thin_out else rows)
        .join(broadcast_if_small(plan), label == col("_partition"))
        .repartitionById(max(sum(file_counts), 1), partition_id.cast("int"))
        .drop("_place", *plan.columns)
    )


def _partition_label(partition_cols: Sequence[str]) -> Column:
    """Build a unique label per partition. Using only partition columns allows partition pruning."""
    return to_json(struct(*partition_cols)) if partition_cols else lit("")


def _write_subfolders(
    table: Table,
    sizes: Mapping[str, _PartitionSize],
    target_file_bytes: int,
    thin_out: Callable[[DataFrame], DataFrame] | None,
) -> str:
    """Rewrite each partition into a new subdirectory and return the subdirectory's name."""
    name = f"compacted-{uuid4().hex}"
    path_options = {"subfolder": name, "prefix": f"{COMPACTED_PREFIX}."}
    _rewrite_partitions(
        table,
        sizes,
        target_file_bytes,
        table.location,
        thin_out=thin_out,
        **path_options,
    )
    return name
