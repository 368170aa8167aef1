"""List and move the files under a directory without a driver call per file.

Executors access storage through Arrow. If Arrow cannot open the file system, operations fall back
to the Hadoop client on the driver.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    timestamp_add,
    unix_millis,
    url_decode,
    when,
)

from millrace.session import run_concurrently
from millrace.sources.storage import StoragePath
from millrace.sources.tables import create_local_dataframe

# Up to this many files, moving them from the driver is faster than launching a Spark job.
FEW_FILES = 256

# Object stores implement moves as copies, so run many concurrently.
_MOVE_THREADS = 32
_SCHEME_PATTERN = r"^[\w.+-]+:/+"
_LISTING_SCHEMA = "path string, size_bytes bigint, modified_millis bigint"
# Hadoop writes a checksum sidecar file for each local file.
_CHECKSUM_FILE_PATTERN = r"(^|/)\.[^/]+\.crc$"


def decode_path(uri: Column) -> Column:
    """Decode a path percent-encoded by Spark, preserving literal plus signs."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def relative_to(spark: SparkSession, folder: str, path: Column) -> Column:
    """Return the absolute, decoded ``path`` relative to its ancestor directory ``folder``."""
    base_path = re.sub(_SCHEME_PATTERN, "", StoragePath(spark, folder).qualified())
    return substr(regexp_replace(path, _SCHEME_PATTERN, ""), lit(len(base_path) + 2))


def list_readable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``list_files``, but omit the empty and hidden files Spark skips. No file is opened."""
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    path = relative_to(spark, folder, col("path"))
    return _format_file_listing(
        files_df.select(path, "length", unix_millis("modificationTime"))
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively with relative ``path``, ``file_name, size_bytes, modified_at``.

    Includes empty files and names starting with ``_`` or ``.``, which Spark skips.
    """
    root = StoragePath(spark, folder)
    if not (arrow_location := root.in_arrow()):
        return _format_file_listing(
            create_local_dataframe(spark, list(root.walk()), _LISTING_SCHEMA)
        )
    storage, base_path = arrow_location

    def to_arrow_table(entries: list[FileInfo]) -> pa.Table:
        files = [entry for entry in entries if entry.is_file]
        paths = pa.array(
            [posixpath.relpath(file.path, base_path) for file in files], pa.string()
        )
        sizes = pa.array([file.size for file in files], pa.int64())
        mtimes = pa.array([file.mtime_ns // 10**6 for file in files], pa.int64())
        return pa.table({"path": paths, "size_bytes": sizes, "modified_millis": mtimes})

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            selector = FileSelector(path, allow_not_found=True, recursive=True)
            yield from to_arrow_table(storage.get_file_info(selector)).to_batches()

    entries = storage.get_file_info(FileSelector(base_path))
    files_df = spark.createDataFrame(to_arrow_table(entries))
    if subfolders := [
        (entry.path,) for entry in entries if entry.type == FileType.Directory
    ]:
        files_df = files_df.union(
            create_local_dataframe(spark, subfolders, "path string").mapInArrow(
                walk, _LISTING_SCHEMA
            )
        )
    return _format_file_listing(
        files_df.where(~col("path").rlike(_CHECKSUM_FILE_PATTERN))
    )


def move_files(
    spark: SparkSession,
    source: StoragePath,
    targets: Mapping[str, StoragePath],
    prefix: str,
) -> None:
    """Move files from each ``source`` subdirectory to its target, adding ``prefix`` to their names.

    An interrupted call can be retried to move the remaining files.
    """
    if not source.exists():
        return
    run_concurrently(spark, StoragePath.make_folder, targets.values())
    if source.file_count() > FEW_FILES and (arrow_location := source.in_arrow()):
        _move_on_executors(spark, source, targets, prefix, *arrow_location)
        return

    def plan_moves(subfolder: str) -> list[tuple[StoragePath, StoragePath]]:
        folder = source / subfolder
        return [
            (folder / name, targets[subfolder] / f"{prefix}{name}")
            for name in folder.names()
        ]

    moves = chain.from_iterable(run_concurrently(spark, plan_moves, targets))
    run_concurrently(
        spark, lambda move: StoragePath.move_to(*move), moves, _MOVE_THREADS
    )


def _move_on_executors(
    spark: SparkSession,
    source: StoragePath,
    targets: Mapping[str, StoragePath],
    prefix: str,
    storage: FileSystem,
    base_path: str,
) -> None:
    target_dirs = {
        subfolder: target.arrow_path() for subfolder, target in targets.items()
    }

    def move_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                subfolder, name = posixpath.split(path)
                target = f"{target_dirs[subfolder]}/{prefix}{name}"
                # A previous task attempt may have already moved the file.
                if not storage.get_file_info(target).is_file:
                    storage.move(f"{base_path}/{path}", target)
            yield batch

    files_df = list_readable_files(spark, str(source)).select("path")
    files_df.mapInArrow(move_batches, files_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _format_file_listing(files_df: DataFrame) -> DataFrame:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return files_df.toDF("path", "size_bytes", "modified_millis").select(
        "path",
        substring_index("path", "/", -1).alias("file_name"),
        "size_bytes",
        timestamp_add("MILLISECOND", "modified_millis", epoch).alias("modified_at"),
    )
