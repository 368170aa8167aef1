"""Append to Parquet tables using the write-audit-publish pattern.

Spark writes the rows to a hidden staging directory inside the table. If they pass the audit, the
files are moved into place. A commit record (``receipt``), saved before the move, makes the append
idempotent: a retry finds it and only completes the moves, so no row is lost or duplicated.
"""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from millrace.operators.rules import Audit, AuditCounts, Rule
from millrace.session import WIDE_ROW_SETTINGS, run_concurrently, default_settings
from millrace.sources.catalog import Table
from millrace.sources.files import move_files
from millrace.sources.history import Load, record_write
from millrace.sources.layout import encode_partition_values
from millrace.sources.storage import ScratchFolder, StoragePath

ROUTE = "route"

# Default target for the shuffle bytes per write task.
TASK_BYTES = 256 * 2**20


def regroup(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance ``rows`` so that a write produces a few large files per partition.

    Unlike ``repartition``, rebalancing splits a skewed partition across several tasks.
    """
    return rows.hint("rebalance", *partition_by)


def append(
    rows: DataFrame,
    table: Table,
    *,
    load: str | Load,
    rules: Sequence[Rule] = (),
    receipt: str | None = None,
    task_bytes: int = TASK_BYTES,
) -> AuditCounts:
    """Append ``rows`` to ``table`` by column name, at most once per ``receipt`` path.

    New files are prefixed with the ``load`` name (see ``written_by``), and the write is recorded in
    the table history. For shuffled input, each write task processes about ``task_bytes``.
    """

    def write(staging_path: str) -> dict:
        audit = Audit(rows, rules)
        encoded_df = encode_partition_values(audit.rows, table.partition_by)
        _write(encoded_df, table.partition_by, staging_path, task_bytes)
        counts = audit.result()
        return {"counts": asdict(counts), "rows": {"": counts.output_rows}}

    return _stage_and_publish(write, {"": table}, load, receipt)


def append_routed(
    rows: DataFrame,
    tables: Mapping[str, Table],
    *,
    load: str | Load,
    receipt: str | None = None,
    task_bytes: int = TASK_BYTES,
) -> AuditCounts:
    """Append each row to the table selected by its ``route`` column, in a single write.

    Routes must be alphanumeric. The tables must be unpartitioned and on the same file system.
    """

    def write(staging_path: str) -> dict:
        _write(rows, [ROUTE], staging_path, task_bytes)
        # This count reads only the Parquet footers.
        counts_df = (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(staging_path)
            .groupBy(ROUTE)
            .count()
        )
        counts_by_folder = {
            f"{ROUTE}={route}": count for route, count in counts_df.collect()
        }
        total = sum(counts_by_folder.values())
        return {
            "counts": asdict(AuditCounts(total, total, {})),
            "rows": counts_by_folder,
        }

    targets = {f"{ROUTE}={route}": table for route, table in tables.items()}
    return _stage_and_publish(write, targets, load, receipt)


def written_by(load: str) -> Column:
    """Return a table scan predicate for rows appended by ``load``, valid until compaction."""
    return col("_metadata.file_name").startswith(f"{load}.part-")


def _write(
    rows: DataFrame, partition_by: Sequence[str], path: str, task_bytes: int
) -> None:
    size_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(task_bytes // 8),
    }
    with default_settings(rows.sparkSession, WIDE_ROW_SETTINGS | size_settings):
        rows.write.partitionBy(*partition_by).parquet(path)


def _stage_and_publish(
    write: Callable[[str], dict],
    targets: Mapping[str, Table],
    load: str | Load,
    receipt: str | None,
) -> AuditCounts:
    """Stage the rows unless a commit record exists, then publish each target's subdirectory."""
    load = Load(load) if isinstance(load, str) else load
    first_table = next(iter(targets.values()))
    spark = first_table.spark

    def publish(commit: dict) -> AuditCounts:
        run_concurrently(
            spark, lambda name: _publish(targets[name], commit, name, load), targets
        )
        return AuditCounts(**commit["counts"])

    commit_path = StoragePath(spark, receipt) if receipt else None
    if commit_path and commit_path.exists():
        return publish(commit_path.read_json())

    staging = ScratchFolder(spark, f"{first_table.location}/_staging")
    try:
        commit = write(str(staging))
    except Exception:
        staging.remove()
        raise
    now = datetime.now(UTC).replace(tzinfo=None).isoformat()
    commit |= {"load": load.name, "written_at": now, "staging": str(staging)}
    if commit_path:
        commit_path.write_json(commit)
    counts = publish(commit)
    staging.remove()
    return counts


def _publish(table: Table, commit: dict, subfolder: str, load: Load) -> None:
    """Move the files still staged in ``subfolder`` into ``table`` and record the write."""
    row_count = commit["rows"].get(subfolder, 0)
    if row_count:
        staged_path = StoragePath(table.spark, commit["staging"]) / subfolder
        with table.receiving(
            staged_path.subfolders(depth=len(table.partition_by))
        ) as folders:
            move_files(table.spark, staged_path, folders, prefix=f"{load.name}.")
    record_write(
        table.spark,
        table.location,
        load,
        row_count,
        posixpath.basename(commit["staging"]),
    )
