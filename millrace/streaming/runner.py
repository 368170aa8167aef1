"""Micro-batch stream runner with checkpoint-based recovery after a stop or a crash."""

import json
import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from functools import cached_property
from operator import attrgetter
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.append import TASK_BYTES, append, append_routed
from millrace.operators.rules import AuditCounts, Rule
from millrace.session import (
    SHUFFLE_PARTITIONS_SETTING,
    WIDE_ROW_SETTINGS,
    default_settings,
)
from millrace.sources.catalog import Table
from millrace.sources.history import Load, Operation, record_write
from millrace.sources.storage import StoragePath

# Presets for ``every``, the trigger interval. Any interval string is also accepted.
HOURLY = "1 hour"
AVAILABLE_NOW = None

_STREAM_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    # A cached batch is read only two or three times, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Parsing rows costs far more than opening files, so balance tasks by input size.
    "spark.sql.files.openCostInBytes": "256k",
    # Keep the last batch's progress report while the stream is idle, so the next batch can save it.
    "spark.sql.streaming.noDataProgressEventInterval": "3650d",
}

# Write task size scales with the input partition count, so a small batch still uses all cores.
_TASK_BYTES_PER_READER = 2**20
_MIN_TASK_BYTES = 8 * 2**20

# Keep state in RocksDB on executor disks and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a crash it is replayed with the same id and rows."""

    rows: DataFrame
    id: int
    stream: str
    progress: str
    # Operation type and run id recorded in the table history for this batch's writes.
    operation: Operation = Operation.APPEND
    run: str = field(default_factory=lambda: uuid4().hex)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def read(self, table: Table) -> DataFrame:
        """Refresh and read ``table``, including rows written by earlier batches."""
        self.spark.catalog.refreshTable(table.name)
        return self.spark.table(table.name)

    def append(
        self, rows: DataFrame, table: Table, rules: Sequence[Rule] = ()
    ) -> AuditCounts:
        """Append ``rows`` to ``table`` exactly once, even if the batch is replayed."""
        return append(rows, table, rules=rules, **self._once(table.name))

    def append_routed(
        self, rows: DataFrame, tables: Mapping[str, Table], label: str
    ) -> AuditCounts:
        """Append each row to its route's table exactly once, logged as ``label`` in the history."""
        return append_routed(rows, tables, **self._once(label))

    def has_written(self, table: Table) -> bool:
        """Return whether a previous attempt at this batch already wrote its rows for ``table``."""
        return StoragePath(self.spark, self._receipt(table.name)).exists()

    def claim(self, claims_dir: str, names: Sequence[str]) -> list[str]:
        """Claim ``names`` for this batch and return those already claimed by another batch.

        Claims are stored in ``claims_dir``, which multiple streams may share.
        """
        claim_paths = {
            name: StoragePath(self.spark, f"{claims_dir}/{name}.json") for name in names
        }
        for path in claim_paths.values():
            if not path.exists():
                path.write_json(self.load.name)
        return [
            name
            for name, path in claim_paths.items()
            if path.read_json() != self.load.name
        ]

    @property
    def load(self) -> Load:
        return Load(f"{self.stream}-{self.id}", self.operation, self.run)

    @cached_property
    def _task_bytes(self) -> int:
        target_bytes = self.rows.rdd.getNumPartitions() * _TASK_BYTES_PER_READER
        return min(max(target_bytes, _MIN_TASK_BYTES), TASK_BYTES)

    def _once(self, label: str) -> dict:
        return {
            "load": self.load,
            "receipt": self._receipt(label),
            "task_bytes": self._task_bytes,
        }

    def _receipt(self, label: str) -> str:
        return (
            f"{commit_markers_folder(self.progress)}/table_name={label}/{self.id}.json"
        )


# Callback invoked after a batch is written, before the stream commits it to the checkpoint.
AfterWrite = Callable[[Batch, AuditCounts], None]

# Transforms a micro-batch into the rows to write to the target table.
BatchTransform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def checkpoint_folder(progress: str) -> str:
    """Return the checkpoint location, where Spark stores the stream's offsets and state."""
    return f"{progress}/checkpoint"


def commit_markers_folder(progress: str) -> str:
    """Return the directory of the stream's commit markers, one per table and batch written."""
    return f"{progress}/receipts"


def get_progress_reports(
    spark: SparkSession, query: StreamingQuery, progress: str, after: int = -1
) -> list[dict]:
    """Return this run's progress reports for batch ids above ``after``, then the latest report.

    Spark retains only the most recent reports, so each batch saves the previous batch's report.
    """
    if not (latest := query.lastProgress):
        return []
    reports = [json.loads(latest.json)]
    for batch_id in range(latest.batchId - 1, after, -1):
        report_path = _report_path(spark, progress, str(query.runId), batch_id)
        if not report_path.exists():
            break
        reports.append(report_path.read_json())
    return reports[::-1]


def run_stream(
    stream_df: DataFrame,
    handler: Callable[[Batch], object],
    *,
    name: str,
    progress: str,
    every: str | None = AVAILABLE_NOW,
    cache: bool = False,
    output_mode: str = "append",
    operation: Operation = Operation.APPEND,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, resuming from the checkpoint under ``progress``.

    By default, block until all input available at the start is processed. If ``every`` sets a
    trigger interval, return immediately and leave the stream running.

    Spark cannot push down filters or projections from a batch, so apply them to ``stream_df``.
    Set ``cache`` if ``handler`` reads a batch more than once.
    """
    errors: list[Exception] = []
    query_future: Future[StreamingQuery] = Future()

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        try:
            run_id = str(query_future.result().runId)
            if report := query_future.result().lastProgress:
                _save_report(stream_df.sparkSession, progress, json.loads(report.json))
            rows = rows.persist() if cache else rows
            handler(Batch(rows, batch_id, name, progress, operation, run_id))
        except Exception as exc:
            errors.append(exc)
            raise
        finally:
            if cache:
                rows.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_folder(progress))
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with default_settings(stream_df.sparkSession, _STREAM_SETTINGS):
        query = writer.start()
        query_future.set_result(query)
        try:
            if every is AVAILABLE_NOW:
                query.awaitTermination()
        except StreamingQueryException:
            if errors:
                raise errors[-1] from None
            raise
    return query


def run_load(
    stream_df: DataFrame,
    handler: Callable[[Batch], object],
    table: Table,
    progress: str,
    **options,
) -> StreamingQuery:
    """Load ``table`` with ``run_stream``, recording a history entry even for a run with no input."""
    query = run_stream(
        stream_df, handler, name=table.name, progress=progress, **options
    )
    report = query.lastProgress
    if not query.isActive and not (report and "addBatch" in report.durationMs):
        load = Load(table.name, options.get("operation", Operation.APPEND))
        record_write(table.spark, table.location, load, 0)
    return query


def append_stream(
    stream_df: DataFrame,
    table: Table,
    progress: str,
    *,
    every: str | None = AVAILABLE_NOW,
    prepare: BatchTransform = _identity,
    rules: Sequence[Rule] = (),
    after_write: AfterWrite | None = None,
) -> StreamingQuery:
    """Transform each micro-batch with ``prepare`` and append it to ``table`` exactly once."""

    def write_batch(batch: Batch) -> None:
        counts = batch.append(prepare(batch.rows), table, rules)
        if after_write:
            after_write(batch, counts)

    return run_load(stream_df, write_batch, table, progress, every=every)


def append_stateful_stream(
    stream_df: DataFrame,
    table: Table,
    progress: str,
    *,
    every: str | None = AVAILABLE_NOW,
    prepare: Callable[[Batch], DataFrame] = attrgetter("rows"),
    output_mode: str = "append",
) -> StreamingQuery:
    """Append the output of a stateful stream (deduplication or aggregation) to ``table``.

    The state store uses the session's shuffle partition count, by default one partition per core.
    That count is fixed for the lifetime of the checkpoint.
    """

    def write_batch(batch: Batch) -> None:
        if batch.has_written(table):
            # The rows are already written, but the batch must be evaluated to update the state.
            batch.rows.write.format("noop").mode("append").save()
        batch.append(prepare(batch), table)

    spark = stream_df.sparkSession
    shuffle_settings = {
        SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, _STATE_SETTINGS | shuffle_settings):
        return run_load(
            stream_df,
            write_batch,
            table,
            progress,
            every=every,
            output_mode=output_mode,
        )


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running stream has processed all currently available input."""
    # The first wait may return early because of a trigger that started before this call.
    query.processAllAvailable()
    query.processAllAvailable()


def stop_stream(query: StreamingQuery, timeout_seconds: float = 600) -> None:
    """Stop a running stream once its current batch completes or the timeout expires.

    An interrupted batch is replayed by the next run, so no data is lost in either case.
    """

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    deadline = time.monotonic() + timeout_seconds
    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        if get_last_batch_id() != initial_batch_id:
            break
        time.sleep(0.02)
    query.stop()


def _report_path(
    spark: SparkSession, progress: str, run_id: str, batch_id: int
) -> StoragePath:
    return StoragePath(spark, f"{progress}/reports/{run_id}/{batch_id}.json")


def _save_report(spark: SparkSession, progress: str, report: dict) -> None:
    if "addBatch" in report["durationMs"]:
        _report_path(spark, progress, report["runId"], report["batchId"]).write_json(
            report
        )
