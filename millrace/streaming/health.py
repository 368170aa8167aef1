"""Stream health monitoring: throughput, batch duration, backlog, state size, stalls and failures."""

from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.operators.append import append, regroup
from millrace.session import run_concurrently
from millrace.sources.catalog import TableSpec, create_table
from millrace.sources.files import decode_path, list_readable_files, relative_to
from millrace.sources.layout import COMPACTED_PREFIX
from millrace.sources.storage import StoragePath
from millrace.sources.tables import create_local_dataframe
from millrace.streaming.runner import get_progress_reports, checkpoint_folder

SAMPLE_SCHEMA = (
    "stream string, sampled_at timestamp_ntz, state string, batch_count bigint,"
    " input_rows bigint, rows_per_second double, avg_batch_seconds double,"
    " max_batch_seconds double, backlog_files bigint, backlog_bytes bigint,"
    " remembered_uuids bigint, seconds_since_batch double, error string"
)


@dataclass
class _MonitoredStream:
    """A streaming query and cumulative metrics for the batches completed since it started."""

    query: StreamingQuery
    source: str
    progress: str
    memory_table: str | None
    last_batch_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    last_batch_id: int = -1
    source_offset: int = -1
    batch_count: int = 0
    input_rows: int = 0
    busy_seconds: float = 0.0
    max_batch_seconds: float | None = None
    state_rows: int | None = None

    def add_new_batches(self, spark: SparkSession) -> None:
        """Update the metrics with the batches Spark has reported since the last call."""
        for report in get_progress_reports(
            spark, self.query, self.progress, after=self.last_batch_id
        ):
            if offset := report["sources"][0]["endOffset"]:
                self.source_offset = offset["logOffset"]
            if (
                "addBatch" not in report["durationMs"]
                or report["batchId"] <= self.last_batch_id
            ):
                continue
            batch_seconds = report["durationMs"]["triggerExecution"] / 1000
            started_at = datetime.fromisoformat(report["timestamp"])
            self.last_batch_id = report["batchId"]
            self.last_batch_at = started_at + timedelta(seconds=batch_seconds)
            self.batch_count += 1
            self.input_rows += report["numInputRows"]
            self.busy_seconds += batch_seconds
            self.max_batch_seconds = max(batch_seconds, self.max_batch_seconds or 0.0)
            if operators := report["stateOperators"]:
                self.state_rows = sum(
                    operator["numRowsTotal"] for operator in operators
                )


class StreamMonitor:
    """Records health metrics for running streams in a table, for dashboards and alerts.

    A stream's ``state`` is one of:

    * ``idle``: all files have been processed;
    * ``working``: files are pending, and the stream has not stalled;
    * ``stalled``: files have been pending with no batch completed for longer than ``stall_after``;
    * ``stopped`` or ``failed``: the query has terminated, in the latter case with an ``error``.

    Cumulative metrics cover every batch since the stream started, regardless of sampling frequency.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        stall_after: timedelta = timedelta(hours=2),
    ) -> None:
        spec = TableSpec(table, comment="Health samples of running streams")
        self._spark = spark
        self._table = create_table(spark, spec, StructType.fromDDL(SAMPLE_SCHEMA))
        self._stall_after = stall_after
        self._streams: list[_MonitoredStream] = []

    def watch(
        self,
        query: StreamingQuery,
        source: str,
        progress: str,
        memory_table: str | None = None,
    ) -> None:
        """Monitor ``query``, which reads the folder ``source`` and checkpoints under ``progress``.

        Seen uuids are counted from the state store by default. An insert-only merge tracks them in
        its target table instead; pass that table as ``memory_table``.
        """
        self._streams.append(_MonitoredStream(query, source, progress, memory_table))

    @property
    def queries(self) -> list[StreamingQuery]:
        """The monitored queries, in registration order."""
        return [stream.query for stream in self._streams]

    def sample(self) -> DataFrame:
        """Collect, store and return the current metrics for every monitored stream."""
        metrics = run_concurrently(self._spark, self._measure, self._streams)
        samples_df = create_local_dataframe(self._spark, metrics, SAMPLE_SCHEMA)
        append(regroup(samples_df), self._table, load="sample")
        return samples_df

    def samples(self) -> DataFrame:
        """Return all stored samples."""
        return self._table.read()

    def _measure(self, stream: _MonitoredStream) -> tuple:
        stream.add_new_batches(self._spark)
        backlog_df = list_unprocessed_files(
            self._spark, stream.source, stream.progress, stream.source_offset
        )
        backlog_files, backlog_bytes, oldest_modified_at = backlog_df.agg(
            count("*"), zeroifnull(F.sum("size_bytes")), F.min("modified_at")
        ).first()
        now = datetime.now(UTC)
        error = stream.query.exception()
        if not stream.query.isActive:
            state = "failed" if error else "stopped"
        elif not backlog_files:
            state = "idle"
        else:
            waiting_since = max(
                stream.last_batch_at, oldest_modified_at.replace(tzinfo=UTC)
            )
            state = "stalled" if now - waiting_since > self._stall_after else "working"
        tracked_uuid_count = stream.state_rows
        if stream.memory_table:
            tracked_uuid_count = self._spark.table(stream.memory_table).count()
        busy_seconds = stream.busy_seconds
        return (
            stream.query.name,
            now.replace(tzinfo=None),
            state,
            stream.batch_count,
            stream.input_rows,
            stream.input_rows / busy_seconds if busy_seconds else None,
            busy_seconds / stream.batch_count if stream.batch_count else None,
            stream.max_batch_seconds,
            backlog_files,
            backlog_bytes,
            tracked_uuid_count,
            (now - stream.last_batch_at).total_seconds(),
            str(error) if error else None,
        )


def list_unprocessed_files(
    spark: SparkSession, source: str, progress: str, offset: int
) -> DataFrame:
    """List the files in ``source`` that a stream had not processed as of source ``offset``."""
    files_df = list_readable_files(spark, source).where(
        ~col("file_name").startswith(COMPACTED_PREFIX)
    )
    source_log_path = f"{checkpoint_folder(progress)}/sources/0"
    if not StoragePath(spark, source_log_path).exists():
        return files_df
    processed_df = (
        spark.read.schema("path string, batchId bigint")
        .option("ignoreMissingFiles", True)
        .json(source_log_path)
        .where(col("batchId") <= offset)
        .select(relative_to(spark, source, decode_path(col("path"))).alias("path"))
    )
    return files_df.join(processed_df, "path", "anti")
