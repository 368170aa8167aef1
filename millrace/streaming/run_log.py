"""Run logging: each job's status, input datasets, and written and dropped row counts.

An *update* is one run of a job. A *flow* populates one dataset and is named after it. The
monitoring reports read these entries.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators.append import append, regroup
from millrace.operators.rules import AuditCounts, Rule
from millrace.sources.catalog import Table, TableSpec, create_table
from millrace.sources.tables import create_local_dataframe
from millrace.streaming.runner import AfterWrite, Batch

RUN_LOG_SCHEMA = (
    "id string, timestamp timestamp_ntz, event_type string, level string, message string,"
    " origin struct<job_name: string, update_id: string, flow_name: string, batch_id: bigint>,"
    " details string"
)

_INT32_MAX = 2**31 - 1


def run_log_path(storage_path: str) -> str:
    """Return the run log path under a job's storage location."""
    return f"{storage_path}/system/events"


def open_run_log(spark: SparkSession, table: str, storage_path: str) -> Table:
    """Open or create the run log under ``storage_path``, registered as ``table``."""
    spec = TableSpec(
        table,
        comment="Run log of the loading jobs",
        location=run_log_path(storage_path),
    )
    return create_table(spark, spec, StructType.fromDDL(RUN_LOG_SCHEMA))


class Update:
    """Context manager that records one run of a job in the run log.

    ``flows`` maps each output dataset to its input datasets. Entering logs the user who started
    the run and the flow definitions; exiting logs the final status of each flow and of the run.
    """

    def __init__(
        self, log_table: Table, job: str, flows: Mapping[str, Sequence[str]]
    ) -> None:
        self.id = str(uuid4())
        self._log = log_table
        self._job = job
        self._flows = flows
        self._flow_endings: list[tuple] = []

    def __enter__(self) -> "Update":
        user_action = {
            "action": "START",
            "user_name": self._log.spark.sparkContext.sparkUser(),
        }
        entries = [
            self._entry("user_action", "Update requested.", user_action),
            self._entry("create_update", "Update created.", {}),
        ]
        for flow, inputs in self._flows.items():
            definition = {"output_dataset": flow, "input_datasets": list(inputs)}
            entries.append(
                self._entry("flow_definition", "Flow defined.", definition, flow)
            )
        entries.append(self._entry("update_progress", "Running.", {"state": "RUNNING"}))
        append(self._rows(entries), self._log, load=self.id)
        return self

    def __exit__(
        self, kind: type | None, exc: BaseException | None, traceback: object
    ) -> None:
        state, level, message = _get_terminal_status(exc)
        final_entry = self._entry(
            "update_progress", message, {"state": state}, level=level
        )
        append(self._rows([*self._flow_endings, final_entry]), self._log, load=self.id)

    @contextmanager
    def flow(self, name: str, rules: Sequence[Rule] = ()) -> Iterator[AfterWrite]:
        """Track one flow, yielding a hook that logs each batch's counts once, even on retries."""

        def log_batch_metrics(batch: Batch, counts: AuditCounts) -> None:
            details = {
                "status": "RUNNING",
                "metrics": {"num_output_rows": counts.output_rows},
                "data_quality": _build_data_quality_metrics(name, counts),
            }
            message = f"Wrote {counts.output_rows} rows."
            entry = self._entry(
                "flow_progress", message, details, name, batch.id, "METRICS"
            )
            batch.append(self._rows([entry]), self._log)

        def record_terminal_status(exc: BaseException | None) -> None:
            # Include every rule with zero counts, so that it is logged even if no batch ran.
            zero_counts = AuditCounts(0, 0, {rule.name: 0 for rule in rules})
            status, level, message = _get_terminal_status(exc)
            details = {
                "status": status,
                "data_quality": _build_data_quality_metrics(name, zero_counts),
            }
            entry = self._entry("flow_progress", message, details, name, level=level)
            self._flow_endings.append(entry)

        try:
            yield log_batch_metrics
        except BaseException as exc:
            record_terminal_status(exc)
            raise
        record_terminal_status(None)

    def _entry(
        self,
        event_type: str,
        message: str,
        details: dict,
        flow: str | None = None,
        batch_id: int | None = None,
        level: str = "INFO",
    ) -> tuple:
        origin = dict(
            job_name=self._job, update_id=self.id, flow_name=flow, batch_id=batch_id
        )
        now = datetime.now(UTC).replace(tzinfo=None)
        details_json = json.dumps({event_type: details}, separators=(",", ":"))
        return (str(uuid4()), now, event_type, level, message, origin, details_json)

    def _rows(self, entries: Sequence[tuple]) -> DataFrame:
        entries_df = create_local_dataframe(self._log.spark, entries, RUN_LOG_SCHEMA)
        return regroup(entries_df) if len(entries) > 1 else entries_df


def _get_terminal_status(exc: BaseException | None) -> tuple[str, str, str]:
    """Return the final state, log level and message. Interrupts such as Ctrl-C map to CANCELED."""
    if exc is None:
        return "COMPLETED", "INFO", "Completed."
    if isinstance(exc, Exception):
        return "FAILED", "ERROR", f"{type(exc).__name__}: {exc}"
    return "CANCELED", "INFO", "Canceled."


def _build_data_quality_metrics(dataset: str, counts: AuditCounts) -> dict:
    """Build a batch's rule metrics, splitting counts over the log's 32-bit limit across entries."""
    expectations = [
        {
            "name": rule_name,
            "dataset": dataset,
            "passed_records": _clamp_count(counts.input_rows - failed_count - offset),
            "failed_records": _clamp_count(failed_count - offset),
        }
        for rule_name, failed_count in counts.failed.items()
        for offset in range(0, counts.input_rows + 1, _INT32_MAX)
    ]
    return {"dropped_records": counts.dropped_rows, "expectations": expectations}


def _clamp_count(count: int) -> int:
    return min(max(count, 0), _INT32_MAX)
