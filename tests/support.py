"""Helpers for building test DataFrames and files and comparing query results with DuckDB."""

import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.events import RAW_COLUMNS
from millrace.session import default_settings
from millrace.sources.tables import create_local_dataframe
from millrace.streaming.run_log import RUN_LOG_SCHEMA
from millrace.streaming.runner import Batch

RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
NOON = datetime(2024, 1, 10, 12)


class Crash(Exception):
    """Raised to simulate a job failure."""


def crash(*_: object) -> None:
    raise Crash


@contextmanager
def crash_after_writing(num_writes: int = 1) -> Iterator[None]:
    """Inject and expect a stream crash after ``num_writes`` writes, before checkpoint commit."""
    write_counter = count(1)

    def inject_crash(write_fn: Callable) -> Callable:
        def wrapper(*args: object) -> object:
            result = write_fn(*args)
            return result if next(write_counter) < num_writes else crash()

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Batch, "append", inject_crash(Batch.append))
        patch.setattr(Batch, "append_routed", inject_crash(Batch.append_routed))
        yield


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect ``df`` as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def multiset(*expected: tuple) -> Counter:
    return Counter(expected)


def event(uuid: str | None, **fields: str | None) -> dict:
    """Build a home page event for the main app, with ``fields`` overriding the defaults."""
    defaults = {
        "app": "170698",
        "event_type": "home_page_viewed",
        "event_time": str(NOON),
    }
    return {"uuid": uuid, **defaults, **fields}


def make_raw_records(events: Iterable[dict]) -> list[dict]:
    return [
        {**dict.fromkeys(RAW_COLUMNS), "input_file_name": "a.json", **record}
        for record in events
    ]


def create_raw_events_df(spark: SparkSession, *events: dict) -> DataFrame:
    return create_local_dataframe(
        spark,
        [tuple(record.values()) for record in make_raw_records(events)],
        RAW_SCHEMA,
    )


def add_raw_file(table_dir: Path, *events: dict) -> str:
    """Append one Parquet file of raw events to ``table_dir`` and return the directory path."""
    schema = pa.schema([(name, pa.string()) for name in RAW_COLUMNS])
    return add_parquet_file(
        table_dir, pa.Table.from_pylist(make_raw_records(events), schema)
    )


def add_parquet_file(table_dir: Path, table: pa.Table) -> str:
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(table, table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"{file_index}.parquet")
    return str(table_dir)


def write_landing_file(landing_dir: Path, file_name: str, *lines: dict | str) -> str:
    """Atomically write an export file to ``landing_dir`` and return the directory path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    text = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )
    (landing_dir / ".draft").write_bytes(text.encode())
    (landing_dir / ".draft").rename(landing_dir / file_name)
    return str(landing_dir)


def create_dialer_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    """Build a dialer DataFrame from ``(line_id, folder, dict or text[, file_name])`` tuples."""

    def make_row(
        line_id: int, folder: str, line: dict | str, file_name: str = "a.json"
    ) -> tuple:
        return (
            line_id,
            folder,
            file_name,
            line if isinstance(line, str) else json.dumps(line),
        )

    schema = "line_id bigint, folder string, file_name string, line string"
    return create_local_dataframe(spark, [make_row(*line) for line in lines], schema)


def make_run_log_entry(
    entry_id: str,
    offset_minutes: float,
    event_type: str,
    details: dict | str | None = None,
    *,
    update: str | None = "u1",
    flow: str | None = None,
    level: str = "INFO",
) -> tuple:
    """Build a run log row at ``offset_minutes`` after noon. String ``details`` are used as is."""
    details_json = (
        json.dumps({event_type: details}) if isinstance(details, dict) else details
    )
    origin = {
        "job_name": "job",
        "update_id": update,
        "flow_name": flow,
        "batch_id": None,
    }
    return (
        entry_id,
        NOON + timedelta(minutes=offset_minutes),
        event_type,
        level,
        "",
        origin,
        details_json,
    )


def create_run_log_df(spark: SparkSession, *entries: tuple) -> DataFrame:
    return create_local_dataframe(spark, entries, RUN_LOG_SCHEMA)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the columns and rows returned by ``sql``, within float tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            )
        return actual_value == expected_value and type(actual_value) is type(
            expected_value
        )

    columns, expected = run_sql(data_dir, sql)
    actual = [tuple(row) for row in df.collect()]
    assert df.columns == columns
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame, field: str) -> int:
    """Execute ``df`` and count shuffled rows whose schema contains ``field`` at any depth."""
    with default_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if (
            node.nodeName() == "Exchange"
            and f'"name":"{field}"' in node.schema().json()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
