from datetime import timedelta
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans.end_to_end import running_route
from millrace.session import default_settings
from millrace.sources.exports import stream_lines
from millrace.sources.tables import stream_table
from millrace.streaming.dedup import deduplicate
from millrace.streaming.health import StreamMonitor
from millrace.streaming.runner import process_all_available, run_stream
from tests.support import add_raw_file, multiset, crash, event, write_landing_file, rows

TRIGGER_INTERVAL = "100 milliseconds"


def test_streams_without_backlog_report_idle(spark, space, tmp_path):
    route_args = str(tmp_path), space.database, space.progress("route")
    with running_route(spark, *route_args, every=TRIGGER_INTERVAL) as monitor:
        write_landing_file(
            tmp_path,
            "a b.json",
            event("a"),
            event("a"),
            event("b"),
            event("c", event_type="é/%"),
        )
        for query in monitor.queries:
            process_all_available(query)
        idle_df = monitor.sample()
    monitor.sample()

    assert rows(
        idle_df, "state", "input_rows", "backlog_files", "remembered_uuids"
    ) == multiset(("idle", 4, 0, None), ("idle", 3, 0, 2))
    assert idle_df.where("rows_per_second > 0 AND max_batch_seconds > 0").count() == 2
    assert rows(monitor.samples(), "state") == {("idle",): 2, ("stopped",): 2}


def test_monitor_detects_stalled_and_failed_streams(spark, space, tmp_path):
    def block_then_crash(batch):
        unblock.wait(60)
        crash()

    unblock = Event()
    source = write_landing_file(tmp_path, "a.json", "{}")
    checkpoint = space.progress("p")
    lines_df = stream_lines(spark, source)
    query = run_stream(
        lines_df,
        block_then_crash,
        name="hangs",
        progress=checkpoint,
        every=TRIGGER_INTERVAL,
    )
    default_monitor = StreamMonitor(spark, space.table("health"))
    strict_monitor = StreamMonitor(
        spark, space.table("health"), stall_after=timedelta(0)
    )
    for monitor in (default_monitor, strict_monitor):
        monitor.watch(query, source, checkpoint)
    backlog_df = default_monitor.sample()
    assert rows(backlog_df, "state", "backlog_files", "backlog_bytes") == multiset(
        ("working", 1, 3)
    )
    assert strict_monitor.sample().first().state == "stalled"

    unblock.set()
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    failed_sample = default_monitor.sample().first()
    assert failed_sample.state == "failed" and "Crash" in failed_sample.error


def test_monitor_counts_uuids_in_state_store(spark, space, tmp_path):
    source = add_raw_file(tmp_path, event("a"), event("a"), event("b"))
    checkpoint = space.progress("unique")
    query = deduplicate(stream_table(spark, source), space.table("unique"), checkpoint)
    monitor = StreamMonitor(spark, space.table("health"))
    monitor.watch(query, source, checkpoint)
    assert monitor.sample().first().remembered_uuids == 2


def test_totals_include_batches_beyond_recent_progress_limit(spark, space, tmp_path):
    for index in range(12):
        source = write_landing_file(tmp_path, f"{index}.json", "{}", "{}")
    lines_df = stream_lines(spark, source, files_per_batch=1)
    checkpoint = space.progress("p")
    with default_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "5"}):
        query = run_stream(
            lines_df, lambda batch: batch.rows.collect(), name="n", progress=checkpoint
        )
    monitor = StreamMonitor(spark, space.table("health"))
    monitor.watch(query, source, checkpoint)
    for _ in range(2):
        assert rows(monitor.sample(), "batch_count", "input_rows") == multiset((12, 24))
