"""Tests for stateful streaming deduplication and aggregation."""

from datetime import datetime, timedelta

import pytest

from millrace.events import RAW_COLUMNS
from millrace.reports.updates import summarize_flows
from millrace.sources.tables import read_dataset, stream_table
from millrace.streaming import dedup, totals
from millrace.streaming.revisions import compact_revisions
from tests.support import (
    NOON,
    add_parquet_file,
    add_raw_file,
    multiset,
    crash_after_writing,
    make_run_log_entry,
    event,
    create_run_log_df,
    rows,
)


def test_dedup_state_persists_across_batches_restarts_and_crashes(
    spark, space, tmp_path
):
    def run_dedup():
        events_df = stream_table(spark, str(tmp_path), files_per_batch=1)
        return dedup.deduplicate(
            events_df, space.table("unique"), space.progress("unique")
        )

    add_raw_file(tmp_path, *[event("a", city="first"), event(None, city="first")] * 3)
    with crash_after_writing():
        run_dedup()
    add_raw_file(
        tmp_path, *(event(uuid, city="later") for uuid in ("a", "A", "", None))
    )
    run_dedup()

    deduped_df = spark.table(space.table("unique"))
    assert tuple(deduped_df.columns) == RAW_COLUMNS
    assert rows(deduped_df, "uuid", "city") == multiset(
        ("a", "first"), (None, "first"), ("A", "later"), ("", "later")
    )


def test_hot_key_is_deduplicated_before_stateful_operator(spark, space, tmp_path):
    events_df = stream_table(spark, add_raw_file(tmp_path, *[event("hot")] * 5000))
    query = dedup.deduplicate(
        events_df, space.table("unique"), space.progress("unique")
    )
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )


def test_dedup_keeps_one_complete_row_per_uuid(spark, data_dir):
    raw_df = read_dataset(spark, data_dir, "raw_events")
    deduped_df = dedup.stream_dedup(spark, data_dir)
    assert rows(deduped_df) <= rows(raw_df, *deduped_df.columns)
    assert rows(deduped_df, "uuid") == rows(raw_df.select("uuid").distinct())


@pytest.mark.parametrize(
    ("horizon", "late_copies"), [(timedelta(hours=24), 2), (timedelta(9), 1)]
)
def test_bounded_dedup_evicts_expired_uuids_without_losing_events(
    spark, space, tmp_path, horizon, late_copies
):
    def run_dedup(**hours_by_uuid):
        events = [
            event(uuid, processed_time=str(NOON + timedelta(hours=hours)))
            for uuid, hour_offsets in hours_by_uuid.items()
            for hours in hour_offsets
        ]
        events_df = stream_table(
            spark, add_raw_file(tmp_path, *events, event("untimed"), event(None))
        )
        dedup.deduplicate_within(
            events_df, table_name, space.progress("events"), horizon=horizon
        )

    table_name = space.table("events")
    run_dedup(soon=[0, 0], late=[0], from_the_future=[99_999])
    run_dedup(soon=[23.9])
    run_dedup(late=[100], long_overdue=[-500])
    counts_df = dedup.count_input_output_rows(
        spark.read.parquet(str(tmp_path)), spark.table(table_name)
    )
    assert rows(counts_df) == multiset(
        ("soon", 3, 1),
        ("late", 2, late_copies),
        ("from_the_future", 1, 1),
        ("long_overdue", 1, 1),
    )


def test_late_events_update_hourly_counts_without_double_counting(
    spark, space, tmp_path
):
    def run_aggregation():
        counts_df = totals.hourly_counts(stream_table(spark, str(tmp_path)))
        totals.upsert_aggregate_stream(
            counts_df, totals.HOURLY_KEYS, table_name, space.progress("hours")
        )
        return rows(spark.table(table_name), "hour_start", "row_count", "event_count")

    table_name = space.table("hours")
    next_year = datetime(2025, 1, 1)
    add_raw_file(
        tmp_path, event("a"), event(None), event("a", event_time=str(next_year))
    )
    assert run_aggregation() == multiset((NOON, 2, 1), (next_year, 1, 1))

    add_raw_file(tmp_path, event("a"), event("b"), event("c", event_time="n/a"))
    with crash_after_writing():
        run_aggregation()
    add_raw_file(tmp_path, event("b"))
    assert run_aggregation() == multiset((NOON, 5, 2), (next_year, 1, 1))

    compact_revisions(spark, table_name, totals.HOURLY_KEYS)
    assert rows(
        spark.table(f"{table_name}_revisions"), "row_count", "revision"
    ) == multiset((5, 2), (1, 0))
    add_raw_file(tmp_path, event("d"))
    assert run_aggregation() == multiset((NOON, 6, 3), (next_year, 1, 1))


def test_hourly_counts_scan_input_once_and_pre_deduplicate_hot_key(
    spark, space, tmp_path
):
    events = [*[event("hot")] * 5000, event("rare"), event(None), event(None, app=None)]
    counts_df = totals.hourly_counts(
        stream_table(spark, add_raw_file(tmp_path, *events))
    )
    table_name = space.table("hours")
    last_progress = totals.upsert_aggregate_stream(
        counts_df, totals.HOURLY_KEYS, table_name, space.progress("p")
    ).lastProgress

    assert rows(spark.table(table_name), "row_count", "event_count") == multiset(
        (5002, 2), (1, 0)
    )
    assert last_progress.numInputRows == len(events)
    (dedup_state,) = (
        state
        for state in last_progress.stateOperators
        if state.operatorName == "dedupe"
    )
    assert dedup_state.customMetrics["numDroppedDuplicateRows"] == 0


def test_late_entry_updates_flow_totals_without_overwriting_newer_status(
    spark, space, tmp_path
):
    def make_progress_entry(entry_id, offset_minutes, status, num_output_rows):
        details = {"status": status, "metrics": {"num_output_rows": num_output_rows}}
        return make_run_log_entry(
            entry_id,
            offset_minutes,
            "flow_progress",
            details,
            update=entry_id,
            flow="f",
        )

    def run_aggregation(*entries):
        log_df = stream_table(
            spark,
            add_parquet_file(tmp_path, create_run_log_df(spark, *entries).toArrow()),
        )
        totals.upsert_aggregate_stream(
            summarize_flows(log_df), ["flow_name"], table_name, space.progress("flows")
        )
        return rows(spark.table(table_name))

    table_name = space.table("flows")
    last_seen = NOON + timedelta(minutes=9)
    initial_rows = run_aggregation(
        make_progress_entry("new", 5, "COMPLETED", 2**31),
        make_progress_entry("silent", 9, None, "1"),
    )
    assert initial_rows == multiset(("f", "COMPLETED", "new", last_seen, 0, 2**31 + 1))
    updated_rows = run_aggregation(make_progress_entry("old", 1, "FAILED", 1))
    assert updated_rows == multiset(("f", "COMPLETED", "new", last_seen, 1, 2**31 + 2))
