from datetime import timedelta

from millrace.reports.timeliness import freshness, duplicates_by_horizon
from tests.support import NOON, multiset, event, create_raw_events_df, rows


def make_processed_event(uuid, offset_seconds, **fields):
    return event(
        uuid, processed_time=str(NOON + timedelta(seconds=offset_seconds)), **fields
    )


def test_freshness_finds_longest_gap_within_and_across_minutes(spark):
    offsets = {"busy": [0, 0, 50.5, 59, 61, 70], "quiet": [0, 10, 7210], "once": [5, 5]}
    events = (
        make_processed_event("u", offset, event_type=event_type)
        for event_type in offsets
        for offset in offsets[event_type]
    )
    result_df = freshness(create_raw_events_df(spark, *events))
    assert rows(
        result_df, "event_type", "seconds_behind", "longest_gap_seconds"
    ) == multiset(
        ("busy", 7140.0, 50.5), ("quiet", 0.0, 7200.0), ("once", 7205.0, None)
    )


def test_duplicate_horizon_boundary_is_exclusive(spark):
    duplicates = [make_processed_event("a", offset) for offset in (0, 0, 3599, 3600)]
    raw_df = create_raw_events_df(
        spark,
        *duplicates,
        make_processed_event("b", 0),
        make_processed_event(None, 0),
        make_processed_event(None, 1)
    )
    assert rows(duplicates_by_horizon(raw_df, [1, 2])) == multiset((1, 2, 1), (2, 3, 0))
