"""Test reports on small inputs against hand-computed results. Malformed records are synthetic."""

import json
from datetime import date, datetime

from millrace.reports import calls, completeness, data_quality, leads, traffic, visitors
from millrace.reports.calls import CALLS, LEADS, LEGS
from millrace.sources.tables import create_local_dataframe
from tests.support import (
    multiset,
    create_dialer_df,
    make_run_log_entry,
    event,
    create_run_log_df,
    create_raw_events_df,
    rows,
)

DAY = date(2024, 1, 10)
LISTING_EVENT_TYPE = "listing_page_viewed"


def test_daily_campaign_metrics_use_latest_record_per_call_and_leg(spark):
    late_evening = {"campaign_id": 1, "started_at": "2024-01-09T23:00:00-03:00"}
    lines_df = create_dialer_df(
        spark,
        (
            2,
            CALLS,
            {"call_id": 1, **late_evening, "answered": True, "talk_seconds": "30"},
        ),
        (1, CALLS, {"call_id": 1, "campaign_id": 2, "talk_seconds": 999}),
        (
            3,
            CALLS,
            {"call_id": "2", **late_evening, "answered": False, "talk_seconds": 1.5},
        ),
        (4, CALLS, {"call_id": 3, "started_at": "2024-02-30"}),
        (5, CALLS, {"call_id": None, **late_evening}),
        (6, CALLS, '{"call_id": 1, "campaign_id": 9'),
        (7, LEGS, {"leg_id": 1, "call_id": 1, "cost": 8}),
        (8, LEGS, {"leg_id": 1, "call_id": 1, "cost": 0.5}),
        (9, LEGS, {"leg_id": 2, "call_id": 1, "cost": 0.25}),
        (10, LEGS, {"leg_id": 3, "call_id": 3, "cost": "free"}),
        (11, LEGS, {"leg_id": 4, "call_id": 99, "cost": 64}),
    )
    campaigns = (
        (line_id, "Campaign", {"campaign_id": 1, "name": name})
        for line_id, name in enumerate("AB")
    )
    assert rows(
        calls.daily_campaign_metrics(lines_df, create_dialer_df(spark, *campaigns))
    ) == multiset((1, DAY, "B", 2, 1, 30, 0.75), (None, None, None, 1, 0, 0, 0.0))


def test_dangling_references_include_only_unmatched_ids_from_latest_call_records(spark):
    lines_df = create_dialer_df(
        spark,
        (1, CALLS, {"call_id": 1, "agent_id": 5}),
        (2, CALLS, {"call_id": 1, "agent_id": 6, "campaign_id": 6, "mailing_id": 1}),
        (
            3,
            CALLS,
            {"call_id": 2, "agent_id": None, "campaign_id": "06", "mailing_id": 2},
        ),
        (4, LEADS, {"mailing_id": 1}),
    )
    truncated_json = '{"campaign_id":6'
    lookups_df = create_dialer_df(
        spark, (1, "Users", {"agent_id": 6}), (2, "Campaign", truncated_json)
    )
    assert rows(calls.find_dangling_references(lines_df, lookups_df)) == multiset(
        ("campaign_id", 6, 2), ("mailing_id", 2, 1)
    )


def test_leads_sharing_user_id_each_count_events_strictly_after_their_call(spark):
    def make_call(call_id, lead_id, time_of_day, answered=True):
        fields = {
            "mailing_id": lead_id,
            "started_at": f"2024-01-10 {time_of_day}",
            "answered": answered,
        }
        return call_id, CALLS, {"call_id": call_id, **fields}

    def make_user_event(uuid, time_of_day, user_id="u"):
        return event(uuid, user_id=user_id, event_time=f"2024-01-10 {time_of_day}")

    def to_datetime(time_of_day):
        return datetime.fromisoformat(f"2024-01-10 {time_of_day}")

    user_by_lead = {1: "u", 2: "u", 3: "u", 4: ""}
    lines_df = create_dialer_df(
        spark,
        *(
            (lead_id, LEADS, {"mailing_id": lead_id, "user_id": user_id})
            for lead_id, user_id in user_by_lead.items()
        ),
        *(
            make_call(5, 1, "09:00", False),
            make_call(6, 1, "10:00:10"),
            make_call(7, 1, "15:00"),
        ),
        *(
            make_call(8, 2, "11:00"),
            make_call(9, 3, "08:00", "true"),
            make_call(10, 4, "08:00"),
        ),
    )
    events = [
        make_user_event("tied", "10:00:10"),
        make_user_event("a", "10:00:20"),
        make_user_event("a", "12:00"),
    ] * 2
    raw_df = create_raw_events_df(
        spark,
        *events,
        make_user_event("b", "10:30"),
        make_user_event(None, "11:30"),
        make_user_event("c", "13:00", ""),
    )
    assert rows(leads.lead_outcomes(lines_df, raw_df)) == multiset(
        (1, "u", 3, to_datetime("10:00:10"), 2, to_datetime("10:00:20")),
        (2, "u", 1, to_datetime("11:00"), 1, to_datetime("12:00")),
        (3, "u", 1, None, 0, None),
        (4, "", 1, to_datetime("08:00"), 0, None),
    )


def test_session_converts_only_if_listing_view_is_strictly_after_home_view(spark):
    def make_session_events(session_id, home_time, listing_time, **fields):
        session_fields = {"device_id": "d", "session_id": session_id} | fields
        yield event("h", event_time=f"2024-01-{home_time}", **session_fields)
        yield event(
            "l",
            event_time=f"2024-01-{listing_time}",
            event_type=LISTING_EVENT_TYPE,
            **session_fields,
        )

    raw_df = create_raw_events_df(
        spark,
        *[*make_session_events("overnight", "10 23:59", "11 00:01", app="0170698")] * 2,
        *make_session_events("tied", "10 12:00", "10 12:00"),
        *make_session_events("backwards", "10 12:00", "10 11:00"),
        *make_session_events("unreadable", "10 12:00", "32"),
        *make_session_events("-1", "10 12:00", "10 13:00"),
        *make_session_events("no device", "10 12:00", "10 13:00", device_id=""),
        *make_session_events("other app", "10 12:00", "10 13:00", app="5"),
    )
    assert rows(traffic.listing_funnel(raw_df)) == multiset((DAY, 4, 1, 0.25))


def test_top_listings_break_ties_by_house_id_lexicographically(spark):
    def make_listing_view(uuid, house_id, visitor_id=None):
        properties = f'{{"house_id":{house_id}}}'
        return event(
            uuid,
            event_type=LISTING_EVENT_TYPE,
            event_properties=properties,
            amplitude_id=visitor_id,
        )

    invalid_views = [
        make_listing_view(None, 9),
        make_listing_view("x", "null"),
        make_listing_view("y", "9,"),
    ]
    valid_views = [
        make_listing_view("a", 7, "v"),
        make_listing_view("b", '"7"', "v"),
        make_listing_view("c", 10),
        *[make_listing_view("d", 9, "w")] * 3,
    ]
    assert rows(
        traffic.top_listings(
            create_raw_events_df(spark, *valid_views, *invalid_views), per_day=2
        )
    ) == multiset((DAY, 1, "7", 2, 1), (DAY, 2, "10", 1, 0))


def test_cohorts_start_on_monday_and_break_first_event_ties_by_min_source(spark):
    def make_visitor_event(visitor_id, event_time, utm_source=""):
        properties = json.dumps({"entrance_uri": f"/?utm_source={utm_source}"})
        return event(
            "e",
            amplitude_id=visitor_id,
            event_time=event_time,
            user_properties=properties,
        )

    raw_df = create_raw_events_df(
        spark,
        *(
            make_visitor_event("a", "2024-01-07 23:59", utm_source)
            for utm_source in ("mail", "ads", "mail")
        ),
        *(
            make_visitor_event("a", "2024-01-15"),
            make_visitor_event("a", "2024-01-21 23:00"),
            make_visitor_event("b", "2024-01-01", "ads"),
        ),
        *(
            make_visitor_event("c", "2024-01-07T23:00-02:00"),
            make_visitor_event("c", "n/a"),
            make_visitor_event(None, "2024-01-01"),
        ),
    )
    assert rows(visitors.weekly_retention(raw_df)) == multiset(
        (date(2024, 1, 1), "ads", 0, 2, 2, 1.0),
        (date(2024, 1, 1), "ads", 2, 2, 1, 0.5),
        (date(2024, 1, 8), "direct", 0, 1, 1, 1.0),
    )


def test_event_differences_compare_values_and_ignore_duplicate_counts(spark):
    raw_events = [
        *map(event, ["copies"] * 3 + ["empty", "extra", "a", None]),
        event("extra", app="5"),
    ]
    warehouse_records = [
        ("copies", None),
        ("empty", ""),
        ("extra", None),
        *[("A", None)] * 2,
        (None, ""),
    ]
    warehouse_df = create_local_dataframe(
        spark,
        [
            (uuid, "170698", "home_page_viewed", user_id)
            for uuid, user_id in warehouse_records
        ],
        "uuid string, id_app string, event_type string, id_user string",
    )
    assert rows(
        completeness.event_differences(
            create_raw_events_df(spark, *raw_events), warehouse_df
        )
    ) == multiset(
        ("empty", "different", 1, 1),
        ("extra", "different", 2, 1),
        ("a", "raw_only", 1, 0),
        ("A", "warehouse_only", 0, 2),
    )


def test_previous_failure_rate_uses_last_day_with_results_for_rule(spark):
    def make_expectations_entry(day_offset, *counts, name="r"):
        keys = ("name", "dataset", "passed_records", "failed_records")
        expectations = [dict(zip(keys, (name, "d", *pair))) for pair in counts]
        return make_run_log_entry(
            "e",
            day_offset * 1440,
            "flow_progress",
            {"data_quality": {"expectations": expectations}},
        )

    log_df = create_run_log_df(
        spark,
        make_expectations_entry(0, (3, 1), (3, 1)),
        make_run_log_entry("cut", 1440, "flow_progress", '{"flow_progress":'),
        make_expectations_entry(2, ("5", 2**31), (None, 1.5)),
        make_expectations_entry(3, (0, 2)),
        make_expectations_entry(3, (1, 0), name=None),
    )
    assert rows(data_quality.daily_failure_rates(log_df)) == multiset(
        (DAY, "d", "r", 6, 2, 0.25, None),
        (date(2024, 1, 12), "d", "r", 0, 0, None, 0.25),
        (date(2024, 1, 13), "d", "r", 0, 2, 1.0, None),
        (date(2024, 1, 13), "d", None, 1, 0, 0.0, None),
    )
