"""Tests for physical plan properties that affect job performance at scale."""

import re

import pytest

from millrace.events import clean_projection, clean_source_ids
from millrace.operators.insert_only import find_missing_rows
from millrace.reports import completeness, data_quality, timeliness, traffic, visitors
from millrace.session import default_settings
from millrace.sources.tables import read_dataset
from tests.support import get_executed_plan, get_sample_data_dir


@pytest.fixture
def plan(spark):
    """Yield a function that returns a query's physical plan with auto-broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.sql.debug.maxToStringFields": "100",
    }
    with default_settings(spark, settings):
        yield lambda query: get_executed_plan(
            query(spark, get_sample_data_dir("sf0.001"))
        )


def get_scanned_columns(plan_text):
    schemas = re.findall(r"ReadSchema: (.*)", plan_text)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            traffic.campaign_traffic_daily,
            "uuid amplitude_id user_properties paying event_time",
        ),
        (
            traffic.home_to_listing_funnel,
            "uuid app event_type device_id session_id event_time",
        ),
        (traffic.utm_fields, "user_properties"),
        (timeliness.arrival_lag_by_day, "platform event_time server_received_time"),
        (completeness.compare_clean_routes, "uuid app event_type"),
    ],
)
def test_report_uses_single_scan_with_column_pruning(plan, query, columns):
    assert get_scanned_columns(plan(query)) == [set(columns.split())]


@pytest.mark.parametrize("query", [clean_projection, clean_source_ids])
def test_cleaning_avoids_shuffles_and_python_udfs(plan, query):
    assert not re.search("Exchange|Python", plan(query))


def test_latest_update_id_filter_is_pushed_down(plan):
    assert "EqualTo(origin.update_id," in plan(data_quality.data_quality_latest_update)


def test_reconcile_events_avoids_join(plan):
    assert "Join" not in plan(completeness.reconcile_events)


@pytest.mark.parametrize(
    "query", [timeliness.partition_freshness, visitors.paying_propensity]
)
def test_global_aggregate_avoids_cross_join(plan, query):
    assert not re.search("NestedLoop|Cartesian", plan(query))


def test_merge_deduplicates_map_side_and_shuffles_each_side_once(plan):
    def build_merge_query(spark, data_dir):
        source_df, target_df = (
            read_dataset(spark, data_dir, f"{n}_events") for n in ("raw", "warehouse")
        )
        return find_missing_rows(source_df, target_df, ["uuid"])

    merge_plan = plan(build_merge_query)
    assert re.search(r"WindowGroupLimit .* Partial", merge_plan)
    assert merge_plan.count("Exchange hashpartitioning(uuid") == 2
    assert get_scanned_columns(merge_plan)[1:] == [{"uuid"}, {"uuid"}]
