"""Validate each deterministic query against its DuckDB reference SQL on the same tables."""

import pytest

from millrace import events, events_sql
from millrace.plans import (
    clean,
    dialer_calls,
    loads_sql,
    medallion,
    monitoring,
    quality,
    raw,
)
from millrace.reports import (
    calls,
    calls_sql,
    completeness,
    completeness_sql,
    data_quality,
    leads,
    lineage,
    log_entries,
    raw_profile,
    raw_profile_sql,
    run_log_sql,
    timeliness,
    timeliness_sql,
    traffic,
    traffic_sql,
    updates,
    visitors,
    visitors_sql,
    volume,
    volume_sql,
)
from millrace.sources import schemas_sql, text_schema, typed_schema
from millrace.sources.tables import read_dataset
from millrace.streaming import totals, totals_sql
from tests.support import assert_matches_sql

REFERENCE_QUERIES = {
    calls.dialer_campaign_daily: calls_sql.DIALER_CAMPAIGN_DAILY,
    calls.dialer_agent_status_time: calls_sql.DIALER_AGENT_STATUS_TIME,
    calls.dialer_unknown_ids: calls_sql.DIALER_UNKNOWN_IDS,
    clean.upsert_replay: loads_sql.UPSERT_REPLAY,
    completeness.files_landed_vs_ingested: completeness_sql.FILES_LANDED_VS_INGESTED,
    completeness.files_out_of_step: completeness_sql.FILES_OUT_OF_STEP,
    completeness.reconcile_raw_clean: completeness_sql.RECONCILE_RAW_CLEAN,
    completeness.reconcile_events: completeness_sql.RECONCILE_EVENTS,
    completeness.reconcile_daily_counts: completeness_sql.RECONCILE_DAILY_COUNTS,
    completeness.compare_clean_routes: completeness_sql.COMPARE_CLEAN_ROUTES,
    data_quality.data_quality_latest_update: run_log_sql.DATA_QUALITY_LATEST_UPDATE,
    data_quality.data_quality_by_day: run_log_sql.DATA_QUALITY_BY_DAY,
    dialer_calls.dialer_calls_clean: calls_sql.DIALER_CALLS_CLEAN,
    events.clean_projection: events_sql.CLEAN_PROJECTION,
    events.clean_source_ids: events_sql.CLEAN_SOURCE_IDS,
    leads.dialer_lead_outcomes: calls_sql.DIALER_LEAD_OUTCOMES,
    lineage.lineage_latest_update: run_log_sql.LINEAGE_LATEST_UPDATE,
    lineage.lineage_changes: run_log_sql.LINEAGE_CHANGES,
    lineage.lineage_closure: run_log_sql.LINEAGE_CLOSURE,
    lineage.lineage_refresh_order: run_log_sql.LINEAGE_REFRESH_ORDER,
    log_entries.run_log_newest: run_log_sql.RUN_LOG_NEWEST,
    log_entries.latest_update_id: run_log_sql.LATEST_UPDATE_ID,
    log_entries.update_progress_events: run_log_sql.UPDATE_PROGRESS_EVENTS,
    log_entries.flow_progress_events: run_log_sql.FLOW_PROGRESS_EVENTS,
    medallion.silver_table_refresh: loads_sql.SILVER_TABLE_REFRESH,
    medallion.silver_tables_per_event_type: loads_sql.SILVER_TABLES_PER_EVENT_TYPE,
    medallion.expectation_log: loads_sql.EXPECTATION_LOG,
    monitoring.run_log_snapshot: run_log_sql.RUN_LOG_SNAPSHOT,
    quality.expect_drop: loads_sql.EXPECT_DROP,
    quality.expect_keep: loads_sql.EXPECT_KEEP,
    quality.expect_fail: loads_sql.EXPECT_FAIL,
    raw.scan_raw_partition: loads_sql.SCAN_RAW_PARTITION,
    raw_profile.partition_values: raw_profile_sql.PARTITION_VALUES,
    raw_profile.cast_failure_audit: raw_profile_sql.CAST_FAILURE_AUDIT,
    raw_profile.duplicate_audit: raw_profile_sql.DUPLICATE_AUDIT,
    raw_profile.property_key_profile: raw_profile_sql.PROPERTY_KEY_PROFILE,
    text_schema.discover_text_schema: schemas_sql.DISCOVER_TEXT_SCHEMA,
    timeliness.arrival_lag_by_day: timeliness_sql.ARRIVAL_LAG_BY_DAY,
    timeliness.partition_freshness: timeliness_sql.PARTITION_FRESHNESS,
    timeliness.repeat_delays: timeliness_sql.REPEAT_DELAYS,
    totals.stream_hourly_counts: totals_sql.STREAM_HOURLY_COUNTS,
    totals.stream_flow_status: totals_sql.STREAM_FLOW_STATUS,
    traffic.utm_fields: traffic_sql.UTM_FIELDS,
    traffic.campaign_traffic_daily: traffic_sql.CAMPAIGN_TRAFFIC_DAILY,
    traffic.top_listings_daily: traffic_sql.TOP_LISTINGS_DAILY,
    traffic.session_summary: traffic_sql.SESSION_SUMMARY,
    traffic.home_to_listing_funnel: traffic_sql.HOME_TO_LISTING_FUNNEL,
    typed_schema.dialer_infer_types: schemas_sql.DIALER_INFER_TYPES,
    updates.user_actions: run_log_sql.USER_ACTIONS,
    updates.flow_metrics_by_day: run_log_sql.FLOW_METRICS_BY_DAY,
    updates.update_summary: run_log_sql.UPDATE_SUMMARY,
    updates.failure_impact: run_log_sql.FAILURE_IMPACT,
    visitors.visitor_identity_groups: visitors_sql.VISITOR_IDENTITY_GROUPS,
    visitors.visitor_retention: visitors_sql.VISITOR_RETENTION,
    volume.warehouse_volume: volume_sql.WAREHOUSE_VOLUME,
    volume.distinct_events_per_app: volume_sql.DISTINCT_EVENTS_PER_APP,
    volume.daily_volume_model: volume_sql.DAILY_VOLUME_MODEL,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_QUERIES[query])


def test_dataset_overview_matches_reference_sql(spark, data_dir):
    latest_update_df = log_entries.filter_by_latest_update(
        read_dataset(spark, data_dir, "run_log")
    )
    assert_matches_sql(
        updates.summarize_datasets(latest_update_df),
        data_dir,
        run_log_sql.RUN_LOG_REPORT,
    )
