"""Tests for the medallion pipeline, quality rules and monitoring. Corrupt records are synthetic."""

from dataclasses import replace

import pytest

from millrace.events import HOME_PAGE
from millrace.operators.rules import RuleViolation
from millrace.plans import quality
from millrace.plans.medallion import (
    RUN_LOG,
    SILVER,
    Medallion,
    split_name,
    table_definitions,
)
from millrace.plans.monitoring import monitor_run_log
from millrace.reports.lineage import compute_refresh_stages
from millrace.reports.updates import summarize_flows, summarize_updates
from millrace.sources.catalog import get_table_spec
from millrace.sources.tables import stream_table
from tests.support import (
    add_raw_file,
    multiset,
    crash_after_writing,
    event,
    write_landing_file,
    create_raw_events_df,
    rows,
    get_sample_data_dir,
)

HOME_SILVER_TABLE = "170698_home_page_viewed_silver"
LISTING_SILVER_TABLE = "170698_listing_page_viewed_silver"


@pytest.fixture
def route(spark, space):
    return Medallion(spark, space.database, space.folder)


def test_refresh_is_incremental_and_monitoring_reads_run_log(
    spark, space, tmp_path, route
):
    route.refresh(
        write_landing_file(tmp_path, "a.json", event("a"), event("a"), event(None))
    )
    monitor_run_log(spark, space.folder, space.database)
    route.refresh(
        write_landing_file(
            tmp_path, "b.json", event("b", app="0170698"), event("", app=5), "cut", {}
        )
    )

    assert rows(
        route.contents(), "table_name", "app", "row_count", "uuid_count"
    ) == multiset(
        *(
            (table_name, "170698", 2, 1)
            for table_name in ("bronze", "silver", HOME_SILVER_TABLE)
        ),
        *(
            (table_name, "0170698", 1, 1)
            for table_name in ("bronze", "silver", HOME_SILVER_TABLE)
        ),
        *((table_name, "5", 1, 1) for table_name in ("bronze", "silver")),
    )
    monitoring = monitor_run_log(spark, space.folder, space.database)
    log_df = spark.table(route.table(RUN_LOG))
    assert rows(monitoring.run_log_snapshot.read()) == rows(log_df)
    assert (
        spark.sql("SELECT '${latest_update.id}'").first()[0]
        == monitoring.latest_update_id
    )
    output_count_df = spark.sql(
        "SELECT sum(details:flow_progress.metrics.num_output_rows::bigint) FROM event_log"
        " WHERE origin.update_id = '${latest_update.id}'"
    )
    assert rows(output_count_df) == multiset((5,))
    assert rows(monitoring.latest_datasets.read().drop("update_id")) == multiset(
        ("bronze", 0, 2, 2, 2, 2),
        ("silver", 1, 2, 0, 0, 0),
        (HOME_SILVER_TABLE, 1, 1, 0, 0, 0),
        (LISTING_SILVER_TABLE, 1, 0, 0, 0, 0),
    )
    assert rows(monitoring.latest_rule_totals.read()) == multiset(
        ("bronze", "valid_uuid", 2, 2)
    )
    assert ("silver", '["bronze"]') in rows(monitoring.latest_lineage.read())
    assert rows(monitoring.user_audit.read(), "action") == {("START",): 2}
    assert rows(summarize_updates(log_df), "outcome") == {("COMPLETED",): 2}
    assert rows(compute_refresh_stages(log_df), "dataset", "stage") == multiset(
        ("bronze", 0), ("silver", 1), (HOME_SILVER_TABLE, 2), (LISTING_SILVER_TABLE, 2)
    )


@pytest.mark.parametrize("writes", [1, 3], ids=["before_logging", "after_logging"])
def test_retried_batch_is_logged_once(spark, tmp_path, route, writes):
    source = write_landing_file(tmp_path, "a.json", event("a"), event(None))
    with crash_after_writing(writes):
        route.refresh_bronze(source)
    route.refresh_bronze(source)
    status_df = summarize_flows(spark.table(route.table(RUN_LOG)))
    assert rows(status_df, "status", "failure_count", "output_rows") == multiset(
        ("COMPLETED", 1, 1)
    )


def test_interrupted_rebuild_can_be_retried_and_later_refreshes_use_new_schema(
    spark, tmp_path, route
):
    route.refresh(
        write_landing_file(tmp_path, "a.json", event("a", **{"$schema": 7})),
        [HOME_PAGE],
    )
    original_spec = get_table_spec(spark, route.table(SILVER))
    with crash_after_writing():
        route.rebuild([SILVER], [HOME_PAGE], source_ids=True)
    route.rebuild([SILVER], [HOME_PAGE], source_ids=True)
    log_entries = rows(spark.table(route.table(RUN_LOG)))
    route.compact()
    assert rows(spark.table(route.table(RUN_LOG))) == log_entries
    route.refresh(
        write_landing_file(tmp_path, "b.json", event("b", **{"$insert_id": "i"})),
        [HOME_PAGE],
    )

    for dataset in (SILVER, HOME_SILVER_TABLE):
        actual = rows(
            spark.table(route.table(dataset)), "uuid", "id_schema", "id_inserted"
        )
        assert actual == multiset(("a", "7", None), ("b", None, "i"))
    assert (
        replace(
            get_table_spec(spark, original_spec.name), location=original_spec.location
        )
        == original_spec
    )
    with pytest.raises(ValueError, match="no stored table"):
        route.rebuild(["bronze"])


def test_rule_violation_fails_flow_and_logs_rule_name(spark, tmp_path, route):
    valid_event = event("a", event_properties='{"click_count":1}')
    route.refresh_silver(
        stream_table(spark, add_raw_file(tmp_path, valid_event, event("b")))
    )
    with pytest.raises(RuleViolation):
        route.refresh_pair_tables([HOME_PAGE], [quality.valid_click_count()])
    assert spark.table(route.table(split_name(HOME_PAGE))).isEmpty()
    errors_df = spark.table(route.table(RUN_LOG)).where("level = 'ERROR'")
    message = "RuleViolation: 1 of 2 rows break the rule valid_count"
    assert rows(errors_df, "message") == {(message,): 2}

    route.refresh_pair_tables([HOME_PAGE])
    assert route.pair_rows([HOME_PAGE]).count() == 2


def test_table_definitions_are_read_from_catalog(spark):
    columns_df = table_definitions(spark, get_sample_data_dir("sf0.001"))
    assert rows(columns_df, "table_name", "quality", "data_type") == {
        ("bronze", "bronze", "string"): 46,
        ("silver", "silver", "string"): 45,
        ("silver", "silver", "timestamp"): 7,
        ("silver", "silver", "boolean"): 1,
    }
    assert rows(
        columns_df.dropna(), "table_name", "column_name", "partition_position"
    ) == multiset(
        ("bronze", "app", 1),
        ("bronze", "event_type", 2),
        ("silver", "id_app", 1),
        ("silver", "event_type", 2),
    )


def test_rule_counts_do_not_depend_on_batches_or_crashes(spark, space, tmp_path):
    def run_load():
        stream = stream_table(spark, str(tmp_path), files_per_batch=1)
        quality.load_with_rule(
            stream, table_name, checkpoint_dir, quality.valid_uuid(), count_by=["app"]
        )

    table_name = space.table("events")
    checkpoint_dir = space.progress("events")
    add_raw_file(tmp_path, event("a"), event(None))
    add_raw_file(tmp_path, event(" "), event(None, app=None))
    with crash_after_writing():
        run_load()
    run_load()
    assert rows(quality.summarize_rule_counts(spark, table_name, ["app"])) == multiset(
        ("170698", 2, 1, 2), (None, 0, 1, 0)
    )


def test_publishes_only_passing_loads_exactly_once(spark, space):
    def make_click_event(app, click_count):
        return event("u", app=app, event_properties=f'{{"click_count":{click_count}}}')

    raw_df = create_raw_events_df(
        spark,
        make_click_event(None, 1),
        make_click_event(None, '"0.5"'),
        make_click_event("", 2),
        make_click_event("", 0),
    )
    table_name = space.table("published")
    rule = quality.valid_click_count()
    checkpoint_dir = space.progress("published")
    for _ in range(2):
        results_df = quality.publish_passing_loads(
            raw_df, table_name, rule, ["app"], checkpoint_dir
        )
    assert rows(results_df) == multiset(
        (None, "valid_count", 2, 0, "completed"), ("", "valid_count", 1, 1, "failed")
    )
    assert rows(spark.table(table_name)) == rows(raw_df.where("app IS NULL"))
    assert rows(spark.table(f"{table_name}_verdicts")) == rows(results_df)
