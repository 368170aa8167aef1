"""Tests for the deduplication pipeline and the backfill. Corrupt records are synthetic."""

import pytest

from millrace.events import (
    CLEAN_SCHEMA,
    HOME_PAGE,
    LISTING_PAGE,
    Pair,
    clean_projection,
)
from millrace.operators import insert_only
from millrace.plans import backfill, clean
from millrace.plans.end_to_end import audit_export_folder, load_files_to_clean
from millrace.reports.completeness import compare_clean_routes
from millrace.sources.catalog import TableSpec, replace_table
from millrace.sources.tables import create_local_dataframe, read_dataset
from tests.support import (
    add_raw_file,
    multiset,
    crash_after_writing,
    event,
    write_landing_file,
    create_raw_events_df,
    rows,
)


@pytest.fixture
def upsert(spark, space, tmp_path):
    """Provide a function that merges the raw table at ``tmp_path`` into the home page table.

    The function returns the target table's (uuid, city) rows.
    """

    def run_upsert(checkpoint_name="clean"):
        clean.upsert_pair(
            spark,
            str(tmp_path),
            HOME_PAGE,
            space.database,
            space.progress(checkpoint_name),
        )
        return rows(
            spark.table(clean.get_clean_table_name(space.database, HOME_PAGE)),
            "uuid",
            "city",
        )

    return run_upsert


@pytest.fixture
def many_events(spark, monkeypatch):
    """Yield events for 32 tasks, preventing AQE coalescing so each task writes its own files."""
    monkeypatch.setattr(insert_only, "ROWS_PER_TASK", 20, raising=False)
    config_keys = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    for key in config_keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", "1")
    yield [event(str(i), app=str(i % 2)) for i in range(640)]
    for key in config_keys:
        spark.conf.unset(f"spark.sql.adaptive.{key}")


def test_each_uuid_is_inserted_once_and_never_updated(tmp_path, upsert):
    listing_event = event("b", city="elsewhere", event_type="listing_page_viewed")
    add_raw_file(
        tmp_path,
        *[event("a", city="first"), event(None, city="first")] * 2,
        listing_event,
    )
    assert upsert() == multiset(("a", "first"), (None, "first"))

    second_batch = (event(uuid, city="again", app="0170698") for uuid in "aAb")
    add_raw_file(tmp_path, *second_batch, event(None))
    expected = multiset(("a", "first"), (None, "first"), ("A", "again"), ("b", "again"))
    assert upsert() == expected
    assert upsert() == expected


def test_batch_retry_is_idempotent_and_full_replay_adds_only_null_uuid_row(
    tmp_path, upsert
):
    add_raw_file(tmp_path, event("a"), event(None))
    with crash_after_writing():
        upsert()
    assert upsert() == multiset(("a", None), (None, None))
    assert upsert("fresh") == multiset(("a", None), (None, None), (None, None))


def test_listed_pair_without_events_gets_empty_table_with_clean_schema(
    spark, space, tmp_path
):
    raw_path = add_raw_file(tmp_path, event("a"), event("b", app="5"))
    pairs = [HOME_PAGE, LISTING_PAGE, HOME_PAGE]
    tables = clean.upsert_pairs(
        spark, raw_path, space.database, space.progress("clean"), pairs
    )
    assert tables[LISTING_PAGE].read().schema == CLEAN_SCHEMA
    assert rows(
        clean.count_table_rows(spark, tables), "event_type", "row_count"
    ) == multiset(("home_page_viewed", 1), ("listing_page_viewed", 0))


def test_upsert_all_pairs_discovers_new_pairs(spark, space, tmp_path):
    def upsert_events(*events):
        raw_path = add_raw_file(tmp_path, *events)
        tables = clean.upsert_pairs(
            spark, raw_path, space.database, space.progress("clean")
        )
        return {pair: rows(table.read(), "uuid") for pair, table in tables.items()}

    upsert_events(event("a"), event(None), event("x", app="sandbox"))
    uppercase_type = {"event_type": "HOME_PAGE_VIEWED"}
    assert upsert_events(
        event("a"),
        event(None),
        event("a", **uppercase_type),
        event(None, **uppercase_type),
    ) == {
        HOME_PAGE: multiset(("a",), (None,)),
        Pair(170698, "HOME_PAGE_VIEWED"): multiset(("a",), (None,)),
    }


def test_merge_parallelism_scales_with_batch_size(spark, space, tmp_path, many_events):
    raw_path = add_raw_file(tmp_path, *many_events)
    tables = clean.upsert_pairs(
        spark, raw_path, space.database, space.progress("clean")
    )
    assert [len(table.read().inputFiles()) for table in tables.values()] == [32, 32]
    assert rows(clean.count_table_rows(spark, tables), "app", "row_count") == multiset(
        (0, 320), (1, 320)
    )


def test_large_import_scales_parallelism_and_preserves_session_config(
    spark, space, many_events
):
    table = clean.get_or_create_clean_table(spark, space.table("clean"))
    original_settings = spark.conf.getAll
    clean.merge_raw_events(create_raw_events_df(spark, *many_events), table)
    assert len(table.read().inputFiles()) == 32
    assert rows(table.read(), "uuid") == multiset(
        *((record["uuid"],) for record in many_events)
    )
    assert spark.conf.getAll == original_settings


@pytest.mark.parametrize("calls", [([HOME_PAGE], None), (None, [HOME_PAGE])])
def test_null_uuid_row_is_not_duplicated_across_listed_and_all_pair_upserts(
    spark, space, tmp_path, calls
):
    raw_path = add_raw_file(tmp_path, event("a"), event(None))
    for pairs in calls:
        tables = clean.upsert_pairs(
            spark, raw_path, space.database, space.progress("clean"), pairs
        )
    assert rows(tables[HOME_PAGE].read(), "uuid") == multiset(("a",), (None,))


def test_audit_reports_every_landing_file_by_path(spark, space, tmp_path):
    for path in ("a.json", "_b.json", "d1/p q.json", "d2/p q.json"):
        write_landing_file(
            (tmp_path / path).parent, (tmp_path / path).name, event(path)
        )
    source = write_landing_file(tmp_path, "empty.json")
    load_args = source, space.database, space.progress("route")
    assert load_files_to_clean(spark, *load_args, files_per_batch=None).first()[:2] == (
        5,
        3,
    )
    audit_df = audit_export_folder(spark, source, space.table("raw"))
    assert rows(audit_df, "path", "status", "row_count") == multiset(
        *((path, "loaded", 1) for path in ("a.json", "d1/p q.json", "d2/p q.json")),
        ("_b.json", "not_loaded", 0),
        ("empty.json", "empty", 0),
    )


def test_exports_are_merged_into_populated_table_exactly_once(spark, space, tmp_path):
    table = clean.get_or_create_clean_table(spark, space.table("clean"))
    clean.merge_raw_events(
        create_raw_events_df(spark, event("old"), event("old"), event(None)), table
    )
    source = write_landing_file(
        tmp_path, "a.json", event("old", app="5"), *[event("new", app="")] * 2, "{", {}
    )
    with crash_after_writing():
        clean.merge_exports(source, table, space.progress("clean"))
    clean.merge_exports(source, table, space.progress("clean"))
    assert rows(table.read(), "uuid", "id_app") == multiset(
        ("old", "170698"), ("new", None)
    )


def test_end_to_end_pipeline_resumes_and_counts_reconcile(spark, space, tmp_path):
    def run_pipeline():
        checks_df = load_files_to_clean(
            spark, str(tmp_path), space.database, space.progress("route")
        )
        return tuple(checks_df.first())

    write_landing_file(tmp_path, "a.json", event("a"), event("a"), event("b", app=5))
    assert run_pipeline() == (1, 1, 3, 2, 1, 1)
    write_landing_file(tmp_path, "blank.json", "")
    write_landing_file(tmp_path, "b.json", event("a"), event("c"), event(None), "cut")
    assert run_pipeline() == (3, 2, 7, 3, 2, 3)


def test_home_page_table_keeps_one_source_row_per_uuid(spark, data_dir):
    clean_df = clean.clean_upsert_home_page(spark, data_dir)
    source_df = clean_projection(spark, data_dir).where(HOME_PAGE.matches("id_app"))
    assert rows(clean_df) <= rows(source_df)
    assert rows(clean_df, "uuid") == rows(source_df.select("uuid").distinct())


def test_pair_table_row_counts_reconcile_with_raw_table(spark, data_dir):
    counts_df = clean.clean_upsert_all_pairs(spark, data_dir)
    expected_df = compare_clean_routes(spark, data_dir)
    assert rows(counts_df.drop("table_name")) == rows(
        expected_df.selectExpr(
            "app", "event_type", "upsert_rows", "least(null_uuid_rows, 1)"
        )
    )


def test_backfill_preserves_existing_rows_and_inserts_each_missing_uuid_once(
    spark, data_dir
):
    merged_df = backfill.warehouse_backfill(spark, data_dir)
    warehouse_df = read_dataset(spark, data_dir, "warehouse_events")
    raw_uuids_df = read_dataset(spark, data_dir, "raw_events").select("uuid").dropna()
    assert rows(merged_df.where("NOT inserted").drop("inserted")) == rows(warehouse_df)
    assert rows(merged_df.where("inserted"), "uuid") == rows(
        raw_uuids_df.subtract(warehouse_df[["uuid"]])
    )


def test_backfill_partitions_by_utc_date_and_is_idempotent(spark, space):
    schema = (
        "uuid string, id_app string, event_type string, id_user string,"
        " year int, month int, day int"
    )
    existing_df = create_local_dataframe(
        spark, [("a", None, None, None, 2020, 1, 1)], schema
    )
    table = replace_table(
        existing_df, TableSpec(space.table("warehouse"), ("year", "month", "day"))
    )
    next_utc_day_event = event("b", event_time="2023-12-31T23:00:00-03:00")
    raw_df = create_raw_events_df(
        spark, event("a"), next_utc_day_event, event("c", event_time="n/a")
    )
    assert [
        backfill.backfill_warehouse(raw_df, table).output_rows for _ in range(2)
    ] == [2, 0]
    assert rows(table.read(), "uuid", "year", "month", "day") == multiset(
        ("a", 2020, 1, 1), ("b", 2024, 1, 1), ("c", None, None, None)
    )
