"""Tests for raw event ingestion. Corrupt records are synthetic."""

import pytest

from millrace.events import HOME_PAGE, MAIN_APP, RAW_COLUMNS, Pair
from millrace.operators.compaction import compact_in_place
from millrace.plans import clean, raw
from millrace.sources.catalog import open_table, list_partitions
from millrace.sources.history import get_run_history
from millrace.sources.tables import read_table
from millrace.streaming.history import get_batch_history
from millrace.streaming.runner import AVAILABLE_NOW, process_all_available, stop_stream
from tests.support import (
    Crash,
    multiset,
    crash,
    event,
    get_executed_plan,
    write_landing_file,
    create_raw_events_df,
    rows,
)


@pytest.fixture
def load(spark, space, tmp_path):
    """Provide a function that loads ``tmp_path`` into the ``raw`` table.

    By default, the load processes all available files and then stops.
    """

    def run_load(every=AVAILABLE_NOW, **options):
        load_args = str(tmp_path), space.table("raw"), space.progress("raw")
        return raw.load_raw_events(spark, *load_args, every=every, **options)

    return run_load


@pytest.fixture
def stored(spark, space):
    return lambda *columns: rows(spark.table(space.table("raw")), *columns)


def test_every_non_blank_line_is_loaded_as_row_of_strings(
    spark, space, tmp_path, load, stored
):
    mixed_types_line = (
        '{"uuid":" u ","app":170698,"paying":true,"sample_rate":1.50,"data":{"a": [1]}}'
    )
    write_landing_file(
        tmp_path,
        "a.json",
        mixed_types_line,
        mixed_types_line,
        "",
        '{"uuid":"cut',
        event("v", app="", event_type="a/é"),
    )
    load()
    assert stored(
        "uuid", "app", "event_type", "paying", "sample_rate", "data"
    ) == multiset(
        *[(" u ", "170698", None, "true", "1.50", '{"a":[1]}')] * 2,
        (None,) * 6,
        ("v", None, "a/é", None, None, None),
    )
    assert stored("input_file_name") == {("a.json",): 4}
    assert open_table(spark, space.table("raw")).partition_by == ("app", "event_type")


def test_load_defaults_to_one_file_per_batch_and_is_idempotent(
    spark, space, tmp_path, load
):
    for name in ("a", "b"):
        write_landing_file(tmp_path, f"{name}.json", event(name), event(name))
    query = load()
    load()
    history_df = get_batch_history(spark, space.progress("raw"))
    assert rows(
        history_df, "stream", "table_name", "batch_id", "output_rows"
    ) == multiset(
        *((query.name, space.table("raw"), batch_id, 2) for batch_id in (0, 1)),
        *((query.name, space.table("raw_files"), batch_id, 1) for batch_id in (0, 1)),
    )
    runs_df = get_run_history(spark, space.table("raw"))
    assert rows(runs_df, "run_number", "write_count", "table_rows") == multiset(
        (1, 2, 4), (2, 1, 4)
    )


def test_new_fields_become_columns_and_survive_catalog_loss(
    spark, space, tmp_path, load, stored
):
    write_landing_file(tmp_path, "a.json", event("old", early=1))
    load()
    write_landing_file(
        tmp_path, "b.json", event("new", plan={"v": 4}, Plan="other", never=None)
    )
    load()
    expected = multiset(
        ("old", "1", None, None, None), ("new", None, '{"v":4}', "other", None)
    )
    assert stored("uuid", "early", "plan_2", "Plan", "never") == expected

    spark.sql(f"DROP TABLE {space.table('raw')}")
    load()
    assert stored("uuid", "early", "plan_2", "Plan", "never") == expected


def test_crash_before_checkpoint_does_not_duplicate_rows_or_history(
    spark, space, tmp_path, load, stored
):
    write_landing_file(tmp_path, "a.json", event("a"), event("a"))
    write_landing_file(tmp_path, "b.json", event("b"))
    with pytest.raises(Crash):
        load(files_per_batch=2, after_write=crash)
    write_landing_file(tmp_path, "c.json", event("c"))
    load()

    assert stored("uuid") == {("a",): 2, ("b",): 1, ("c",): 1}
    history_df = spark.table(space.table("raw_files"))
    assert rows(
        history_df, "input_file_name", "row_count", "batch_id", "batch_rows"
    ) == multiset(("a.json", 2, 0, 3), ("b.json", 1, 0, 3), ("c.json", 1, 1, 1))


def test_active_stream_ingests_new_files_and_fields_and_resumes_after_stop(
    tmp_path, load, stored
):
    query = load(every="100 milliseconds")
    assert query.isActive
    write_landing_file(tmp_path, "a.json", event("a", late_field="x"))
    process_all_available(query)
    stop_stream(query)
    assert not query.isActive and query.exception() is None

    write_landing_file(tmp_path, "b.json", event("b"))
    load()
    assert stored("uuid", "late_field") == multiset(("a", "x"), ("b", None))


def test_load_with_table_schema_ignores_unknown_fields(spark, space, tmp_path, stored):
    table = raw.append_raw_events(
        create_raw_events_df(spark, event("old")), space.table("raw")
    )
    source = write_landing_file(tmp_path, "b.json", event("new", app=5, plan=1))
    for _ in range(2):
        raw.load_with_table_schema(
            spark, source, table.name, space.progress("raw"), every=None
        )
    assert sorted(table.read().columns) == sorted(RAW_COLUMNS)
    assert stored("uuid", "app", "input_file_name") == multiset(
        ("old", "170698", "a.json"), ("new", "5", "b.json")
    )


def test_fixed_schema_load_rescues_unknown_fields_and_quarantines_corrupt_records(
    spark, space, tmp_path, stored
):
    extra_fields_line = '{"uuid":"b","z":1.50,"UUID":null,"plan":{"v":1}}'
    source = write_landing_file(
        tmp_path, "a.json", {"uuid": "a"}, extra_fields_line, " cut ", ""
    )
    table_names = space.table("raw"), space.table("quarantine")
    fields = ["uuid", "app", "event_type"]
    raw.load_with_rescue(
        spark, source, *table_names, space.progress("raw"), fields=fields, every=None
    )

    rescued_by_uuid = dict(
        spark.table(table_names[0]).select("uuid", "rescued_fields").collect()
    )
    assert rescued_by_uuid == {
        "a": None,
        "b": {"z": "1.50", "UUID": None, "plan": '{"v":1}'},
    }
    assert rows(
        raw.get_rescued_and_quarantined_lines(*map(spark.table, table_names))
    ) == multiset(
        ("a.json", "rescued", "b", "UUID,plan,z", None),
        ("a.json", "quarantined", None, None, " cut "),
    )


def test_read_pair_returns_same_rows_by_name_or_path_and_prunes_partitions(
    spark, space
):
    events_df = create_raw_events_df(
        spark, event("a"), event("b", app="0170698"), event("c", app="5")
    )
    table = raw.append_raw_events(events_df, space.table("raw"))
    for source in (table.name, table.location):
        pair_df = raw.read_pair(spark, source, HOME_PAGE)
        assert rows(pair_df, *RAW_COLUMNS) == rows(events_df.where("uuid <> 'c'"))
        assert "Filter " not in get_executed_plan(pair_df)


def test_path_unsafe_event_types_round_trip_as_partition_values(
    spark, space, tmp_path, load
):
    event_types = [
        "é/" * 150,
        "__HIVE_DEFAULT_PARTITION__",
        "~tilde",
        "nul\0",
        "{plain}",
    ]
    for name in "ab":
        write_landing_file(
            tmp_path,
            f"{name}.json",
            *(event(name, event_type=event_type) for event_type in event_types),
        )
    load()
    table = open_table(spark, space.table("raw"))
    expected = {(event_type,): 2 for event_type in event_types}
    assert (event_types[0],) in rows(spark.table(table.name), "event_type")
    assert set(rows(list_partitions(spark, table.name), "event_type")) == set(expected)
    assert rows(read_table(spark, table.location), "event_type") == expected

    compact_in_place(table)
    spark.sql(f"DROP TABLE {table.name}")
    load()
    for source in (table.name, table.location):
        assert rows(read_table(spark, source), "event_type") == expected
    upsert_args = table.name, space.database, space.progress("clean")
    (clean_table,) = clean.upsert_pairs(
        spark, *upsert_args, [Pair(MAIN_APP, event_types[0])]
    ).values()
    assert rows(clean_table.read(), "uuid", "event_type") == multiset(
        ("a", event_types[0]), ("b", event_types[0])
    )
