import re
from datetime import datetime

from pyspark.sql.functions import lit

from millrace.events import CLEAN_SCHEMA, HOME_PAGE, Pair, clean_events, list_pairs
from tests.support import multiset, event, create_raw_events_df, rows


def test_clean_events_matches_declared_schema(spark):
    assert len(CLEAN_SCHEMA) == 53
    assert clean_events(create_raw_events_df(spark)).schema.toNullable() == CLEAN_SCHEMA


def test_clean_events_renames_and_derives_columns(spark):
    raw_event = event(
        "u",
        app="0170698",
        session_id="5",
        paying=" Yes ",
        processed_time="2024-01-10T23:00:00-03:00",
        user_creation_time="n/a",
        event_properties='{"house_id":7}',
        user_properties='{"entrance_uri":"/?utm_term=flat"}',
    )
    row = clean_events(create_raw_events_df(spark, raw_event)).first()
    assert (row.id_app, row.id_session, row.ep_house_id) == ("0170698", "5", "7")
    assert (row.up_utm_term, row.up_utm_source, row.is_paying) == (
        "flat",
        "direct",
        True,
    )
    assert (row.ts_processed, row.ts_user_created) == (datetime(2024, 1, 11, 2), None)


def test_source_ids_are_literals_unless_enabled(spark):
    id_columns = {"$schema": lit("13"), "$insert_id": lit("in-1")}
    raw_df = create_raw_events_df(spark, event("u")).withColumns(id_columns)
    assert rows(clean_events(raw_df), "id_schema", "id_inserted") == multiset(
        ("$schema", "$insert_id")
    )
    with_source_ids_df = clean_events(raw_df, source_ids=True)
    assert rows(with_source_ids_df, "id_schema", "id_inserted") == multiset(
        ("13", "in-1")
    )


def test_pairs_cast_app_to_integer_and_skip_invalid_values(spark):
    raw_df = create_raw_events_df(
        spark,
        event("1"),
        event("2", app="0170698"),
        event("3", event_type="Home_Page_Viewed"),
        event("4", app="sandbox"),
        event("5", app=None),
        event("6", event_type=""),
        event("7", event_type=None),
    )
    assert list_pairs(raw_df) == [Pair(170698, "Home_Page_Viewed"), HOME_PAGE]
    assert rows(raw_df.where(HOME_PAGE.matches()), "uuid") == multiset(("1",), ("2",))


def test_pair_table_names_are_valid_and_unique():
    event_types = [
        "a_b",
        "A_B",
        "a b",
        "a/b",
        "a__b",
        "a_b_",
        "á_b",
        "é",
        "è",
        "x" * 300,
        "x" * 301,
    ]
    table_names = {
        Pair(app, event_type).table_name("events")
        for app in (1, -1)
        for event_type in event_types
    }
    assert len(table_names) == 2 * len(event_types)
    assert all(re.fullmatch(r"[a-z0-9_]{1,128}", name) for name in table_names)
    assert HOME_PAGE.table_name("silver") == "170698_home_page_viewed_silver"
