"""Tests for the clean calls table and lookup histories. Names and corrupt records are synthetic."""

from datetime import datetime

from millrace.plans.dialer_calls import upsert_calls_stream
from millrace.plans.dialer_history import dialer_lookup_history, write_lookup_histories
from millrace.reports.calls import CALLS, LEADS, LEGS
from millrace.sources.tables import stream_table
from tests.support import (
    add_parquet_file,
    multiset,
    crash_after_writing,
    create_dialer_df,
    rows,
)


def test_upsert_applies_late_arriving_and_corrected_records_to_calls(
    spark, space, tmp_path
):
    def run_upsert(*records, agent_name="Kim"):
        source = add_parquet_file(tmp_path, create_dialer_df(spark, *records).toArrow())
        lookups_df = create_dialer_df(
            spark, (1, "Users", {"agent_id": 7, "name": agent_name})
        )
        upsert_calls_stream(
            stream_table(spark, source), lookups_df, table_name, space.progress("calls")
        )
        return rows(
            spark.table(table_name),
            "call_id",
            "agent_name",
            "user_id",
            "leg_count",
            "cost",
        )

    table_name = space.table("calls")
    call = {"call_id": 1, "mailing_id": 5, "agent_id": "7", "answered": "true"}
    assert run_upsert(
        (10, CALLS, call),
        (11, CALLS, {"call_id": 3, "mailing_id": 6}),
        (12, LEGS, {"leg_id": 1, "call_id": 1, "cost": "1.5"}),
        (13, LEGS, {"leg_id": 2, "call_id": 2, "cost": 2}),
        (14, LEGS, {"call_id": 1, "cost": 100}),
        (15, CALLS, '{"call_id": 9'),
    ) == multiset((1, "Kim", None, 1, 1.5), (3, None, None, 0, 0.0))

    with crash_after_writing():
        run_upsert(
            (9, CALLS, {"call_id": 1, "agent_id": 8}),
            (
                20,
                CALLS,
                {
                    "call_id": 2,
                    "answered": True,
                    "started_at": "2024-01-01T00:00+02:00",
                },
            ),
            (21, LEGS, {"leg_id": 1, "call_id": 2, "cost": 0.25}),
            (22, LEADS, {"mailing_id": 6, "user_id": "u"}),
        )
    assert run_upsert(agent_name="Kim B.") == multiset(
        (1, "Kim B.", None, 0, 0.0), (2, None, None, 2, 2.25), (3, None, "u", 0, 0.0)
    )
    assert rows(
        spark.table(table_name).where("call_id < 3"), "answered", "started_at"
    ) == multiset((None, None), (True, datetime(2023, 12, 31, 22)))


def test_version_spans_consecutive_exports_while_record_is_unchanged(spark, space):
    exports = {
        "1.json": [
            '{"id":1,"name":"A","at":{"x":[100,0]}}',
            {"id": 2},
            {"id": 3, "n": 1},
        ],
        "2.json": [
            '{"at": {"y":null, "x":[1e2,-0.0]}, "name":"A", "id":1}',
            {"id": 3, "n": "1"},
        ],
        "3.json": ['{"id":1', {"id": "none"}],
        "4.json": [{"id": 1, "name": "lost"}, {"id": "1", "name": "B"}, {"id": 2}],
    }
    records = [
        ("Users", line, file_name)
        for file_name, lines in exports.items()
        for line in lines
    ]
    df = create_dialer_df(
        spark, *((line_id, *record) for line_id, record in enumerate(records))
    )
    users_table, absent_table = write_lookup_histories(
        df, space.database, {"Users": "id", "Absent": "id"}
    )

    assert rows(users_table.read().drop("folder", "fields")) == multiset(
        (1, 1, "A", "1.json", "4.json", False),
        (1, 2, "B", "4.json", None, True),
        (2, 1, None, "1.json", "2.json", False),
        (2, 2, None, "4.json", None, True),
        (3, 1, None, "1.json", "2.json", False),
        (3, 2, None, "2.json", "4.json", False),
    )
    assert rows(spark.table(space.table("Users_current")), "name") == multiset(
        ("B",), (None,)
    )
    assert absent_table.read().isEmpty()


def test_record_has_at_most_one_current_version(spark, data_dir):
    history_df = dialer_lookup_history(spark, data_dir)
    assert set(
        rows(history_df.where("is_current"), "folder", "record_id").values()
    ) <= {1}
    assert history_df.where("from_file >= until_file").isEmpty()
