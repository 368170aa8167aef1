"""Tests for the call centre's typed tables. Names, numbers and corrupt records are synthetic."""

import pytest

from millrace.plans import dialer
from millrace.sources.catalog import get_table_spec
from tests.support import (
    Crash,
    multiset,
    crash,
    crash_after_writing,
    write_landing_file,
    rows,
)


@pytest.fixture
def load(spark, space, tmp_path):
    """Provide a function that loads the ``Calls`` folder and returns its table as a DataFrame.

    If a file name is given, the function writes that landing file first.
    """

    def run_load(file_name=None, *lines):
        if file_name:
            write_landing_file(tmp_path / "Calls", file_name, *lines)
        load_args = str(tmp_path), space.database, space.progress("dialer")
        dialer.load_dialer_folders(spark, *load_args, ["Calls"])
        return spark.table(space.table("Calls"))

    return run_load


def test_creates_table_with_comment_for_each_listed_folder(spark, space, tmp_path):
    write_landing_file(
        tmp_path / "Users", "a.json", {"id": 1, "never": None}, "", "cut"
    )
    write_landing_file(tmp_path / "Users", "b.json", {"id": 1})
    write_landing_file(tmp_path / "Unlisted", "a.json", {"id": 1})
    folders = ["Users", "Absent"]
    checkpoint_dir = space.progress("dialer")
    for _ in range(2):
        dialer.load_dialer_folders(
            spark, str(tmp_path), space.database, checkpoint_dir, folders
        )
    summary_df = dialer.summarize_folders(spark, space.database, folders)
    assert rows(summary_df) == multiset(("Users", 3, 2, 2), ("Absent", 0, 0, 0))
    assert "Users" in get_table_spec(spark, space.table("Users")).comment
    assert not spark.catalog.tableExists(space.table("Unlisted"))


def test_new_fields_evolve_schema_in_place(spark, space, load):
    load("1.json", {"id": 1, "later": None, "wish": {"rooms": 2}})
    location = get_table_spec(spark, space.table("Calls")).location
    calls_df = load(
        "2.json", {"id": 2, "later": 5, "wish": {"Rooms": True}, "phones": ["01"]}
    )

    assert get_table_spec(spark, space.table("Calls")).location == location
    assert calls_df.orderBy("id").select("id", "later", "wish", "phones").collect() == [
        (1, None, (2, None), None),
        (2, 5, (None, True), ["01"]),
    ]


def test_type_widening_applies_to_existing_rows_without_source_files(tmp_path, load):
    assert load("1.json", '{"ring":30}').dtypes[0] == ("ring", "bigint")
    (tmp_path / "Calls" / "1.json").unlink()
    assert rows(load("2.json", '{"ring":2.50}'), "ring") == multiset((30.0,), (2.5,))
    assert rows(load("3.json", '{"ring":"n/a"}'), "ring") == multiset(
        ("30",), ("2.50",), ("n/a",)
    )


def test_crash_during_type_widening_does_not_lose_or_duplicate_rows(load, monkeypatch):
    load("1.json", {"ring": 30})
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(dialer, "redefine_table", crash)
        load("2.json", {"ring": 2.5})
    with crash_after_writing():
        load()
    assert rows(load(), "ring", "input_file_name") == multiset(
        (30.0, "1.json"), (2.5, "2.json")
    )


def test_rejects_table_populated_by_another_load(spark, space, load):
    spark.range(1).write.saveAsTable(space.table("Calls"))
    with pytest.raises(ValueError, match="not loaded with this progress folder"):
        load("1.json", {"ring": 30})


def test_typed_columns_are_cast_from_raw_export_text(load):
    large_id = 2**53 + 1
    calls_df = load(
        "1.json", {"id": large_id, "tape": {"kb": "12"}}, {"id": 1.5, "tape": "none"}
    )
    column_types = {"id": "bigint", "tape.kb": "bigint", "absent": "boolean"}
    assert rows(
        dialer.select_typed_columns(calls_df, column_types), "id", "tape_kb", "absent"
    ) == multiset((large_id, 12, None), (None, None, None))


def test_cast_to_double_returns_null_on_precision_loss(load):
    calls_df = load("1.json", {"hours": 2**53 + 1}, {"hours": 2**54}, {"hours": 7.5})
    assert rows(
        dialer.select_typed_columns(calls_df, {"hours": "double"}), "hours"
    ) == multiset((None,), (2.0**54,), (7.5,))
