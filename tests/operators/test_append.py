from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millrace.operators.append import append, append_routed, written_by
from millrace.operators.rules import AuditCounts, OnViolation, Rule, RuleViolation
from millrace.sources import files
from millrace.sources.catalog import TableSpec, create_table
from millrace.sources.history import get_write_history
from millrace.sources.storage import StoragePath
from millrace.sources.tables import create_local_dataframe
from tests.support import multiset, rows

SCHEMA = "n int, part string"


@pytest.fixture
def table(spark, space):
    return create_table(
        spark, TableSpec(space.table("t"), ("part",)), StructType.fromDDL(SCHEMA)
    )


@pytest.fixture
def content(spark):
    return create_local_dataframe(
        spark, [(1, "a"), (1, "a"), (0, "A"), (None, "b/é"), (5, None)], SCHEMA
    )


def test_matches_columns_by_name_and_tags_files_with_load_id(table, content):
    append(content.select("part", "n"), table, load="first")
    append(content.where("n = 5"), table, load="second")
    assert rows(table.read().where(written_by("first"))) == rows(content)
    assert rows(table.read().where(written_by("second"))) == multiset((5, None))


def test_append_with_receipt_is_idempotent(space, table, content):
    audit_counts = [
        append(content, table, load="l", receipt=space.path("receipt"))
        for _ in range(2)
    ]
    assert audit_counts == [AuditCounts(5, 5, {})] * 2
    assert rows(table.read()) == rows(content)


@pytest.mark.parametrize("moves_that_succeed", [0, 1, 3])
def test_retry_completes_interrupted_append(
    space, table, content, monkeypatch, moves_that_succeed
):
    original_move_to = StoragePath.move_to
    move_counter = count()

    def flaky_move_to(source, target):
        if next(move_counter) >= moves_that_succeed:
            raise OSError("storage went away")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "move_to", flaky_move_to)
        append(content, table, load="l", receipt=space.path("receipt"))
    append(content, table, load="l", receipt=space.path("receipt"))
    assert rows(table.read()) == rows(content)
    assert rows(
        get_write_history(table.spark, table.name), "writer", "rows_added"
    ) == multiset(("l", 5))


def test_retry_moves_files_on_executors_above_file_count_threshold(
    space, table, content, monkeypatch
):
    def fail_after_first_parquet_move(source, target):
        if str(source).endswith(".parquet") and next(move_counter):
            raise OSError("storage went away")
        original_move_to(source, target)

    original_move_to = StoragePath.move_to
    move_counter = count()
    monkeypatch.setattr(StoragePath, "move_to", fail_after_first_parquet_move)
    with pytest.raises(OSError):
        append(content, table, load="l", receipt=space.path("receipt"))
    monkeypatch.setattr(files, "FEW_FILES", 1)
    append(content, table, load="l", receipt=space.path("receipt"))
    assert rows(table.read().where(written_by("l"))) == rows(content)


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor went away")

    source_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "int(id) AS n", "'a' AS part"
    )
    flaky_df = source_df.mapInArrow(fail_first_attempt, SCHEMA)
    counts = append(
        flaky_df, table, load="l", rules=[Rule("big", "n >= 10", OnViolation.DROP)]
    )
    assert counts == AuditCounts(100, 90, {"big": 10})
    assert rows(table.read()) == rows(source_df.where("n >= 10"))


def test_rules_evaluate_all_rows_and_treat_null_as_violation(table, content):
    rules = [
        Rule("positive", "n > 0", OnViolation.DROP),
        Rule("lower", col("part") == "a"),
    ]
    counts = append(content, table, load="l", rules=rules)
    assert counts == AuditCounts(5, 3, {"positive": 2, "lower": 3})
    assert rows(table.read()) == multiset((1, "a"), (1, "a"), (5, None))


def test_fail_rule_violation_aborts_append(spark, table, content):
    rule = Rule("positive", "n > 0", OnViolation.FAIL)
    with pytest.raises(RuleViolation, match="2 of 5 rows break the rule positive"):
        append(content, table, load="l", rules=[rule])
    assert table.read().isEmpty()
    assert StoragePath(spark, f"{table.location}/_staging").names() == []


def test_append_routed_writes_rows_to_target_tables(spark, space):
    schema = StructType.fromDDL("n int")
    tables = {
        name: create_table(spark, TableSpec(space.table(name)), schema)
        for name in "abc"
    }
    routed_df = create_local_dataframe(
        spark, [(1, "a"), (2, "b"), (3, "a")], "n int, route string"
    )
    append_routed(routed_df, tables, load="l")
    assert [rows(table.read()) for table in tables.values()] == [
        multiset((1,), (3,)),
        multiset((2,)),
        multiset(),
    ]
    rows_added = [
        get_write_history(spark, table.name).first().rows_added
        for table in tables.values()
    ]
    assert rows_added == [2, 1, 0]
