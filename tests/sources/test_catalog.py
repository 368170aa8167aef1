import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from millrace.operators.append import append
from millrace.sources.catalog import (
    TableSpec,
    column_definitions,
    create_database,
    create_statement,
    create_table,
    replace_table,
    get_table_spec,
)
from millrace.sources.exports import stream_lines
from millrace.sources.files import list_files
from millrace.sources.storage import StoragePath
from millrace.sources.tables import create_local_dataframe, read_table
from millrace.streaming.runner import run_stream
from tests.support import multiset, write_landing_file, rows

SCHEMA = "value string, part string"


def test_table_spec_round_trips_and_ddl_recreates_table(spark, space, tmp_path):
    comment = "it's \\ ${spark.app.id}"
    spec = TableSpec(
        space.table("t"), ("part",), comment, {"quality": "gold"}, f"file:{tmp_path}"
    )
    create_table(spark, spec, StructType.fromDDL(SCHEMA))
    assert get_table_spec(spark, spec.name) == spec
    assert rows(
        column_definitions(spark, [spec.name]).drop("create_statement")
    ) == multiset(
        ("t", "value", "string", None, "gold", comment),
        ("t", "part", "string", 1, "gold", comment),
    )

    ddl = create_statement(spark, spec.name)
    spark.sql(f"DROP TABLE {spec.name}")
    spark.sql(ddl)
    assert get_table_spec(spark, spec.name).location == spec.location


def test_recreating_table_preserves_existing_rows(spark, space):
    spec = TableSpec(space.table("t"), ("part",))
    df = create_local_dataframe(spark, [("a", "007"), ("b", "7"), ("c", None)], SCHEMA)
    table = create_table(spark, spec, df.schema)
    append(df, table, load="test")
    assert rows(
        create_table(spark, spec, StructType.fromDDL("other int")).read()
    ) == rows(df)

    spark.sql(f"DROP TABLE {spec.name}")
    assert rows(read_table(spark, table.location)) == rows(df)
    assert rows(create_table(spark, spec, df.schema).read()) == rows(df)


def test_replace_table_preserves_previous_data_files(spark, space):
    spec = TableSpec(space.table("t"))
    original_table = replace_table(spark.range(2), spec)
    replace_table(spark.range(5, 6), spec)
    assert rows(spark.table(spec.name)) == multiset((5,))
    assert spark.read.parquet(original_table.location).count() == 2


def test_replace_table_rejects_managed_table(spark, space):
    spark.range(2).write.saveAsTable(space.table("t"))
    with pytest.raises(ValueError, match="not an external table"):
        replace_table(spark.range(1), TableSpec(space.table("t")))
    assert spark.table(space.table("t")).count() == 2


def test_stream_lines_reads_nested_compressed_special_character_and_backdated_files(
    spark, space, tmp_path
):
    def read_new_lines():
        collected = []
        lines_df = stream_lines(spark, str(tmp_path))
        run_stream(
            lines_df,
            lambda batch: collected.extend(batch.rows.collect()),
            name="l",
            progress=checkpoint,
        )
        return sorted(row[:2] for row in collected)

    checkpoint = space.progress("lines")
    write_landing_file(tmp_path / "day=1", "a b+%41#é.json", "one\rline", "", " \t")
    Path(tmp_path / "b.json.gz").write_bytes(gzip.compress(b"zipped\n"))
    assert read_new_lines() == [
        ("one\rline", "a b+%41#é.json"),
        ("zipped", "b.json.gz"),
    ]

    write_landing_file(tmp_path, "restored.json", "old")
    os.utime(tmp_path / "restored.json", (86400, 86400))
    assert read_new_lines() == [("old", "restored.json")]
    files_df = list_files(spark, str(tmp_path))
    assert ("a b+%41#é.json", 13) in rows(files_df, "file_name", "size_bytes")


def test_table_is_created_under_database_location_with_special_characters(
    spark, space, tmp_path
):
    database = f"{space.database}_odd"
    database_dir = tmp_path / "a b%41"
    create_database(spark, database, str(database_dir))
    create_table(spark, TableSpec(f"{database}.T"), spark.range(1).schema)
    assert (database_dir / "t").is_dir()


@pytest.mark.parametrize("through_arrow", [True, False])
def test_list_files_excludes_only_checksum_files(
    spark, tmp_path, monkeypatch, through_arrow
):
    if not through_arrow:
        monkeypatch.setattr(StoragePath, "in_arrow", lambda _: None)
    write_landing_file(tmp_path / "_d" / "e f", ".hidden", "x")
    write_landing_file(tmp_path, "empty")
    StoragePath(spark, f"{tmp_path}/with_checksum").write_bytes(b"abc")
    assert rows(list_files(spark, str(tmp_path)), "path", "size_bytes") == multiset(
        ("_d/e f/.hidden", 2), ("empty", 0), ("with_checksum", 3)
    )
