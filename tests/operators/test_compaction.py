from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, sha1, when

from millrace.operators import compaction
from millrace.operators.append import append
from millrace.operators.compaction import (
    compact,
    compact_in_place,
    compaction_report,
    partition_file_stats,
)
from millrace.sources import catalog
from millrace.sources.catalog import TableSpec, create_table, get_table_spec
from millrace.sources.history import get_run_history
from millrace.sources.tables import read_table
from millrace.streaming.compaction import compact_new_files
from tests.support import Crash, multiset, crash, rows


def create_fragmented_table(spark, space, partition_by=("part",)):
    """Create a table of small files from three appends of two tasks each.

    By default it has one large partition and two tiny ones, with six files each.
    """
    part = when(col("id") % 1000 > 1, "large").when(col("id") % 1000 == 1, "tiny")
    df = spark.range(0, 2000, numPartitions=2)
    df = df.select(sha1(F.hex("id")).alias("uuid"), part.alias("part"))
    spec = TableSpec(space.table("t"), partition_by, "comment", {"quality": "bronze"})
    table = create_table(spark, spec, df.schema)
    for _ in range(3):
        append(df, table, load="small")
    return table


def create_partition_with_files(
    spark, space, partition_value, row_counts=(300, 100, 200, 200, 100, 300)
):
    """Create a single-partition table with one file per entry in ``row_counts``.

    Return the table and a target file size of one third of the partition's bytes.
    """
    df = spark.range(0, max(row_counts), numPartitions=1).withColumns(
        {
            "uuid": sha1(F.hex("id")),
            "load": lit(0),
            "part": lit(partition_value).cast("string"),
        }
    )
    table = create_table(spark, TableSpec(space.table("t"), ("part",)), df.schema)
    for load_id, row_count in enumerate(row_counts):
        append(
            df.where(f"id < {row_count}").withColumn("load", lit(load_id)),
            table,
            load="a [b]",
        )
    return table, partition_file_stats(table).first().bytes // 3 + 1


def count_rows_and_loads_per_file(table):
    """Return the row count and number of distinct loads for each data file."""
    by_file = table.read().groupBy("_metadata.file_path")
    return rows(by_file.agg(count("*"), count_distinct("load")).drop("file_path"))


def test_file_count_scales_with_partition_size(spark, space):
    source = create_fragmented_table(spark, space)
    max_bytes = partition_file_stats(source).agg(F.max("bytes")).first()[0]
    compacted = compact(
        spark, source.name, space.table("c"), target_file_bytes=max_bytes // 3 + 1
    )

    assert rows(compacted.read()) == rows(source.read())
    assert rows(compaction_report(source, compacted)) == multiset(
        ("large", 5988, 1996, 6, 3), ("tiny", 6, 2, 6, 1), (None, 6, 2, 6, 1)
    )
    spec_overrides = {"name": compacted.name, "location": compacted.location}
    assert get_table_spec(spark, compacted.name) == replace(
        get_table_spec(spark, source.name), **spec_overrides
    )


@pytest.mark.parametrize("part", ["{a b}%", None])
def test_large_partition_is_copied_file_by_file_without_shuffle(spark, space, part):
    source, target_bytes = create_partition_with_files(spark, space, part)
    compacted = compact(spark, source.name, space.table("c"), target_bytes)
    assert count_rows_and_loads_per_file(compacted) == {(400, 2): 3}
    assert rows(compacted.read()) == rows(source.read())
    assert rows(
        get_run_history(spark, compacted.name), "operation", "table_rows"
    ) == multiset(("replace", 1200))


def test_file_copy_preserves_long_partition_values_and_adds_new_columns(spark, space):
    source, target_bytes = create_partition_with_files(
        spark, space, "é/" * 150, row_counts=(50, 50, 50)
    )
    source.add_columns(spark.sql("SELECT 'x' AS extra").schema)
    compacted = compact(spark, source.name, space.table("c"), target_bytes)
    assert (
        rows(compacted.read())
        == rows(read_table(spark, compacted.location))
        == rows(source.read())
    )


def test_splits_oversized_file_among_small_files(spark, space):
    source, target_bytes = create_partition_with_files(
        spark, space, "a", row_counts=(3000, 1, 1)
    )
    compacted = compact(spark, source.name, space.table("c"), target_bytes)
    assert all(
        800 < row_count < 1200
        for row_count, _ in count_rows_and_loads_per_file(compacted)
    )
    assert rows(compacted.read()) == rows(source.read())


def test_compacts_unpartitioned_table(spark, space):
    source = create_fragmented_table(spark, space, partition_by=())
    compacted = compact(spark, source.name, space.table("c"))
    assert rows(compaction_report(source, compacted)) == multiset((6000, 2000, 6, 1))


def test_interrupted_compaction_preserves_source_and_creates_no_target(
    spark, space, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    source = create_fragmented_table(spark, space)
    monkeypatch.setattr(catalog, "redefine_table", interrupt)
    with pytest.raises(InterruptedError):
        compact(spark, source.name, space.table("c"))
    assert source.read().count() == 6000
    assert not spark.catalog.tableExists(space.table("c"))


def test_incremental_compaction_copies_only_new_rows_and_evolves_schema(spark, space):
    def run_compaction():
        compact_new_files(spark, source.name, space.table("c"), space.progress("c"))
        return catalog.open_table(spark, space.table("c"))

    source = create_fragmented_table(spark, space)
    run_compaction()
    new_df = spark.sql("SELECT 'new' AS uuid, 'tiny' AS part, 'x' AS extra")
    source.add_columns(new_df.schema)
    append(new_df, source, load="later")

    compacted = run_compaction()
    assert rows(compacted.read()) == rows(source.read())
    assert rows(partition_file_stats(compacted), "part", "files") == multiset(
        ("large", 1), ("tiny", 2), (None, 1)
    )


def test_equal_sized_partitions_get_same_file_count(spark, space):
    df = spark.range(0, 4000, 1, 1).selectExpr(
        "sha1(hex(id)) AS uuid", "id % 20 AS part"
    )
    source = catalog.replace_table(df, TableSpec(space.table("t"), ("part",)))
    max_bytes = partition_file_stats(source).agg(F.max("bytes")).first()[0]
    compacted = compact(
        spark, source.name, space.table("c"), target_file_bytes=max_bytes // 2 + 1
    )
    assert rows(partition_file_stats(compacted), "files") == {(2,): 20}


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_in_place_compaction_is_transparent_to_batch_and_streaming_readers(
    spark, space, partition_by
):
    def append_row(uuid):
        append(
            spark.sql(f"SELECT '{uuid}' AS uuid, 'tiny' AS part"), table, load="later"
        )
        expected[uuid, "tiny"] += 1

    def sync_downstream():
        compact_new_files(
            spark, table.name, space.table("follower"), space.progress("follower")
        )
        return rows(spark.table(space.table("follower")))

    table = create_fragmented_table(spark, space, partition_by)
    spec = get_table_spec(spark, table.name)
    expected = sync_downstream()
    append_row("unread")
    compact_in_place(table)
    assert set(rows(partition_file_stats(table), "files")) == {(1,)}
    compacted_files = set(rows(table.read(), "_metadata.file_path"))
    append_row("later")
    compact_in_place(table)
    unchanged_files = compacted_files & set(rows(table.read(), "_metadata.file_path"))
    assert len(unchanged_files) == len(compacted_files) - 1
    append_row("last")

    assert get_table_spec(spark, table.name) == spec
    assert (
        rows(table.read())
        == rows(read_table(spark, table.location))
        == sync_downstream()
        == expected
    )
    spark.sql(f"DROP TABLE {table.name}")
    recreated_table = create_table(
        spark, spec, read_table(spark, table.location).schema
    )
    assert rows(recreated_table.read()) == expected
    history_df = (
        get_run_history(spark, table.name).where("run_number > 3").orderBy("run_number")
    )
    assert history_df.select("operation", "table_rows").collect() == [
        ("append", 6001),
        ("compact", 6001),
        ("append", 6002),
        ("compact", 6002),
        ("append", 6003),
    ]


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_large_partition_is_compacted_in_place_file_by_file(spark, space, partition_by):
    def append_loads(load_ids):
        for load_id in load_ids:
            append(df.withColumn("load", lit(load_id)), table, load="small")

    df = spark.range(0, 500, 1, 1).selectExpr(
        "sha1(hex(id)) uuid", "0 load", "'a' part"
    )
    table = create_table(spark, TableSpec(space.table("t"), partition_by), df.schema)
    append_loads(range(4))
    compact_in_place(table, partition_file_stats(table).first().bytes // 2 + 1)
    assert count_rows_and_loads_per_file(table) == {(1000, 2): 2}

    append_loads(range(4, 6))
    expected = rows(table.read())
    compact_in_place(table, partition_file_stats(table).first().bytes // 2 + 1)
    assert count_rows_and_loads_per_file(table) == {(1500, 3): 2}
    assert rows(table.read()) == rows(read_table(spark, table.location)) == expected


@pytest.mark.parametrize("step", ["switch_to", "_register"])
def test_interrupted_in_place_compaction_does_not_lose_or_duplicate_rows(
    spark, space, monkeypatch, step
):
    table = create_fragmented_table(spark, space)
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(catalog.Table, step, crash)
        compact_in_place(table)
    append(spark.sql("SELECT 'new' AS uuid, 'tiny' AS part"), table, load="later")
    assert table.read().count() == read_table(spark, table.location).count() == 6001


def test_in_place_compaction_preserves_concurrent_appends(spark, space, monkeypatch):
    def write_then_append(*args):
        subfolder = original_write(*args)
        append(spark.sql("SELECT 'new' AS uuid, 'tiny' AS part"), table, load="later")
        return subfolder

    table = create_fragmented_table(spark, space)
    original_write = compaction._write_subfolders
    monkeypatch.setattr(compaction, "_write_subfolders", write_then_append)
    compact_in_place(table)
    assert table.read().count() == 6001
    assert rows(partition_file_stats(table), "files") == multiset((1,), (1,), (7,))
