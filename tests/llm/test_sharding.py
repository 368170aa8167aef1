from collections import defaultdict
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from millrace.llm import queries, sharding
from millrace.sources.tables import read_dataset
from tests.llm.support import create_documents_df, random_text, add_conflicting_columns
from tests.support import multiset, get_executed_plan, rows, get_sample_data_dir


def collect_rows_by_shard(sharded_df):
    """Return each shard's rows in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_skewed_keys_are_sorted_into_balanced_shards_with_one_exchange(spark):
    major = when(col("id") % 3 == 0, 7).otherwise(
        F.pow(col("id") - 9000, 3).cast("long")
    )
    df = spark.range(20_000).select(
        major.alias("major"), "id", (col("id") % 9).alias("bytes")
    )
    sort_key = (col("major"), col("id"))
    sharded_df = sharding.histogram_sort(
        df, sort_key, "bytes", 5, tolerance=0.01, task_bytes=6000
    )

    shards = collect_rows_by_shard(sharded_df)
    output_keys = [row[:2] for shard in shards.values() for row in shard]
    assert output_keys == sorted(output_keys) and len(output_keys) == 20_000
    sizes = [sum(row.bytes for row in shard) for shard in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.01)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    assert sharded_df.select(spark_partition_id()).distinct().count() == 15


def test_only_oversized_duplicate_groups_are_split_across_shards(spark):
    rng = Random(1)
    texts = [random_text(rng, 12) for _ in range(2000)] * 2 + [
        "the same text " * 5
    ] * 2000
    docs_df = create_documents_df(spark, enumerate(texts))
    shards = collect_rows_by_shard(sharding.shard_documents(docs_df, 8, tolerance=0.02))

    sizes = [sum(row.size for row in shard) for shard in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.02)
    shards_by_text = defaultdict(set)
    for row in (row for shard in shards.values() for row in shard):
        shards_by_text[row.text].add(row.shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [texts[-1]]


def test_edge_case_rows_are_assigned_slots_and_written_by_shard(spark, tmp_path):
    edge_cases = [(1, "é"), (1, "é"), (None, None), (2, ""), (3, "long " * 100_000)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, edge_cases),
        "shard",
        "slot",
        "size",
        "sort_key",
        "sort_range",
    )
    sharding.write_shards(
        sharding.shard_documents(docs_df, 24), str(tmp_path / "shards")
    )

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(collect_rows_by_shard(written_df)) <= set(range(24))
    assert rows(written_df, "doc_id", "size") == multiset(
        (1, 10), (1, 10), (None, 8), (2, 8), (3, 500_008)
    )
    assert rows(written_df, "sort_key", "sort_range") == {("sort_key", "sort_range"): 5}


def test_empty_input_returns_no_rows(spark):
    assert sharding.shard_documents(create_documents_df(spark, []), 3).isEmpty()


def test_sample_shards_are_balanced_within_max_document_size(spark):
    data_dir = get_sample_data_dir("sf0.01")
    texts = dict(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    shards = collect_rows_by_shard(queries.balanced_shards(spark, data_dir))
    actual = [row for shard in shards.values() for row in shard]
    assert sorted(row[:3] for row in actual) == sorted(
        (doc_id, len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    sizes = [sum(row.size for row in shard) for shard in shards.values()]
    assert sizes == pytest.approx(
        [sum(sizes) / 24] * 24, abs=max(row.size for row in actual)
    )
