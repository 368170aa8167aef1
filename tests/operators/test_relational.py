import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    rand,
    sha1,
    spark_partition_id,
    when,
)

from millrace.operators import joins
from millrace.operators.insert_only import find_missing_rows, deduplicate_by_key
from millrace.operators.joins import (
    sum_by_keys,
    join_null_safe,
    broadcast_if_small,
    join_group_summary,
    bloom_filter,
)
from millrace.operators.ordering import with_previous
from millrace.session import default_settings
from millrace.sources.tables import create_local_dataframe
from tests.support import multiset, get_executed_plan, rows, count_shuffled_rows

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_deduplicate_by_key_keeps_same_row_regardless_of_input_order(spark):
    records = [
        ("a", 1, "y"),
        ("a", 2, "x"),
        ("a", 1, "z"),
        (None, 3, "x"),
        (None, 4, None),
    ]
    for ordered_records in (records, records[::-1]):
        df = create_local_dataframe(
            spark, ordered_records, "key string, n int, text string"
        )
        assert rows(deduplicate_by_key(df, ["key"])) == multiset(
            ("a", 1, "y"), (None, 3, "x")
        )
        assert rows(deduplicate_by_key(df, ["key"], ["text"])) == multiset(
            ("a", 2, "x"), (None, 3, "x")
        )


@pytest.mark.parametrize("row_count", [6, 10**10, None])
def test_existing_keys_are_filtered_before_shuffle_at_any_batch_size(spark, row_count):
    incoming_df = create_local_dataframe(
        spark, [("a",), ("A",), ("A",), ("",), (None,), (None,)], "key string"
    )
    existing_df = create_local_dataframe(
        spark, [("a",), ("a",), ("z",), (None,)], "key string"
    )
    with default_settings(spark, NO_AUTOMATIC_BROADCAST):
        missing_df = find_missing_rows(
            incoming_df, existing_df, ["key"], row_count=row_count
        )
        assert rows(missing_df) == multiset(("A",), ("",), (None,))
        pre_shuffle_plan = get_executed_plan(missing_df).split(
            "Exchange hashpartitioning(key"
        )[-1]
        assert re.search("BroadcastHashJoin .* LeftSemi", pre_shuffle_plan)


@pytest.mark.parametrize(("most_blocks", "most_others"), [(1000, 300), (40, 20_000)])
def test_bloom_filter_keeps_all_matches_with_bounded_false_positives(
    spark, monkeypatch, most_blocks, most_others
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", most_blocks)
    filtered_df = bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 25), ["id"]
    )
    assert filtered_df.where("id % 25 = 0").count() == 4000
    assert filtered_df.where("id % 25 > 0").count() < most_others


@pytest.mark.parametrize(("size", "broadcast"), [(3, True), (4, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch, size, broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    with default_settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = spark.range(9).join(broadcast_if_small(spark.range(size)), "id")
        assert ("Broadcast" in get_executed_plan(joined_df)) == broadcast


@pytest.mark.parametrize(
    ("wanted_rows", "most_blocks"), [(0, 100), (1000, 100), (1000, 1)]
)
def test_split_by_bloom_filter_preserves_rows_even_if_filter_is_empty_or_saturated(
    spark, monkeypatch, wanted_rows, most_blocks
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", most_blocks)
    df = spark.range(5000).selectExpr("nullif(id, 4999) AS id")
    keys_df = spark.range(wanted_rows)
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df.withColumn("load", rand(1)), keys_df, ["id"]
    )
    assert rows(candidates_df, "id") + rows(unmatched_df, "id") == rows(df)
    assert rows(keys_df) <= rows(candidates_df, "id")
    assert count_shuffled_rows(candidates_df.union(unmatched_df), "load") == 0


def test_join_null_safe_matches_nulls_and_supports_aqe_skew_join(spark):
    key = when(col("id") % 3 > 0, col("id")).alias("key")
    df = spark.range(0, 30_000, numPartitions=8).select(
        key, sha1(F.hex("id")).alias("text")
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(spark, NO_AUTOMATIC_BROADCAST | skew_settings):
        joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert rows(joined_df, "count") == {(1,): 20_000, (10_000,): 10_000}


def test_sum_by_keys_combines_totals_into_one_row_per_key(spark):
    left_df = create_local_dataframe(
        spark, [("a", 1), (None, 2), (None, 3)], "key string, left int"
    )
    right_df = create_local_dataframe(
        spark, [("b", 4), (None, 5)], "key string, right int"
    )
    assert rows(sum_by_keys(["key"], left_df, right_df)) == multiset(
        ("a", 1, 0), ("b", 0, 4), (None, 5, 5)
    )


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_with_previous_matches_window_lag(spark, slice_width):
    rng = random.Random(3)
    records = [
        (rng.choice(["a", "a", "b", None]), time, rng.choice([None, time]))
        for time in rng.sample(range(400), 150)
    ]
    df = create_local_dataframe(spark, records, "key string, time int, value int")
    slices = floor(col("time") / slice_width)
    lag = F.lag("value").over(Window.partitionBy("key").orderBy("time"))
    result_df = with_previous(df, "value", by=["key"], order=["time"], slices=slices)
    assert rows(result_df) == rows(df.withColumn("previous", lag))


@pytest.mark.parametrize("size", [0, 3000])
def test_join_group_summary_does_not_shuffle_hot_key_rows(spark, size):
    df = spark.range(size, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    summary_df = df.groupBy("key").agg(
        F.min("id").alias("first"), count("*").alias("count")
    )
    with default_settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = join_group_summary(df, summary_df, "key", hot_keys=10)
        actual = joined_df.select(
            "id", "first", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, n if n % 3 else 0) for n in range(size)
    ]
    assert len({row.task for row in actual if row.first == 0}) == min(size, 5)
