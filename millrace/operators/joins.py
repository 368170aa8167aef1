"""Skew-tolerant helpers for joining and combining DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_ROWS = 200_000
MAX_HOT_KEYS = 10_000

# A Bloom filter block is eight 64-bit words. At 32 keys per block, the false positive rate is
# about 0.1%. The largest filter is 256 MB and maintains that rate for up to 130 million keys.
MAX_FILTER_BLOCKS = 2**22
_KEYS_PER_BLOCK = 32
_WORDS_PER_BLOCK = 8


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough.

    A larger DataFrame is returned unchanged, for a shuffle join.
    """
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def bloom_filter(
    rows: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    build_count: int | None = None,
) -> DataFrame:
    """Filter ``rows`` to the keys in ``build_df``, plus false positives, without shuffling them.

    Use this to prefilter an exact join. The keys are broadcast as a split-block Bloom filter with
    a size cap; beyond the cap, additional keys only raise the false positive rate.
    """
    candidates_df, _ = split_by_bloom_filter(rows, build_df, keys, build_count)
    return candidates_df


def split_by_bloom_filter(
    rows: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    build_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates that pass ``bloom_filter`` and definite non-matches."""
    build_count = build_df.count() if build_count is None else build_count
    num_blocks = min(build_count // _KEYS_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
    block_index = pmod(F.hash(*keys), lit(num_blocks))
    hash_bits = xxhash64(*keys)
    masks = {
        f"_word_{word}": expr(f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))")
        for word in range(_WORDS_PER_BLOCK)
    }
    hashed_df = build_df.select(block_index.alias("_block"), hash_bits.alias("_bits"))
    filter_df = hashed_df.groupBy("_block").agg(
        *(bit_or(masks[word]).alias(word) for word in masks)
    )
    bit_checks = [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    rows, join_condition = rows.withColumn("_bits", hash_bits), [
        block_index == col("_block"),
        *bit_checks,
    ]
    candidates_df, unmatched_df = (
        rows.join(broadcast(filter_df), join_condition, how) for how in ("semi", "anti")
    )
    return candidates_df.drop("_bits"), unmatched_df.drop("_bits")


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of the key columns.

    A null-safe join reshuffles both sides, even one that was just aggregated by the same keys.
    That plan shape lets adaptive query execution split a hot key across several tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, key: str, hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Join each row to its group's ``summary``, handling hot keys separately to avoid skew.

    ``summary`` must be narrow and materialized, with one row per ``key`` and its row ``count``.
    A hot key has over ``1 / hot_keys`` of all rows, so fewer than ``hot_keys`` can exist. Their
    summaries are broadcast, and only the other groups are shuffled. Null keys never match.
    """
    (total_rows,) = summary.agg(zeroifnull(F.sum("count"))).first()
    is_hot = col("count") > total_rows // hot_keys
    hot_summary, cold_summary = (
        summary.where(condition).drop("count") for condition in (is_hot, ~is_hot)
    )
    cold_rows = rows.join(broadcast(hot_summary), key, "anti")
    return rows.join(broadcast(hot_summary), key).unionByName(
        cold_rows.join(cold_summary, key)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum the non-key columns of ``dfs`` by ``keys``; an input without the key contributes 0.

    This combines counts from several tables like a full outer join on null-safe keys, but with
    partial aggregation before the shuffle.
    """
    rows = union_by_name(*dfs)
    value_cols = (name for name in rows.columns if name not in keys)
    return rows.groupBy(*keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in value_cols)
    )
