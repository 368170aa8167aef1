"""Range-partition data into sorted, size-balanced shards by histogram sort (Kale and Krishnan, 1993)."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    floor,
    lit,
    lpad,
    octet_length,
    row_number,
    unhex,
    xxhash64,
    zeroifnull,
)

from millrace.functions.binding import typed_literal
from millrace.llm.frames import content_hash, unique_column_name
from millrace.llm.ragged import RaggedArray
from millrace.session import ScratchTables

# Added to each document's text size to account for its id.
ROW_OVERHEAD_BYTES = 8
TOLERANCE = 0.001
TASK_BYTES = 2**30

_KEY_BYTES = 16
_PROBES_PER_PASS = 8192
_MIN_PROBES_PER_BIN = 4


class _Bin(NamedTuple):
    """A histogram bin between two probes: min key, max key, total bytes and row count."""

    low: int
    high: int
    size: int
    rows: int


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    *,
    tolerance: float = TOLERANCE,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to ``doc_id, text`` rows; see ``histogram_sort``.

    Documents are sorted by text hash, which interleaves the sources, and then by id hash. Identical
    texts are therefore adjacent, and are split across shards only when needed for balance.
    Null text counts as zero bytes, and a null id is treated like any other id. Documents are never
    split, so a very long one may skew its shard. Empty input returns an empty DataFrame.
    """
    size_bytes = zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    sort_key = (xxhash64("text"), xxhash64("doc_id"))
    sized_df = docs.withColumn("size", size_bytes)
    return histogram_sort(
        sized_df,
        sort_key,
        "size",
        num_shards,
        tolerance=tolerance,
        task_bytes=task_bytes,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write sharded rows to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def histogram_sort(
    df: DataFrame,
    sort_key: tuple[Column, Column],
    size_col: str,
    num_shards: int,
    *,
    tolerance: float = TOLERANCE,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Add ``shard`` and a consecutive ``slot`` within it, ordered by ``sort_key`` (a pair of longs).

    Each pass scans only the keys and sizes, computes the exact bytes below candidate boundaries,
    and refines the histogram wherever a splitter is still too far from its target. The full rows
    are then shuffled once. Each shard is sorted in ranges of about ``task_bytes``, so a shard can
    be much larger than a task; the histogram holds a few bins per range.

    Each shard's total ``size_col`` is within a relative ``tolerance`` of the mean, as far as row
    granularity allows. Rows with equal keys stay together, ordered by content, and each gets its
    own slot. Null key parts and sizes count as zero. If there are fewer rows than shards, some
    shards are empty. All columns are preserved, but existing ``shard`` and ``slot`` are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = unique_column_name(df, "sort_key")
    range_col = unique_column_name(df, "sort_range")
    keyed_df = df.withColumn(key_col, _encode_sort_key(sort_key))
    with ScratchTables() as scratch:
        key_sizes_df = scratch.save(
            keyed_df.select(key_col, zeroifnull(size_col)).toDF("key", "size")
        )
        bins = _count_bins(key_sizes_df, lit(0))
        ranges_per_shard = max(
            1, ceil(sum(bin_.size for bin_ in bins) / num_shards / task_bytes)
        )
        num_ranges = num_shards * ranges_per_shard
        while coarse_indices := _find_coarse_bins(bins, num_ranges, tolerance):
            bins = _refine_histogram(key_sizes_df, bins, coarse_indices)

    splits = [
        split
        for split, _, _ in _find_nearest_boundaries(bins, num_ranges)
        if split < len(bins)
    ]
    row_offsets = np.cumsum([0, *(bin_.rows for bin_ in bins)])[[0, *splits]]
    slot_offsets = (
        row_offsets
        - row_offsets[
            np.arange(len(row_offsets)) // ranges_per_shard * ranges_per_shard
        ]
    )
    slot_offset = typed_literal(slot_offsets.tolist(), "array<long>")[col(range_col)]
    index_in_range = (
        row_number().over(
            Window.partitionBy(range_col).orderBy(key_col, content_hash(df))
        )
        - 1
    )
    return (
        keyed_df.withColumn(
            range_col,
            _interval_index(col(key_col), [bins[split].low for split in splits]),
        )
        .repartitionById(num_ranges, range_col)
        .withColumn("shard", floor(col(range_col) / ranges_per_shard).cast("int"))
        .withColumn("slot", slot_offset + index_in_range)
        .drop(key_col, range_col)
    )


def _encode_sort_key(sort_key: tuple[Column, Column]) -> Column:
    """Encode the composite key as order-preserving bytes."""
    unsigned_parts = (
        zeroifnull(part).cast("long").bitwiseXOR(lit(-(2**63))) for part in sort_key
    )
    return unhex(concat(*(lpad(F.hex(part), 16, "0") for part in unsigned_parts)))


def _interval_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to the encoded ``key``."""
    key_dtype = f"S{_KEY_BYTES}"
    boundary_keys = np.array(
        [boundary.to_bytes(_KEY_BYTES) for boundary in boundaries], key_dtype
    )

    @arrow_udf("int")
    def search_boundaries(keys: pa.Array) -> pa.Array:
        indices = np.searchsorted(
            boundary_keys,
            RaggedArray.of_bytes(keys, np.dtype(key_dtype)).values,
            side="right",
        )
        return pa.array(indices, pa.int32())

    return search_boundaries(key)


def _count_bins(key_sizes_df: DataFrame, interval: Column) -> list[_Bin]:
    """Aggregate each non-empty ``interval`` into a bin and return the bins in key order."""
    stats_df = key_sizes_df.groupBy(interval.alias("interval")).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    return sorted(
        _Bin(int.from_bytes(min_key), int.from_bytes(max_key), size, row_count)
        for _, min_key, max_key, size, row_count in stats_df.collect()
    )


def _find_nearest_boundaries(
    bins: list[_Bin], num_ranges: int
) -> list[tuple[int, int, float]]:
    """Return each splitter's nearest boundary, the bin containing its target, and its error.

    The error is a fraction of the mean range size. Boundary ``i`` is the lower edge of bin ``i``.
    """
    byte_offsets = [0, *accumulate(bin_.size for bin_ in bins)]
    range_size = byte_offsets[-1] / num_ranges
    splitters = []
    for target in (
        range_size * range_index for range_index in range(1, num_ranges) if range_size
    ):
        bin_index = bisect_right(byte_offsets, target) - 1
        error, boundary = min(
            (abs(byte_offsets[i] - target), i) for i in (bin_index, bin_index + 1)
        )
        splitters.append((boundary, bin_index, error / range_size))
    return splitters


def _find_coarse_bins(bins: list[_Bin], num_ranges: int, tolerance: float) -> set[int]:
    """Return the indices of splittable bins that need refining to bring a splitter within tolerance."""
    return {
        bin_index
        for _, bin_index, error in _find_nearest_boundaries(bins, num_ranges)
        if error > tolerance / 2 and bins[bin_index].low < bins[bin_index].high
    }


def _refine_histogram(
    key_sizes_df: DataFrame, bins: list[_Bin], coarse_indices: set[int]
) -> list[_Bin]:
    """Recompute the histogram, subdividing each coarse bin at evenly spaced probes."""
    probes_per_bin = max(_MIN_PROBES_PER_BIN, _PROBES_PER_PASS // len(coarse_indices))
    probes = [
        bins[index].low
        + (bins[index].high - bins[index].low) * step // (probes_per_bin - 1)
        for index in sorted(coarse_indices)
        for step in range(probes_per_bin)
    ]
    unchanged_boundaries = (
        bin_.low for index, bin_ in enumerate(bins) if index not in coarse_indices
    )
    return _count_bins(
        key_sizes_df,
        _interval_index(col("key"), sorted({*probes, *unchanged_boundaries})),
    )
