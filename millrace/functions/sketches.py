"""Approximate distinct counts using a few kilobytes per group."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2**14 buckets give a standard error of 0.8%, so a 5% error is six standard errors.
LOG2_BUCKETS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a HyperLogLog sketch.

    Values are hashed first because a sketch of strings would ignore the empty string.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), LOG2_BUCKETS)
