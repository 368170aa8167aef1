"""Shared DataFrame helpers for Arrow batch processing, sampling and temporary column names."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.functions.names import quoted

# Texts are processed in blocks of about this size to bound each task's temporary memory.
BLOCK_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BLOCK_BYTES``, unless the session already configures a size.

    Both the JVM and the Python worker hold a batch, so larger batches only cost memory. The setting
    is left on the session because Spark reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BLOCK_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(name: str = "text") -> Column:
    """Return a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def content_hash(df: DataFrame) -> Column:
    """Return a row hash over all columns, regardless of their types."""
    return xxhash64(*(col(quoted(name)).cast("string") for name in df.columns))


def bounded_sample(df: DataFrame, limit: int, *columns: Column) -> DataFrame:
    """Sample up to ``limit`` distinct rows by content hash, optionally selecting ``columns``.

    Rows are first filtered down to a small multiple of ``limit`` to bound the shuffle size.
    """
    fraction = min(1.0, 3 * limit / max(df.count(), 1))
    hash_col = unique_column_name(df, "lot")
    sample_df = df.withColumn(hash_col, shiftrightunsigned(content_hash(df), 1))
    sample_df = sample_df.where(col(hash_col) <= int(fraction * 2**63) - 1)
    sample_df = sample_df.select(*columns, hash_col) if columns else sample_df
    return sample_df.distinct().orderBy(hash_col).limit(limit).drop(hash_col)


def split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the size of their last column (strings or lists)."""
    for batch in batches:
        last_col = batch.columns[-1]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(last_col.type)
            else pc.binary_length
        )
        sizes = length_fn(last_col).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    *,
    drop: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each block of ``input_col``.

    Existing columns with the same names are replaced. Columns in ``drop`` are removed up front to
    avoid serializing them to Python and back. No shuffle is required.
    """
    new_schema = StructType.fromDDL(schema)
    excluded = {name.lower() for name in (*new_schema.names, *drop)}
    retained = StructType(
        [field for field in df.schema if field.name.lower() not in excluded]
    )
    output_names = [*retained.names, *new_schema.names]
    use_large = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    types = [
        to_arrow_type(field.dataType, prefers_large_types=use_large)
        for field in new_schema
    ]

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, block_bytes):
            *passthrough, source = block.columns
            computed = [
                array.cast(dtype) for array, dtype in zip(compute_fn(source), types)
            ]
            yield pa.record_batch([*passthrough, *computed], output_names)

    # Use positional column names, since ``mapInArrow`` parses a dot in a name as field access.
    input_df = df.select(*map(quoted, retained.names), input_col).toDF(
        *map(str, range(len(retained) + 1))
    )
    return input_df.mapInArrow(append_columns, StructType([*retained, *new_schema]))
