"""Shared vector search utilities: input filtering, bounded-size tiling and top-k ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from millrace.llm.ragged import RaggedArray, positions_within_rows
from millrace.operators.joins import broadcast_if_small
from millrace.session import ScratchTables

# Approximate number of vector components per block of rows or queries: 32 MB as doubles.
BLOCK_NUMBERS = 2**22
RESULT_COLUMNS = ["query_id", "vec_id", "score"]


def filter_finite_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding``, dropping rows with a null id or a null, NaN or infinite component.

    Embeddings are cast to doubles. Rows are deduplicated by id, keeping the lexicographically
    smallest valid vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return (
        rows.where(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def shape_of(vectors_df: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum dimension (at least 1)."""
    max_dim = greatest(F.max(size("embedding")), lit(1))
    return tuple(vectors_df.agg(count("*"), max_dim).first())


def block_id(name: str, num_blocks: Column | int) -> Column:
    """Hash the id column ``name`` to a block. Ids are unique, so there are no hot keys."""
    return pmod(xxhash64(name), lit(num_blocks))


def explode_block_ids(num_blocks: Column | int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_blocks) - 1))


def in_tiles(
    probes_df: DataFrame,
    rows: DataFrame,
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_block: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Cogroup each ``block`` of rows with the queries that probe it and apply ``tile_fn``.

    ``tile_fn`` receives about ``rows_per_block`` queries at a time and the rows sorted by id, and
    returns a table matching ``schema``. Blocks with no probes are not shuffled. The result reads
    from ``scratch``.
    """

    def process_tile(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        if not (len(query_table) and len(row_table)):
            return pa.table({})
        return tile_fn(query_table, row_table.sort_by("vec_id"))

    required_blocks = ceil(count("*") / rows_per_block).alias("query_blocks")
    tile_counts_df = broadcast_if_small(
        scratch.save(probes_df.groupBy("block").agg(required_blocks))
    )
    probes_df, rows = (df.join(tile_counts_df, "block") for df in (probes_df, rows))
    tile_keys = ("block", "query_block")
    num_query_blocks = col("query_blocks")
    probes_df = probes_df.withColumn(
        "query_block", block_id("query_id", num_query_blocks)
    ).drop("query_blocks")
    rows = rows.withColumn("query_block", explode_block_ids(num_query_blocks)).drop(
        "query_blocks"
    )
    return (
        probes_df.groupBy(*tile_keys)
        .cogroup(rows.groupBy(*tile_keys))
        .applyInArrow(process_tile, schema)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding shorter ones to ``dim``."""
    ragged = RaggedArray.of_lists(pa.chunked_array(vectors).combine_chunks())
    if len(ragged.values) == len(ragged) * dim:
        return ragged.values.reshape(-1, dim)
    matrix = np.zeros((len(ragged), dim), ragged.values.dtype)
    matrix[ragged.owners(), positions_within_rows(ragged.lengths())] = ragged.values
    return matrix


def rank_top_k(candidates_df: DataFrame, order: Column, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` per query, breaking ties by smaller id."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)
