"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Follows Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The
vector components are split into ``m`` slices. For a query, each slice produces a list of partial
scores, and a row's score is the sum of its partial scores across all lists.

1. Fully score the top-k rows of each local list. The k-th best score is a safe cutoff.
2. Broadcast the cutoff. A row that reaches it scores at least ``cutoff / m`` in some list, so only
   entries that meet this uniform threshold are needed.
3. Prune rows whose upper bound is below the cutoff, and compute exact scores for the rest.

All lists for a block of rows are held in one task, so the many partial scores of phases 2 and 3
are never shuffled: only rows that reach the cutoff are emitted. The k-th partial scores of a
block's lists sum to an upper bound (``ceiling``) for its remaining rows, and a block whose bound
is below the cutoff is not rescanned. The cutoff grows with table size while the bounds do not, so
few blocks of a large table are rescanned.
"""

from collections.abc import Callable
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, desc, floor, lit, transform

from millrace.llm import tiles
from millrace.operators.joins import broadcast_if_small, union_by_name
from millrace.session import ScratchTables, materialize

SCALE = 64
SLICES = 2

_MIN_BLOCKS = 8
_ENTRIES_PER_BATCH = 2**19
# Below this squared norm, every score and bound fits in 64 bits and exceeds ``_MISSING_SCORE``.
_MAX_SQUARED_LENGTH = 2**60
_MISSING_SCORE = -(2**62)
_RESULT_SCHEMA = "query_id long, vec_id long, score long, ceiling long"


class _Candidates(NamedTuple):
    """Candidates selected by a phase, as parallel arrays of query index, row index and full score."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray
    # Per-query upper bound on the score of any row that was not selected.
    ceilings: np.ndarray


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    scale: float = SCALE,
    slices: int = SLICES,
    block_numbers: int = tiles.BLOCK_NUMBERS,
) -> DataFrame:
    """Return the exact top ``k`` of ``rows`` for each query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding``. Each component ``x`` is quantized to ``floor(scale * x)``,
    the score is the integer inner product, and ties are broken by smaller id. Queries and rows are
    processed in blocks of about ``block_numbers`` components each.

    The row with the query's own id is excluded. If there are fewer than ``k`` candidates, all are
    returned. Vectors dropped by ``tiles.filter_finite_vectors`` are skipped, as are those large
    enough to overflow a score. Shorter vectors are zero-padded, and a zero vector scores zero.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    with ScratchTables() as scratch:
        rows, queries = (scratch.save(_quantize(df, scale)) for df in (rows, queries))
        (row_count, row_dim), (_, query_dim) = map(tiles.shape_of, (rows, queries))
        dim = max(row_dim, query_dim)
        rows_per_block = max(1, block_numbers // dim)
        num_blocks = max(_MIN_BLOCKS, ceil(row_count / rows_per_block))
        block = tiles.block_id("vec_id", num_blocks).alias("block")
        rows, queries = rows.select("*", block), queries.withColumnRenamed(
            "vec_id", "query_id"
        )

        def search_tiles(
            phase_fn: Callable[..., _Candidates], probes_df: DataFrame
        ) -> DataFrame:
            tile_fn = partial(_run_phase, phase_fn, k, dim, slices)
            return tiles.in_tiles(
                probes_df, rows, tile_fn, _RESULT_SCHEMA, rows_per_block, scratch
            )

        all_probes_df = queries.withColumn("block", tiles.explode_block_ids(num_blocks))
        local_top_k_df = scratch.save(
            search_tiles(partial(_select_list_heads, k), all_probes_df)
        )
        initial_top_k_df = scratch.save(
            tiles.rank_top_k(local_top_k_df, desc("score"), k)
        )
        cutoffs_df = initial_top_k_df.where(col("rank") == k).selectExpr(
            "query_id", "score AS cutoff"
        )

        rescan_df = local_top_k_df.join(
            broadcast_if_small(cutoffs_df), "query_id"
        ).where("ceiling >= cutoff")
        rescan_df = scratch.replace(
            local_top_k_df, rescan_df.select("query_id", block, "cutoff").distinct()
        )
        rescan_results_df = search_tiles(
            _select_by_cutoff, rescan_df.join(queries, "query_id")
        )
        candidates_df = (
            union_by_name(initial_top_k_df, rescan_results_df)
            .select(tiles.RESULT_COLUMNS)
            .distinct()
        )
        return materialize(tiles.rank_top_k(candidates_df, desc("score"), k))


def _quantize(rows: DataFrame, scale: float) -> DataFrame:
    squared_norm = (
        aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x) * scale**2
    )
    return (
        tiles.filter_finite_vectors(rows)
        .where(squared_norm < _MAX_SQUARED_LENGTH)
        .withColumn("embedding", transform("embedding", lambda x: floor(scale * x)))
    )


def _run_phase(
    phase_fn: Callable[[np.ndarray, pa.Table], _Candidates],
    k: int,
    dim: int,
    slices: int,
    queries: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    """Apply ``phase_fn`` to one tile's partial scores and return the top ``k`` candidates per query."""
    row_ids = rows["vec_id"].to_numpy()
    row_matrix = tiles.as_matrix(rows["embedding"], dim)
    query_ids = queries["query_id"].to_numpy()
    query_matrix = tiles.as_matrix(queries["embedding"], dim)
    # Matrix multiplication is much faster with doubles, and exact while every sum stays below 2^53.
    if dim * int(np.abs(query_matrix).max()) * int(np.abs(row_matrix).max()) < 2**53:
        query_matrix = query_matrix.astype(np.float64)
        row_matrix = row_matrix.astype(np.float64)
    slice_pairs = list(
        zip(
            np.array_split(query_matrix, slices, axis=1),
            np.array_split(row_matrix.T, slices),
        )
    )

    results = []
    batch_size = max(1, _ENTRIES_PER_BATCH // len(row_ids))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        partial_scores = np.array(
            [left[batch] @ right for left, right in slice_pairs], np.int64
        )
        partial_scores[:, query_ids[batch, None] == row_ids] = _MISSING_SCORE
        query_indices, row_indices, scores, upper_bounds = phase_fn(
            partial_scores, queries[batch]
        )
        order = np.lexsort((row_indices, -scores, query_indices))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
        ]
        query_indices = query_indices[top_k]
        row_indices = row_indices[top_k]
        scores = scores[top_k]
        columns = [
            query_ids[batch][query_indices],
            row_ids[row_indices],
            scores,
            upper_bounds[query_indices],
        ]
        results.append(pa.table(columns, [*tiles.RESULT_COLUMNS, "ceiling"]))
    return pa.concat_tables(results)


def _select_list_heads(k: int, partial_scores: np.ndarray, _: pa.Table) -> _Candidates:
    """Phase 1: select rows in the top ``k`` of any slice. Scores are indexed ``[slice, query, row]``."""
    if partial_scores.shape[2] > k:
        slice_bounds = np.partition(partial_scores, -k, axis=2)[:, :, -k, None] - 1
        upper_bounds = slice_bounds.sum(axis=0).ravel()
    else:
        slice_bounds = _MISSING_SCORE
        upper_bounds = np.full(partial_scores.shape[1], _MISSING_SCORE)
    query_indices, row_indices = np.nonzero((partial_scores > slice_bounds).any(axis=0))
    return _Candidates(
        query_indices,
        row_indices,
        partial_scores[:, query_indices, row_indices].sum(axis=0),
        upper_bounds,
    )


def _select_by_cutoff(partial_scores: np.ndarray, queries: pa.Table) -> _Candidates:
    """Phases 2 and 3: select rows scoring at least their query's ``cutoff``, or all rows if it is null."""
    cutoffs = (
        queries["cutoff"].fill_null(_MISSING_SCORE + len(partial_scores)).to_numpy()
    )
    thresholds = -(-cutoffs // len(partial_scores))
    meets_threshold = partial_scores >= thresholds[:, None]
    query_indices, row_indices = np.nonzero(meets_threshold.any(axis=0))

    entries = partial_scores[:, query_indices, row_indices]
    upper_bounds = np.where(
        meets_threshold[:, query_indices, row_indices],
        entries,
        thresholds[query_indices] - 1,
    ).sum(axis=0)
    unpruned = np.flatnonzero(upper_bounds >= cutoffs[query_indices])
    scores = entries[:, unpruned].sum(axis=0)
    meets_cutoff = scores >= cutoffs[query_indices[unpruned]]
    return _Candidates(
        query_indices[unpruned[meets_cutoff]],
        row_indices[unpruned[meets_cutoff]],
        scores[meets_cutoff],
        cutoffs - 1,
    )
