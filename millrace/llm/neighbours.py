"""Approximate nearest neighbours using stable projections, a kd-tree and chi-square early stopping.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). Under ``m`` Gaussian projections, a pair's squared
distance is scaled by a chi-square variable with ``m`` degrees of freedom. Once the projected
distance is large enough, the remaining candidates are unlikely to contain a closer neighbour.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    lit,
)

from millrace.functions.binding import typed_literal
from millrace.llm import tiles
from millrace.llm.frames import bounded_sample, with_computed_columns
from millrace.llm.kd_tree import KdTree, PointIndex, squared_lengths
from millrace.session import ScratchTables, materialize

PROJECTIONS = 12
CONFIDENCE = 0.98
SAMPLE_ROWS = 100_000

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_CELL = 8
_MIN_CELLS = 8
_VERIFY_BATCH_SIZE = 512
# Projections of identical vectors can differ due to floating-point rounding.
_ROUNDING_TOLERANCE = 1e-20


@dataclass(frozen=True)
class _SearchConfig:
    """Search settings shared by all tasks."""

    k: int
    projection: np.ndarray
    # Chi-square quantile: the ratio of projected to true squared distance rarely exceeds it.
    stretch: float

    def read(
        self, embeddings: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding matrix and its projected points."""
        vectors = tiles.as_matrix(embeddings, len(self.projection))
        return vectors, vectors @ self.projection

    def reach(self, point: np.ndarray, kth_distance: float) -> float:
        """Return the squared projected distance beyond which the search can stop."""
        return self.stretch * kth_distance**2 + _ROUNDING_TOLERANCE * (point @ point)


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    projections: int = PROJECTIONS,
    confidence: float = CONFIDENCE,
    sample_rows: int = SAMPLE_ROWS,
    block_numbers: int = tiles.BLOCK_NUMBERS,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours in ``rows`` for each query.

    Both inputs need ``vec_id, embedding``. Returns ``query_id, rank, vec_id, score``, where the
    score is the exact Euclidean distance and ties are broken by ascending id. Each true neighbour
    is found with probability at least ``confidence``.

    The top-level kd-tree is built from at most ``sample_rows`` points and partitions all rows into
    cells. Oversized cells are split by id into blocks of about ``block_numbers`` vector components,
    each with its own subtree. A query first searches one block of its own cell to get a distance
    bound, then searches only the remaining blocks whose cells are not pruned by that bound.

    Rows with the query's own id are excluded. If there are fewer than ``k`` candidates, all are
    returned. Zero vectors and vectors rejected by ``tiles.filter_finite_vectors`` are dropped.
    Shorter vectors are zero-padded. Other columns are ignored, and empty input gives empty output.
    """
    with ScratchTables() as scratch:
        rows, queries = (
            scratch.save(_filter_valid_vectors(df)) for df in (rows, queries)
        )
        (row_count, row_dim), (_, query_dim) = map(tiles.shape_of, (rows, queries))
        dim = max(row_dim, query_dim)
        block_rows = max(1, block_numbers // dim)
        projection = np.random.default_rng(seed).normal(size=(dim, projections))
        search = _SearchConfig(
            k, projection, chi_square_quantile(confidence, projections)
        )

        top_tree = _build_top_tree(
            rows, search, ceil(row_count / block_rows), sample_rows
        )
        rows = scratch.replace(rows, _with_cell(rows, search, top_tree))
        num_cells = len(top_tree.lows)
        cell_sizes = dict(rows.groupBy("cell").count().collect())
        num_splits = [
            ceil(cell_sizes.get(cell, 1) / block_rows) for cell in range(num_cells)
        ]
        num_splits = typed_literal(num_splits, "array<long>")[col("cell")]

        def to_block_id(split: Column) -> Column:
            return split * num_cells + col("cell")

        def search_blocks(probes: DataFrame) -> DataFrame:
            search_fn = partial(_search_block, search)
            return tiles.in_tiles(
                probes, rows, search_fn, _RESULT_SCHEMA, block_rows, scratch
            )

        rows = rows.withColumn(
            "block", to_block_id(tiles.block_id("vec_id", num_splits))
        )
        assigned = _with_cell(queries.toDF("query_id", "embedding"), search, top_tree)
        assigned = assigned.withColumn(
            "block", to_block_id(tiles.block_id("query_id", num_splits))
        )
        initial_hits = scratch.save(
            search_blocks(assigned.withColumn("bound", lit(np.inf)))
        )

        bounds = tiles.rank_top_k(initial_hits, col("score"), k).where(col("rank") == k)
        bounded_queries = assigned.join(bounds, "query_id", "left").select(
            "query_id",
            col("block").alias("home"),
            coalesce("score", lit(np.inf)).alias("bound"),
            "embedding",
        )
        extra_probes = (
            bounded_queries.withColumn(
                "cell", explode(_candidate_cells(search, top_tree))
            )
            .withColumn("split", tiles.explode_block_ids(num_splits))
            .withColumn("block", to_block_id(col("split")))
            .where("block <> home")
        )
        return materialize(
            tiles.rank_top_k(
                initial_hits.union(search_blocks(extra_probes)), col("score"), k
            )
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    if not 0 < probability < 1:
        raise ValueError("the confidence must lie between 0 and 1")

    def cdf(value: float) -> float:
        powers = (dof / 2 + term for term in range(int(value) + 60))
        return sum(
            exp(power * log(value / 2) - value / 2 - lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return tiles.filter_finite_vectors(
        rows.where(exists("embedding", lambda component: component != 0))
    )


def _build_top_tree(
    rows: DataFrame, search: _SearchConfig, num_cells: int, sample_rows: int
) -> KdTree:
    def project(embeddings: pa.Array) -> list[pa.Array]:
        _, points = search.read(embeddings)
        return [pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1])]

    sample_ids = broadcast(bounded_sample(rows.select("vec_id"), sample_rows))
    sample = with_computed_columns(
        rows.join(sample_ids, "vec_id"),
        col("embedding"),
        project,
        "embedding array<double>",
    )
    points = sample.toArrow().sort_by("vec_id")["embedding"]
    points = tiles.as_matrix(points, search.projection.shape[1])
    return KdTree.build(
        points, min(max(num_cells, _MIN_CELLS), len(points) // _SAMPLE_ROWS_PER_CELL)
    )


def _with_cell(
    vectors: DataFrame, search: _SearchConfig, top_tree: KdTree
) -> DataFrame:
    @arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(top_tree.leaf_of(search.read(embeddings)[1]))

    return vectors.withColumn("cell", assign_cell("embedding"))


def _candidate_cells(search: _SearchConfig, top_tree: KdTree) -> Column:
    @arrow_udf("array<long>")
    def find_cells(embeddings: pa.Array, bounds: pa.Array) -> pa.Array:
        cell_ids = [
            np.flatnonzero(top_tree.leaf_distances(point) <= search.reach(point, bound))
            for point, bound in zip(search.read(embeddings)[1], bounds.to_numpy())
        ]
        return pa.array(cell_ids, pa.list_(pa.int64()))

    return find_cells("embedding", "bound")


def _search_block(search: _SearchConfig, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Find each query's nearest neighbours in one block, within the query's distance ``bound``."""
    ids = rows["vec_id"].to_numpy()
    vectors, points = search.read(rows["embedding"])
    index = PointIndex(points)

    def find_nearest(
        query_id: int, bound: float, vector: np.ndarray, point: np.ndarray
    ) -> tuple:
        best_ids, distances = ids[:0], np.empty(0)
        for batch, projected_distances, min_remaining_distance in index.nearest_first(
            point
        ):
            for start in range(0, len(batch), _VERIFY_BATCH_SIZE):
                if projected_distances[start] > search.reach(point, bound):
                    return best_ids, distances
                candidates = batch[start : start + _VERIFY_BATCH_SIZE]
                exact_distances = np.sqrt(squared_lengths(vectors[candidates] - vector))
                if (
                    in_range := (exact_distances <= bound)
                    & (ids[candidates] != query_id)
                ).any():
                    best_ids = np.append(best_ids, ids[candidates[in_range]])
                    distances = np.append(distances, exact_distances[in_range])
                    order = np.lexsort((best_ids, distances))[: search.k]
                    best_ids = best_ids[order]
                    distances = distances[order]
                    bound = distances[-1] if len(best_ids) == search.k else bound
            if min_remaining_distance > search.reach(point, bound):
                break
        return best_ids, distances

    query_ids = queries["query_id"].to_numpy()
    query_args = (
        query_ids,
        queries["bound"].to_numpy(),
        *search.read(queries["embedding"]),
    )
    neighbour_ids, scores = zip(*map(find_nearest, *query_args))
    repeated_query_ids = np.repeat(query_ids, [len(hits) for hits in neighbour_ids])
    return pa.table(
        [repeated_query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
        tiles.RESULT_COLUMNS,
    )
