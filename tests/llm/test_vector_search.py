import math

import numpy as np
import pytest

from millrace.llm import queries, tiles
from millrace.llm.kd_tree import KdTree, PointIndex
from millrace.llm.neighbours import chi_square_quantile, nearest_neighbours
from millrace.llm.queries_sql import TOP_SCORING_EMBEDDINGS
from millrace.llm.top_k import top_inner_products
from millrace.sources.tables import read_dataset
from tests.llm.support import create_embeddings_df, add_conflicting_columns
from tests.support import assert_matches_sql, multiset, rows, get_sample_data_dir

INVALID_EMBEDDINGS = [
    (None, [1.0, 1.0]),
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [1.0, -math.inf]),
]


def brute_force_top_k(vectors, query_ids, k, score_fn, sign):
    for query_id in query_ids:
        candidates = (
            (sign * score_fn(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )
        for rank, (value, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, sign * value


def exact_nearest_neighbors(vectors, query_ids, k):
    return list(brute_force_top_k(vectors, query_ids, k, math.dist, 1))


def exact_top_inner_products(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    return multiset(*brute_force_top_k(quantized, query_ids, k, math.sumprod, -1))


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*args) for args in ((0.95, 1), (0.5, 2), (0.99, 12))]
    assert actual == pytest.approx([3.841, 1.386, 26.217], abs=1e-3)


@pytest.mark.parametrize("distinct_values", [1, 3, 1000])
def test_point_index_yields_all_points_in_distance_order(distinct_values):
    rng = np.random.default_rng(1)
    points = rng.integers(distinct_values, size=(3000, 3)).astype(float)
    query_point = rng.random(3)
    seen, lower_bound = [], 0.0
    for batch, distances, next_bound in PointIndex(
        points, leaf_points=16
    ).nearest_first(query_point):
        assert np.allclose(distances, ((points[batch] - query_point) ** 2).sum(axis=1))
        assert [lower_bound, *distances, next_bound] == sorted(
            [lower_bound, *distances, next_bound]
        )
        seen, lower_bound = [*seen, *batch], next_bound
    assert sorted(seen) == list(range(3000))


def test_kd_tree_point_is_inside_own_leaf_and_far_from_most_others():
    points = np.random.default_rng(2).normal(size=(1024, 2))
    tree = KdTree.build(points, 64)
    assert np.bincount(tree.leaf_of(points)).tolist() == [16] * 64
    distances = tree.leaf_distances(points[0])
    assert distances[tree.leaf_of(points[:1])] == 0 and (distances > 0.01).sum() > 55


def test_nearest_neighbours_meet_recall_target_across_blocks_with_skewed_data(spark):
    rng = np.random.default_rng(3)
    points = (
        rng.normal(size=(1500, 24))
        + 3 * rng.normal(size=(6, 24))[rng.integers(6, size=1500)]
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    query_ids = range(0, 1500, 10)
    df = create_embeddings_df(spark, vectors.items())
    queries_df = df.where("vec_id % 10 = 0")
    actual = nearest_neighbours(queries_df, df, 5, block_numbers=2400).collect()

    expected = exact_nearest_neighbors(vectors, query_ids, 5)
    assert len(actual) == len(expected) and recall(actual, expected) > 0.95
    assert sorted(
        row for row in actual if row.query_id == 30
    ) == exact_nearest_neighbors(vectors, [30], 5)
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )


def test_nearest_neighbours_with_edge_case_vectors(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [1.0, 0.0]}
    edge_cases = [
        *INVALID_EMBEDDINGS,
        (5, [0.0, 0.0]),
        (6, []),
        (2, [0.0, 1.0]),
        (2, [9.0, 9.0]),
        (4, [1.0]),
    ]
    df = add_conflicting_columns(
        create_embeddings_df(spark, [*valid_vectors.items(), *edge_cases]),
        "score",
        "block",
        "query_id",
    )
    assert rows(nearest_neighbours(df, df, 10)) == multiset(
        *exact_nearest_neighbors(valid_vectors, valid_vectors, 10)
    )


@pytest.mark.parametrize("slices", [1, 2, 5])
def test_top_inner_products_are_exact_with_many_ties_and_blocks(spark, slices):
    points = np.random.default_rng(slices).integers(-2, 3, size=(600, 7)) / 64
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_embeddings_df(spark, vectors.items())
    queries_df = df.where("vec_id < 90")
    result_df = top_inner_products(queries_df, df, 6, slices=slices, block_numbers=300)
    assert rows(result_df) == exact_top_inner_products(vectors, range(90), 6)


def test_second_pass_prunes_most_blocks_and_inner_products_stay_exact(
    spark, monkeypatch
):
    def spy_in_tiles(visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_in_tiles(visits_df, *args)

    visit_counts = []
    original_in_tiles = tiles.in_tiles
    monkeypatch.setattr(tiles, "in_tiles", spy_in_tiles)
    vectors = dict(enumerate(np.random.default_rng(4).normal(size=(5000, 8)).tolist()))
    df = create_embeddings_df(spark, vectors.items())
    result_df = top_inner_products(df.where("vec_id < 20"), df, 3, block_numbers=400)
    assert rows(result_df) == exact_top_inner_products(vectors, range(20), 3)
    first_pass_visits, second_pass_visits = visit_counts
    assert second_pass_visits < first_pass_visits / 10


def test_finds_row_tied_with_cutoff_that_ranks_first_in_no_dimension(spark):
    vectors = {0: [1.0, 1.0], 1: [1 / 64, 1 / 64]}
    vectors |= {n: [2 / 64, 0.0] if n % 2 else [0.0, 2 / 64] for n in range(2, 200)}
    df = create_embeddings_df(spark, vectors.items())
    result_df = top_inner_products(df.where("vec_id = 0"), df, 2)
    assert rows(result_df) == multiset((0, 1, 1, 128), (0, 2, 2, 128))


def test_top_inner_products_with_edge_case_vectors(spark):
    valid_vectors = {1: [0.5, -0.01], 2: [0.0, 0.0], 3: [-1.0, 0.0]}
    # The quantized inner product of these two is an odd integer too large to be exact as a double.
    valid_vectors |= {4: [1e7 + 0.02, 3.0], 5: [1e7 + 0.05, 1.0]}
    edge_cases = [*INVALID_EMBEDDINGS, (6, [1e30, 1.0]), (1, [0.5, -0.01]), (3, [-1.0])]
    df = add_conflicting_columns(
        create_embeddings_df(spark, [*valid_vectors.items(), *edge_cases]),
        "score",
        "cutoff",
        "rank",
    )
    for k in (2, 20):
        assert rows(top_inner_products(df, df, k)) == exact_top_inner_products(
            valid_vectors, valid_vectors, k
        )


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_search_without_candidates_returns_no_rows(spark, search):
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    empty_df = create_embeddings_df(spark, [])
    assert search(empty_df, empty_df, 3).isEmpty()
    assert search(single_row_df, single_row_df, 3).isEmpty()


def test_searches_match_brute_force_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    vectors = dict(read_dataset(spark, data_dir, "embeddings").drop("label").collect())
    actual = queries.nearest_embeddings(spark, data_dir).collect()
    assert (
        recall(
            actual,
            exact_nearest_neighbors(vectors, [n for n in vectors if n % 100 == 0], 10),
        )
        > 0.95
    )
    expected = exact_top_inner_products(
        vectors, [n for n in vectors if n % 20 == 0], 20
    )
    assert rows(queries.top_scoring_embeddings(spark, data_dir)) == expected


def test_top_scoring_embeddings_match_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    result_df = queries.top_scoring_embeddings(spark, data_dir)
    assert_matches_sql(result_df, data_dir, TOP_SCORING_EMBEDDINGS)
