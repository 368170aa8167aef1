"""Test graph operators against pure-Python traversals on random graphs, long chains and hubs."""

import random
from functools import cache
from itertools import pairwise

import pytest

from millrace.operators import graph
from millrace.sources.tables import create_local_dataframe


def random_edges(seed, node_count, edge_count):
    rng = random.Random(seed)
    return [
        (rng.randrange(node_count), rng.randrange(node_count))
        for _ in range(edge_count)
    ]


GRAPHS = {
    "empty": [],
    "loops": [(1, 1), (1, 2), (3, 4), (4, 3), (0, 3), (4, 5), (0, 6), (0, 6)],
    "sparse": random_edges(1, 60, 60),
    "acyclic": [(min(edge), max(edge) + 1) for edge in random_edges(2, 30, 90)],
    "chain": list(pairwise(random.Random(3).sample(range(150), 150))),
    "hub": [
        *((n, 0) for n in range(1, 40)),
        *((0, n) for n in range(40, 80)),
        (79, 80),
        (80, 81),
    ],
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


@pytest.fixture
def frame(spark, edges):
    return create_local_dataframe(spark, edges, "source int, target int")


def shortest_path_lengths(edges, start):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_shortest_paths(edges, frame):
    sources = {source for source, _ in edges}
    expected = [
        (start, *path)
        for start in sources
        for path in shortest_path_lengths(edges, start).items()
    ]
    assert sorted(graph.shortest_paths(frame).collect()) == sorted(expected)


def test_nearest_origins(spark, edges, frame):
    origins = {source for source, _ in edges[-12::4]}
    paths = [(0, origin, origin) for origin in origins]
    for origin in origins:
        paths += [
            (hops, origin, node)
            for node, hops in shortest_path_lengths(edges, origin).items()
        ]
    expected = {
        node: (hops, origin) for hops, origin, node in sorted(paths, reverse=True)
    }
    result_df = graph.nearest_origins(
        frame, create_local_dataframe(spark, [(n,) for n in origins], "origin int")
    )
    assert sorted(result_df.collect()) == sorted(
        (node, *path) for node, path in expected.items()
    )


def test_depths(edges, frame):
    cycle_nodes = {
        source for source, _ in edges if source in shortest_path_lengths(edges, source)
    }
    reachable_from_cycle = {
        node for start in cycle_nodes for node in shortest_path_lengths(edges, start)
    }

    @cache
    def get_depth(node):
        return max(
            [get_depth(source) + 1 for source, target in edges if target == node],
            default=0,
        )

    expected = {
        node: None if node in reachable_from_cycle else get_depth(node)
        for _, node in edges
    }
    assert dict(graph.depths(frame).collect()) == expected


def test_connected_components(edges, frame):
    undirected_edges = [*edges, *(edge[::-1] for edge in edges)]
    component_ids = {
        node: min(shortest_path_lengths(undirected_edges, node))
        for node, _ in undirected_edges
    }
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if component < node
    ]
    assert sorted(graph.connected_components(frame).collect()) == sorted(expected)


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS source", "xxhash64(id + 1) AS target"
    )
    sizes_df = graph.connected_components(chain_df).groupBy("component").count()
    assert [row["count"] for row in sizes_df.collect()] == [50_000]
