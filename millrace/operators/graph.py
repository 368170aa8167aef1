"""Graph algorithms over ``source, target`` edge tables, implemented as iterative joins.

None has a depth limit. Each iteration is checkpointed to shared storage, which truncates the query
plan and allows recovery from executor loss. Checkpoints are deleted once no longer needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    when,
    zeroifnull,
)

from millrace.operators.joins import sum_by_keys, join_null_safe, union_by_name
from millrace.session import ScratchTables, materialize

# Self-join the table of walks only if the result has at most this many rows per edge.
_WALKS_PER_EDGE = 8


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for every ``source, target`` connected by one or more edges.

    The maximum path length doubles each iteration: a shortest path of up to 2n hops is one of
    exactly n hops followed by one of at most n. Each iteration materializes only new pairs.
    """
    endpoints = ["source", "target"]
    max_hops = 1
    paths = new_paths = materialize(
        edges.select(*endpoints).distinct().withColumn("hops", lit(1))
    )
    while not (frontier := new_paths.where(col("hops") == max_hops)).isEmpty():
        extended_paths = _join_paths(frontier.drop("hops"), paths).withColumn(
            "hops", col("hops") + max_hops
        )
        distances = (
            paths.unionByName(extended_paths)
            .groupBy(*endpoints)
            .agg(F.min("hops").alias("hops"))
        )
        new_paths = materialize(distances.where(col("hops") > max_hops))
        paths = paths.unionByName(new_paths)
        max_hops *= 2
    return paths


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest origin and its ``hops`` for each ``node`` at or downstream of ``origins``.

    Ties go to the smallest origin. This multi-source breadth-first search runs one iteration per
    hop and traverses each edge only once. Each iteration materializes only newly visited nodes.
    """
    origins = origins.distinct().selectExpr("origin AS node", "0 AS hops", "origin")
    frontiers = [materialize(origins)]
    with ScratchTables() as scratch:
        edges = scratch.save(edges.select(col("source").alias("node"), "target"))
        while not frontiers[-1].isEmpty():
            successors = (
                join_null_safe(edges, frontiers[-1], ["node"], "inner")
                .groupBy(col("target").alias("node"))
                .agg(lit(len(frontiers)).alias("hops"), F.min("origin").alias("origin"))
            )
            frontiers.append(
                materialize(
                    join_null_safe(
                        successors, union_by_name(*frontiers), ["node"], "left_anti"
                    )
                )
            )
    return union_by_name(*frontiers)


def depths(edges: DataFrame) -> DataFrame:
    """Return the ``depth`` of the longest path ending at each ``node`` with an incoming edge.

    The depth is null for nodes in or downstream of a cycle.

    Depths are computed up to a cap, which each iteration raises by following fixed-length walks.
    Once no more nodes fall below the cap, the rest have no finite depth. The walk length doubles
    as long as the number of walks stays proportional to the number of edges, so long chains need
    few iterations and a high-degree node never causes a join explosion.
    """
    with ScratchTables() as scratch:
        walks = scratch.save(edges.select("source", "target").distinct())
        max_walks = _WALKS_PER_EDGE * walks.count()
        node_depths = scratch.save(
            walks.selectExpr("target AS node", "1 AS depth").distinct()
        )
        depth_cap = walk_length = 1
        can_double = True
        while True:
            walks_with_depth = join_null_safe(
                walks,
                node_depths.withColumnRenamed("node", "source"),
                ["source"],
                "inner",
            )
            candidate_depths = walks_with_depth.select(
                col("target").alias("node"), col("depth") + walk_length
            )
            max_depths = (
                node_depths.union(candidate_depths)
                .groupBy("node")
                .agg(F.max("depth").alias("depth"))
            )
            node_depths = scratch.replace(node_depths, max_depths)
            depth_cap += walk_length
            # Finite depths are contiguous: if none is just below the cap, none is at or above it.
            if node_depths.where(col("depth") == depth_cap - 1).isEmpty():
                return scratch.keep(node_depths).withColumn(
                    "depth", nullif("depth", lit(depth_cap))
                )
            can_double = can_double and _two_step_count(walks) <= max_walks
            if can_double:
                walks = scratch.replace(walks, _join_paths(walks, walks).distinct())
                walk_length *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node connected to a smaller one, ignoring direction.

    A component's ID is its smallest node, which has no row of its own. Uses the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge
    count never grows, and long chains converge in a logarithmic number of iterations.
    """
    endpoints = ("source", "target")
    canonical_edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    with ScratchTables() as scratch:
        canonical_edges = scratch.save(canonical_edges.where("high <> low").distinct())
        while not _is_star_forest(canonical_edges):
            canonical_edges = scratch.replace(
                canonical_edges, _small_star(_large_star(canonical_edges))
            )
        return scratch.keep(canonical_edges).toDF("node", "component")


def _join_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each path in ``prefixes`` with every path in ``suffixes`` starting at its target."""
    incoming = prefixes.withColumnRenamed("target", "via")
    outgoing = suffixes.withColumnRenamed("source", "via")
    return join_null_safe(incoming, outgoing, ["via"], "inner").drop("via")


def _two_step_count(walks: DataFrame) -> float:
    """Compute the row count of ``_join_paths(walks, walks)`` without running the join."""
    degrees = sum_by_keys(
        ["node"],
        walks.select(col("target").alias("node"), lit(1.0).alias("arriving")),
        walks.select(col("source").alias("node"), lit(1.0).alias("leaving")),
    )
    return degrees.agg(zeroifnull(F.sum(col("arriving") * col("leaving")))).first()[0]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_null_safe(edges, min_neighbours, ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_null_safe(edges, _min_neighbours(edges), ["high"])
        .select(high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    degrees = sum_by_keys(
        ["node"],
        edges.select(col("high").alias("node"), lit(1).alias("smaller")),
        edges.select(col("low").alias("node"), lit(1).alias("larger")),
    )
    return degrees.where("smaller > 0 AND smaller + larger > 1").isEmpty()
