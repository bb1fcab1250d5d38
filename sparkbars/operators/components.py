"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step is an aggregation and a join, so no adjacency lists are collected. Long chains shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.operators.joins import lookup_side
from sparkbars.sources.scratch import checkpoint_reliably

_EDGES_PER_TASK = 200_000
_MIN_TASKS = 8


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge table to the minimum node in its component, as (node, root).

    Root nodes have no row of their own.
    """
    oriented = raw_edges.select(
        F.greatest(*raw_edges.columns).alias("node"),
        F.least(*raw_edges.columns).alias("root"),
    )
    edges = checkpoint_reliably(oriented.where("node <> root").distinct())
    # The session's partition count is sized for far more data, and no step increases the number of edges.
    num_tasks = max(_MIN_TASKS, edges.count() // _EDGES_PER_TASK)
    while not _is_star_forest(edges, num_tasks):
        edges = checkpoint_reliably(
            _small_star(_large_star(edges.coalesce(num_tasks), num_tasks), num_tasks)
        )
    return edges


def _min_neighbours(edges: DataFrame, join_key: str, num_tasks: int) -> DataFrame:
    return lookup_side(
        edges.groupBy(F.col("node").alias(join_key))
        .agg(F.min("root").alias("least"))
        .coalesce(num_tasks)
    )


def _large_star(edges: DataFrame, num_tasks: int) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = edges.join(_min_neighbours(edges, "root", num_tasks), "root", "left")
    return (
        joined.select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
        .coalesce(num_tasks)
    )


def _small_star(edges: DataFrame, num_tasks: int) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum among them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    new_edges = edges.join(_min_neighbours(edges, "node", num_tasks), "node").select(
        node, "least"
    )
    return new_edges.toDF("node", "root").distinct().coalesce(num_tasks)


def _is_star_forest(edges: DataFrame, num_tasks: int) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.coalesce(num_tasks).select(
        F.posexplode(F.array("root", "node")).alias("points", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").coalesce(num_tasks).isEmpty()
