"""Connected components by randomised contraction, based on Boegeholz, Brand and Todor (ICDE 2020).

Each iteration assigns every node a leader from its neighbourhood, using a newly seeded hash order, and contracts the
graph to the edges between leaders. A constant fraction of the nodes is eliminated each time, so even a long chain
needs only a logarithmic number of iterations, each cheaper than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, min_by, struct, xxhash64

from reelsync.operators.skew import HotKeys, salted_join
from reelsync.sources.scratch import Scratch, materialise


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, component, size) for each (id, node) row of `nodes`, given undirected (one, other) `edges`.

    `component` is the smallest id in the row's component. An isolated node forms its own component. Nodes may be of
    any type, but numeric types are much faster than strings.
    """
    with Scratch(nodes.sparkSession) as scratch:
        nodes_with_leaders = nodes.join(
            find_component_leaders(edges, scratch), "node", "left"
        )
        members = materialise(
            nodes_with_leaders.selectExpr("id", "coalesce(leader, node) AS leader")
        )
    summary = members.groupBy("leader").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    return salted_join(members, summary, "leader").drop("leader")


def find_component_leaders(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, leader) for each node with an edge. Nodes share a leader if and only if they are connected."""
    edges = scratch.keep(_normalize_edges(edges))
    leaders_by_iteration = []
    while not leaders_by_iteration or not edges.isEmpty():
        leaders = scratch.keep(_leaders(edges, len(leaders_by_iteration), scratch))
        leaders_by_iteration.append(leaders)
        edges = scratch.keep(_normalize_edges(_contract_edges(edges, leaders)))
    final_leaders = leaders_by_iteration.pop()
    for leaders in reversed(leaders_by_iteration):
        leader_lookup = final_leaders.selectExpr(
            "node AS leader", "leader AS final_leader"
        )
        joined = salted_join(leaders, leader_lookup, "leader", "left")
        final_leaders = joined.selectExpr(
            "node", "coalesce(final_leader, leader) AS leader"
        )
    return final_leaders


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return ordered.filter("one != other").distinct()


def _leaders(edges: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Assign each node its minimum-hash neighbour, or that neighbour's own if lower, so a star gets one leader."""

    def build_sort_key(node_column: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_column).alias("hash"),
            col(node_column).alias("node"),
        )

    symmetric_edges = edges.selectExpr(
        "stack(2, one, other, other, one) AS (node, neighbour)"
    )
    min_by_hash = min_by("neighbour", build_sort_key("neighbour")["hash"]).alias("near")
    min_neighbours = scratch.keep_if_large(
        symmetric_edges.groupBy("node").agg(min_by_hash)
    )
    two_hop_paths = salted_join(
        min_neighbours, min_neighbours.selectExpr("node AS near", "near AS far"), "near"
    )
    return two_hop_paths.select(
        "node",
        least(build_sort_key("near"), build_sort_key("far"))["node"].alias("leader"),
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("one", "other"):
        joined = salted_join(
            relabelled,
            leaders.withColumnRenamed("node", endpoint),
            endpoint,
            hot=HotKeys(edges, endpoint),
        )
        relabelled = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return relabelled
