"""Compute topological levels of tool calls with iterative joins, using one row per call that has dependencies.

Each call tracks its longest known dependency chain as a length and an endpoint. Every iteration extends it with the
chains of the call's dependencies and of the endpoint itself (pointer jumping), so chain lengths double and even very
long chains converge in a few iterations. A chain longer than its conversation's edge count implies a cycle. A call is
closed, and skipped in later iterations, once it is known to be cyclic or all of its dependencies are closed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, struct

from reelsync.operators.combine import union_all
from reelsync.operators.skew import HotKeys, salted_join
from reelsync.sources.scratch import Scratch

_CALL_KEY = ["conversation", "call"]


def compute_topological_levels(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (conversation, call, level, latest, is_cyclic) for each call in `edges` (conversation, call, needed).

    Calls can be of any orderable type. `level` is the length of the call's longest dependency chain, and `latest` is
    its greatest transitive dependency. Both are undefined if `is_cyclic`, i.e. the call is in or depends on a cycle.
    """
    calls = edges.groupBy(_CALL_KEY).agg(
        collect_set("needed").alias("needs"), F.max("needed").alias("latest")
    )
    edge_counts = edges.groupBy("conversation").agg(
        count("*").alias("longest_possible")
    )
    joined = salted_join(
        calls, edge_counts, "conversation", hot=HotKeys(edges, "conversation")
    )
    initial_chain = "struct(1L AS level, latest AS far_end) AS chain"
    state = scratch.keep(
        joined.selectExpr(
            "*",
            initial_chain,
            "false AS is_cyclic",
            "true AS is_open",
            "true AS has_changed",
        )
    )
    closed_dfs = []
    while state.selectExpr("bool_or(is_open) AND bool_or(has_changed)").first()[0]:
        next_state = scratch.keep(
            _propagate_levels(state.filter("is_open"), union_all([*closed_dfs, state]))
        )
        closed_dfs = [*closed_dfs, state.filter("NOT is_open")]
        state = next_state
    return union_all([*closed_dfs, state]).select(
        *_CALL_KEY, "chain.level", "latest", "is_cyclic"
    )


def _propagate_levels(open_calls: DataFrame, all_calls: DataFrame) -> DataFrame:
    single_hops = "transform(array_union(needs, array(latest)), via -> struct(via AS via, 1L AS steps))"
    hops = expr(
        f"inline(array_union({single_hops}, array(struct(chain.far_end AS via, chain.level AS steps))))"
    )
    targets = all_calls.selectExpr(
        "conversation", "call AS via", "chain", "latest", "is_cyclic", "is_open"
    )
    joined = salted_join(
        open_calls.select(*_CALL_KEY, hops), targets, ["conversation", "via"]
    )
    candidates = joined.withColumn(
        "chain", expr("struct(steps + chain.level AS level, chain.far_end)")
    )
    current = open_calls.withColumns(
        {"is_open": lit(False), "before": struct("chain.level", "latest")}
    )
    state_cols = (
        "needs",
        "longest_possible",
        "before",
        "chain",
        "latest",
        "is_cyclic",
        "is_open",
    )
    combined = current.unionByName(candidates, allowMissingColumns=True)
    merged = combined.groupBy(_CALL_KEY).agg(
        *(F.max(name).alias(name) for name in state_cols)
    )
    is_cyclic = expr("is_cyclic OR latest = call OR chain.level > longest_possible")
    has_changed = is_cyclic | expr("struct(chain.level, latest) != before")
    flags = {
        "is_cyclic": is_cyclic,
        "is_open": col("is_open") & ~is_cyclic,
        "has_changed": has_changed,
    }
    return merged.withColumns(flags).drop("before")
