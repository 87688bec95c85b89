"""Build verified connected components from candidate groups, in bounded-size blocks, without enumerating pairs.

A candidate group is identified by the `circle` column. Each comparison first runs the sequential test on the shingle
sets' signatures, then fetches and compares the full texts of only those that pass. There are two comparison phases:

1. Each candidate is compared with its hub, the best-connected set it shares a candidate group with, in a block of
   candidates assigned to the same hub. This connects a near-duplicate cluster of any size while shuffling each text
   about once.
2. In groups that still span several components, the sets outside the largest component are compared with all others,
   block by block. If those sets exceed one block, as when many documents share a passage, this would be quadratic.
   Such oversized groups are first replaced by prefix-filter groups keyed on their rarest shingles, which are small and
   lose no edges. Where candidate edges are dense, a few per set are verified first, and the rest only if their sets
   are still in different components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from reelsync.llm.corpus import is_broadcastable
from reelsync.llm.minhash import CandidateFilter
from reelsync.llm.near_candidates import (
    find_prefix_filter_groups,
    filter_candidate_groups,
)
from reelsync.llm.overlap import merge_similar_labels
from reelsync.operators.components import find_component_leaders
from reelsync.operators.skew import HotKeys, top_n_per_group, salted_join
from reelsync.sources.scratch import Scratch

# A random graph in which each node picks this many of its edges is almost always connected.
FIRST_CHOICES = 3

# Bit flags for the `kind` column. Two members of a candidate group that share a flag need not be compared.
_IN_LARGEST_COMPONENT = 1
_LATE = 2


@dataclass(frozen=True)
class CandidateVerifier:
    """Verify candidate groups against the full texts and merge the matches into connected components.

    `sets` holds each candidate's `node`, sketch, `row` key into `texts` (row, text), and `load`: the fraction of a
    block it occupies.
    """

    sets: DataFrame
    texts: DataFrame
    test: CandidateFilter
    width: int
    block_rows: int
    scratch: Scratch

    def components(self, circles: DataFrame) -> DataFrame:
        """Return (node, component) for every node in `circles` (circle, size, node). Component ids are node ids."""
        hot = HotKeys(circles, "circle")
        hub_blocks = self._in_blocks(_assign_hubs(circles, hot))
        block_nodes = hub_blocks.select(
            "block", explode(array("node", "group")).alias("node")
        ).distinct()
        initial_component = col("node").alias("component")
        assignments = self._after_verifying(
            hub_blocks.select("*", initial_component),
            self._survivors(block_nodes.select("*", initial_component)),
        )
        spanning_groups = self.scratch.keep(
            _find_spanning_groups(
                circles.join(assignments, "node").withColumn("kind", lit(0)), hot
            )
        )
        return self._after_block_pairs(
            assignments, self._without_crowds(spanning_groups, assignments)
        ).select("node", "component")

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        """Return (node, group, block), hash-partitioning each group into as many blocks as its total load requires."""
        with_load = self.scratch.keep(
            nodes.join(self.sets.select("node", "load"), "node")
        )
        block_counts = (
            with_load.groupBy("group")
            .agg(ceil(F.sum("load")).alias("pieces"))
            .filter("pieces > 1")
        )
        with_counts = salted_join(
            with_load, self.scratch.keep(block_counts), "group", "left"
        )
        return with_counts.selectExpr(
            "node",
            "group",
            "xxhash64(group, pmod(xxhash64(node), coalesce(pieces, 1))) AS block",
        )

    def _without_crowds(
        self, spanning_groups: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        checkpoint = self.scratch.keep
        is_oversized = col("outsiders") > self.block_rows
        if spanning_groups.filter(is_oversized).isEmpty():
            return spanning_groups
        oversized_texts = self._texts_of(spanning_groups.filter(is_oversized)).join(
            assignments.select("node", "component"), "node"
        )
        prefix_groups = checkpoint(
            find_prefix_filter_groups(
                oversized_texts, self.test.threshold, self.width, self.scratch
            )
        )
        members = (
            prefix_groups.withColumn("kind", col("is_late").cast("int") * _LATE)
            .drop("is_late")
            .join(assignments, "node")
        )
        return spanning_groups.filter(~is_oversized).unionByName(
            checkpoint(_find_spanning_groups(members, HotKeys(prefix_groups, "circle")))
        )

    def _after_block_pairs(
        self, assignments: DataFrame, spanning_groups: DataFrame
    ) -> DataFrame:
        """Update `assignments` by comparing the members of `spanning_groups`. Each `kind` gets its own blocks."""
        if spanning_groups.isEmpty():
            return assignments
        group_key = xxhash64(
            "kind", expr(f"if(kind & {_IN_LARGEST_COMPONENT} = 0, group, component)")
        )
        group_priority = expr(f"struct(kind & {_LATE} = 0, size)")
        blocks = self._in_blocks(
            spanning_groups.groupBy("node").agg(
                max_by(group_key, group_priority).alias("group")
            )
        )
        members = self.scratch.keep(
            spanning_groups.drop("group", "block").join(blocks, "node")
        )
        return self._after_verifying_in_turns(
            assignments, self._survivors(_block_pairs(members))
        )

    def _survivors(self, block_nodes: DataFrame) -> DataFrame:
        return self.scratch.keep(
            filter_candidate_groups(block_nodes, self.sets, self.test)
        )

    def _after_verifying_in_turns(
        self, assignments: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Verify each component's smallest groups in growing batches until no unverified group spans components."""
        min_component, max_component = (
            agg_fn("component").over(Window.partitionBy("circle"))
            for agg_fn in (F.min, F.max)
        )
        checkpoint = self.scratch.keep
        groups_per_component = FIRST_CHOICES
        while not candidates.isEmpty():
            component_groups = candidates.select(
                "component", "size", "circle"
            ).distinct()
            selected = checkpoint(
                top_n_per_group(
                    component_groups,
                    ["component"],
                    ["size", "circle"],
                    groups_per_component,
                ).select("circle")
            )
            assignments = self._after_verifying(
                assignments, candidates.join(selected, "circle", "left_semi")
            )
            remaining = (
                candidates.drop("component")
                .join(selected, "circle", "left_anti")
                .join(assignments, "node")
            )
            candidates = checkpoint(
                remaining.withColumn("is_split", min_component < max_component)
                .filter("is_split")
                .select(candidates.columns)
            )
            groups_per_component *= 8
        return assignments

    def _after_verifying(
        self, assignments: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Update `assignments` by merging the components with a verified match within a group of `candidates`."""
        if (
            candidates.isEmpty()
            or (matches := self.scratch.keep(self._verified(candidates))).isEmpty()
        ):
            return assignments
        # Each group has already contracted its own edges, so only roots that share a component remain to be connected.
        min_roots = matches.groupBy("component").agg(F.min("root").alias("node"))
        root_edges = matches.join(min_roots, "component").selectExpr(
            "root AS one", "node AS other"
        )
        with_leaders = min_roots.join(
            find_component_leaders(root_edges, self.scratch), "node", "left"
        )
        remapped = salted_join(
            assignments,
            with_leaders.selectExpr("component", "coalesce(leader, node) AS new"),
            "component",
            "left",
        )
        return self.scratch.keep(
            remapped.withColumn("component", coalesce("new", "component")).drop("new")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return (component, root) for the components connected by a full-text match within a candidate group."""
        threshold, width = self.test.threshold, self.width

        def verify_group(group: pa.Table) -> pa.Table:
            labels = group["component"].to_numpy()
            components, first_indices = np.unique(labels, return_index=True)
            roots = merge_similar_labels(
                group["text"].combine_chunks(), labels, threshold, width
            )[first_indices]
            is_merged = np.isin(roots, roots[roots != components])
            return pa.table(
                {"component": components[is_merged], "root": roots[is_merged]}
            )

        with_texts = salted_join(candidates, self._texts_of(candidates), "node")
        return with_texts.groupBy("circle").applyInArrow(
            verify_group, "component long, root long"
        )

    def _texts_of(self, nodes: DataFrame) -> DataFrame:
        """Return one (node, text) row per distinct node."""
        row_keys = self.scratch.keep(
            self.sets.select("node", "row").join(
                nodes.select("node").distinct(), "node"
            )
        )
        node_texts = self.texts.join(
            broadcast(row_keys) if is_broadcastable(row_keys) else row_keys, "row"
        )
        return node_texts.groupBy("node").agg(first("text").alias("text"))


def _assign_hubs(circles: DataFrame, hot: HotKeys) -> DataFrame:
    """Return (node, group), where `group` is the node's hub.

    The hub is the node with the largest total candidate group size among those that share a candidate group with it.
    """
    degrees = circles.groupBy("node").agg(
        F.sum("size").alias("reach"), collect_list("circle").alias("circles")
    )
    hub_candidates = degrees.select(
        explode("circles").alias("circle"), struct("reach", "node").alias("hub")
    )
    with_hubs = salted_join(
        circles,
        hub_candidates.groupBy("circle").agg(F.max("hub").alias("hub")),
        "circle",
        hot=hot,
    )
    return with_hubs.groupBy("node").agg(F.max("hub")["node"].alias("group"))


def _find_spanning_groups(members: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the members of candidate groups that span multiple components and blocks.

    The added `outsiders` column counts the group's members outside its largest component.
    """
    component_stats = members.groupBy("circle", "component").agg(
        count("*").alias("nodes"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    group_stats = component_stats.groupBy("circle").agg(
        F.max(struct("nodes", "component"))["component"].alias("largest"),
        (F.sum("nodes") - F.max("nodes")).alias("outsiders"),
        ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_split"),
    )
    spanning_members = salted_join(
        members, group_stats.filter("is_split"), "circle", hot=hot
    )
    kind = expr(f"kind | if(component = largest, {_IN_LARGEST_COMPONENT}, 0)")
    return spanning_members.withColumn("kind", kind).drop("largest", "is_split")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Replicate members across block pairs so that any two in a group are co-located, unless they share a `kind` flag."""
    comparable_kind = expr(
        "explode(filter(sequence(0, 3), guest -> guest & kind = 0)) AS kind"
    )
    target_blocks = members.select(
        "circle", col("block").alias("other"), comparable_kind
    ).distinct()
    replicated = salted_join(members, target_blocks, ["circle", "kind"])
    pair_key = xxhash64(least("block", "other"), greatest("block", "other"))
    return replicated.select(pair_key.alias("block"), "node", "component").distinct()
