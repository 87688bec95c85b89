"""Build candidate groups from MinHash signatures, covering every pair of shingle sets that may be near duplicates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    size,
    sort_array,
    struct,
)

from reelsync.llm.batches import splitmix64, with_arrow_udf_columns
from reelsync.llm.minhash import CandidateFilter, Sketches, hash_shingle_sets
from reelsync.llm.words import TokenizedBatch
from reelsync.operators.skew import salted_join
from reelsync.sources.scratch import Scratch


def find_candidate_groups(
    shingle_sets: DataFrame,
    candidate_filter: CandidateFilter,
    max_bucket_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return candidate group memberships as (circle, size, node), where `circle` is the group ID.

    `shingle_sets` must have `node`, `buckets` and the `Sketches` columns. A bucket of up to `max_bucket_size` members
    is filtered in one task and split into groups connected by unpruned pairs. A larger bucket becomes a single group,
    and its pairs go through the same filter when their blocks are compared (see `near_links`).
    """
    members = shingle_sets.select("node", explode("buckets").alias("bucket"))
    oversized = scratch.keep(
        members.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > max_bucket_size)
    )
    if oversized.isEmpty():
        return filter_candidate_groups(
            _deduplicate_buckets(members), shingle_sets, candidate_filter
        ).drop("component")
    oversized_groups = salted_join(members, oversized, "bucket").withColumnRenamed(
        "bucket", "circle"
    )
    remaining = salted_join(members, oversized, "bucket", "left_anti")
    return (
        filter_candidate_groups(
            _deduplicate_buckets(remaining), shingle_sets, candidate_filter
        )
        .drop("component")
        .unionByName(oversized_groups)
    )


def filter_candidate_groups(
    block_members: DataFrame, shingle_sets: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Split each block of `block_members` (block, node, component) into groups connected by unpruned pairs.

    Returns (circle, size, node, component). Pairs are only generated inside a task, and pairs in the same component are
    skipped. Unpaired members are dropped. The group ID, `circle`, is a hash of the group's members, so identical groups
    from different blocks are deduplicated.
    """

    def prune_blocks(blocks: pa.Array) -> dict:
        rows = blocks.flatten()
        offsets = blocks.offsets.to_numpy() - blocks.offsets[0].as_py()
        roots = candidate_filter.circles(
            Sketches.of(rows), rows.field("component").to_numpy(), offsets
        )
        nodes = rows.field("node").to_numpy()
        group_ids = np.zeros(len(rows), np.uint64)
        np.add.at(group_ids, roots, splitmix64(~nodes.view(np.uint64)))
        arrays = [
            group_ids.view(np.int64)[roots],
            np.bincount(roots)[roots],
            nodes,
            rows.field("component"),
        ]
        groups = pa.StructArray.from_arrays(
            arrays, ["circle", "size", "node", "component"]
        )
        return {"circles": pa.ListArray.from_arrays(offsets, groups)}

    with_sketches = block_members.join(
        shingle_sets.select("node", *Sketches._fields), "node"
    )
    members = sort_array(
        collect_list(struct("node", "component", *Sketches._fields))
    ).alias("members")
    schema = "circles array<struct<circle long, size long, node long, component long>>"
    pruned = with_arrow_udf_columns(
        with_sketches.groupBy("block").agg(members), prune_blocks, schema, "members"
    )
    return pruned.select(inline("circles")).filter("size > 1").distinct()


def find_prefix_filter_groups(
    texts: DataFrame, threshold: float, shingle_size: int, scratch: Scratch
) -> DataFrame:
    """Return groups (circle, size, node, is_late) covering all cross-component links in `texts` (node, component, text).

    This is an exact prefix filter with the positional bound of Xiao, Wang, Lin and Yu (WWW 2008). Each group is the
    posting list of one shingle. A set's shingles are ordered by ascending frequency, and the set joins a shingle's
    group if it could still reach the threshold with all earlier shingles unmatched. `is_late` is true if it could not
    when the other set has equally many unmatched shingles. Two linked sets are therefore both in the group of their
    rarest common shingle, and `is_late` is false for at least one of them.
    """

    def hash_shingles(batch: pa.Array) -> dict:
        return {
            "shingles": [
                shingles.view("int64")
                for shingles in hash_shingle_sets(TokenizedBatch(batch), shingle_size)
            ]
        }

    shingle_sets = scratch.keep(
        with_arrow_udf_columns(
            texts, hash_shingles, "shingles array<long>", "text"
        ).drop("text")
    )
    postings = shingle_sets.select(
        "node",
        "component",
        size("shingles").alias("all"),
        explode("shingles").alias("circle"),
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared_shingles = scratch.keep(
        postings.groupBy("circle")
        .agg(count("*").alias("size"), is_shared)
        .filter("is_shared")
    )
    rarest_first = sort_array(collect_list(struct("size", "circle"))).alias("shared")
    ranked = (
        salted_join(postings, shared_shingles, "circle")
        .groupBy("node", "all")
        .agg(rarest_first)
    )
    exploded = ranked.selectExpr(
        "node",
        "all",
        "size(shared) AS n_shared",
        "posexplode(shared) AS (place, shingle)",
    )
    # Add a one-shingle margin so that rounding error can't drop a valid pair.
    max_union_size = (col("n_shared") - col("place")) / threshold + 1
    is_late = expr("2 * all - n_shared + place") > max_union_size
    return exploded.filter(col("all") <= max_union_size).select(
        "shingle.*", "node", is_late.alias("is_late")
    )


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep one bucket per distinct member list, since similar pairs collide in most bands and only need one test."""
    buckets = (
        members.groupBy("bucket")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .filter("size(nodes) > 1")
    )
    distinct_buckets = buckets.groupBy("nodes").agg(F.min("bucket").alias("block"))
    return distinct_buckets.select("block", explode("nodes").alias("node")).withColumn(
        "component", col("node")
    )
