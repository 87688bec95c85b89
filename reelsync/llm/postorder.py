"""Merkle trees stored as postorder append logs, built and read with DataFrame operations.

A log stores a tree's nodes in the order they are completed as leaves are appended: each parent directly follows its
last child. A node's position is determined by the sizes of the preceding subtrees, so aligned blocks of leaves can be
built in parallel and a proof's siblings can be looked up by position, without pointers.

Many trees are processed at once. `tree` is the tree id, `size` is its leaf count, and `index` is a node's zero-based
index within its level. Digests are lowercase hex strings, and a parent's digest is the SHA-256 of its children's
concatenated digests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    least,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from reelsync.operators.combine import union_all
from reelsync.operators.skew import salted_join
from reelsync.sources.scratch import materialise

LEVEL_BITS = 4
FAN_OUT = 1 << LEVEL_BITS
# The number of tree levels in one block, both when building the log and when fetching proofs.
BLOCK_LEVELS = 2
BLOCK_NODES = FAN_OUT**BLOCK_LEVELS


def position(level: Column, index: Column, size: Column) -> Column:
    """Return a node's log position: the number of complete subtrees before its last leaf, plus `level`."""
    last_leaf = least(_first_descendant_index(index + 1, level), size) - 1
    full_subtrees = (shiftright(last_leaf, bits) for bits in range(0, 64, LEVEL_BITS))
    return sum(full_subtrees, level)


def tree_height(size: Column) -> Column:
    """Return the level of the root. A single leaf is its own root, at level 0."""
    return (
        when(size > 1, ceil(length(F.bin(size - 1)) / LEVEL_BITS))
        .otherwise(0)
        .cast("int")
    )


def build_merkle_log(leaves: DataFrame) -> DataFrame:
    """Return (tree, position, digest, is_root) for every node of the trees built from `leaves` (tree, size, index, digest).

    Trees are built bottom-up in tiers. Each tier starts from the nodes that the previous tier left without a parent.
    """
    tiers, level, frontier = [], 0, leaves
    while not tiers or not frontier.isEmpty():
        tiers.append(materialise(_build_tier(frontier, level)))
        level += BLOCK_LEVELS
        frontier = tiers[-1].filter((col("level") == level) & ~col("is_root"))
    return union_all(tiers).select("tree", "position", "digest", "is_root")


def block_index(index: Column) -> Column:
    return _ancestor_index(index, lit(BLOCK_LEVELS)).alias("block")


def get_block_proof_paths(log: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return (tree, block, levels), where `levels` holds the digests that a block's proofs need, grouped by level.

    `blocks` (tree, size, block) must be distinct. The leaves of a block share all their higher-level siblings, so those
    are fetched only once per block.
    """
    size, level = col("size"), col("level")
    levels = blocks.withColumn("level", explode(sequence(lit(0), tree_height(size))))
    width = when(level == 0, BLOCK_NODES).otherwise(FAN_OUT)
    ancestor = _ancestor_index(col("block") * BLOCK_NODES, level)
    first_index = ancestor - ancestor % width
    nodes = levels.withColumn(
        "index",
        explode(
            sequence(
                first_index,
                least(first_index + width - 1, _ancestor_index(size - 1, level)),
            )
        ),
    )
    required_nodes = nodes.select(
        "tree", "block", "level", position(level, col("index"), size).alias("position")
    )
    # Materialise first, or Spark estimates the exploded nodes to be as few as their blocks and may broadcast them.
    # Nodes near a root are hot keys because every block of the tree needs them.
    with_digests = salted_join(materialise(required_nodes), log, ["tree", "position"])
    sorted_nodes = sort_array(collect_list(struct("position", "level", "digest")))
    nodes_by_block = with_digests.groupBy("tree", "block").agg(
        sorted_nodes.alias("nodes"), F.max("level").alias("top")
    )
    digests_by_level = "transform(sequence(0, top), level -> filter(nodes, node -> node.level = level).digest)"
    return nodes_by_block.select(
        "tree", "block", expr(f"slice({digests_by_level}, 1, top) AS levels")
    )


def proof(levels: Column, index: Column) -> Column:
    """Build a leaf's inclusion proof from its block's `levels`: the `left` and `right` siblings at each non-root level."""

    def get_siblings(nodes: Column, level: Column) -> Column:
        node_offset = (
            _ancestor_index(index, level)
            % when(level == 0, BLOCK_NODES).otherwise(FAN_OUT)
        ).cast("int")
        child_index = node_offset % FAN_OUT
        left = F.slice(nodes, node_offset - child_index + 1, child_index)
        right = F.slice(nodes, node_offset + 2, FAN_OUT - 1 - child_index)
        return struct(left.alias("left"), right.alias("right"))

    return transform(levels, get_siblings)


def folded_root(leaf: Column, proof_steps: Column) -> Column:
    """Recompute the root digest from a leaf digest and its inclusion proof."""
    return aggregate(
        proof_steps,
        leaf,
        lambda acc, step: _hash_children(
            concat(step["left"], array(acc), step["right"])
        ),
    )


def _build_tier(nodes: DataFrame, level: int) -> DataFrame:
    """Build up to `BLOCK_LEVELS` levels above `nodes`, in postorder per block. The first tier also emits the leaves."""
    size = col("size")
    sorted_digests = sort_array(collect_list(struct("index", "digest")))["digest"]
    blocks = nodes.groupBy("tree", "size", block_index(col("index"))).agg(
        array(sorted_digests).alias("levels")
    )
    for _ in range(BLOCK_LEVELS):
        blocks = blocks.withColumn(
            "levels", concat("levels", array(_hash_parents(element_at("levels", -1))))
        )
    by_level = blocks.select(
        "tree", "size", "block", posexplode("levels").alias("step", "digests")
    )
    tier_nodes = by_level.select(
        "*", posexplode("digests").alias("place", "digest")
    ).withColumns(
        {
            "level": col("step") + level,
            "index": _first_descendant_index(col("block"), BLOCK_LEVELS - col("step"))
            + col("place"),
        }
    )
    log_entries = tier_nodes.filter(
        col("level").between(level + 1 if level else 0, tree_height(size))
    ).select(
        *("tree", "size", "level", "index", "digest"),
        position(col("level"), col("index"), size).alias("position"),
        (col("level") == tree_height(size)).alias("is_root"),
    )
    return log_entries.sortWithinPartitions("tree", "position")


def _hash_parents(nodes: Column) -> Column:
    starts = sequence(lit(1), F.size(nodes), lit(FAN_OUT))
    return transform(
        starts, lambda start: _hash_children(F.slice(nodes, start, FAN_OUT))
    )


def _hash_children(children: Column) -> Column:
    return sha2(concat_ws("", children), 256)


def _ancestor_index(index: Column, levels: Column) -> Column:
    """Return the index of the node's ancestor `levels` levels up."""
    return call_function("shiftright", index, levels * LEVEL_BITS)


def _first_descendant_index(index: Column, levels: Column) -> Column:
    """Return the index of the node's first descendant `levels` levels down."""
    return call_function("shiftleft", index, levels * LEVEL_BITS)
