"""Hamming-distance search over 64-bit fingerprints, using a byte-position inverted index and count filtering.

Two fingerprints within Hamming distance d have equal bytes in at least 8 - d positions. The index keeps a posting list
per (position, byte), counts the lists that each pair shares, and verifies only the pairs that reach that threshold.

In a single global index, each posting list would hold 1/256 of the corpus. The index is therefore sharded by the bytes
at a few anchor positions, with enough anchor sets that every pair reaching the threshold shares at least one shard.
A shard's anchors count as matches for all of its pairs, and its posting lists supply the remaining matches.
"""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    transform,
)

from reelsync.llm.batches import (
    concat_ranges,
    find_run_starts,
    union_groups,
    with_arrow_udf_columns,
)
from reelsync.operators.combine import union_all
from reelsync.operators.skew import salted_join
from reelsync.sources.scratch import Scratch

POSITIONS = 8
ANCHOR_BYTES = 3
MEMBERS_AT_ONCE = 1 << 14
TALLIES_AT_ONCE = 1 << 17

# Shard key: fingerprints in the same shard have the same `bits` after applying `mask`.
_SHARD = ["mask", "bits"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_rows: int, scratch: Scratch
) -> DataFrame:
    """Return edges (one, other) that link distinct `fingerprint` values into connected components.

    The components are the same as those formed by all pairs within `max_distance`. Candidate pairs are materialized
    only inside a task, in bounded batches. Each shard emits fewer edges than it has members.
    """
    if not 0 <= max_distance < POSITIONS or shard_rows < 2**max_distance:
        raise ValueError(
            "The distance must be from 0 to 7 bits, and a shard must hold 2 to its power."
        )

    def find_roots(masks: pa.Array, shards: pa.Array) -> dict:
        sizes = shards.value_lengths().to_numpy()
        members = shards.flatten().to_numpy()
        offsets = np.append(0, np.cumsum(sizes))
        roots = []
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // MEMBERS_AT_ONCE), len(sizes)]
        ):
            batch = members[offsets[start] : offsets[end]]
            index = ByteIndex(
                batch,
                sizes[start:end],
                masks.to_numpy()[start:end],
                POSITIONS - max_distance,
            )
            roots.append(batch[index.groups(max_distance)])
        return {"firsts": pa.ListArray.from_arrays(offsets, np.concatenate(roots))}

    entries = _build_bounded_shards(fingerprints, max_distance, shard_rows, scratch)
    shards = entries.groupBy(_SHARD).agg(
        sort_array(collect_list("fingerprint")).alias("members")
    )
    with_roots = with_arrow_udf_columns(
        shards.filter("size(members) > 1"),
        find_roots,
        "firsts array<long>",
        "mask",
        "members",
    )
    return (
        with_roots.select(inline(arrays_zip("members", "firsts")))
        .toDF("one", "other")
        .filter("one != other")
    )


def select_anchor_sets(min_matches: int) -> list[tuple[int, ...]]:
    """Select anchor sets by greedy set cover, so that any `min_matches` positions contain at least one of them."""
    candidates = list(combinations(range(POSITIONS), _anchor_count(min_matches)))
    uncovered, selected = (
        list(map(set, combinations(range(POSITIONS), min_matches))),
        [],
    )
    while uncovered:
        selected.append(
            max(
                candidates,
                key=lambda anchors: sum(
                    matches.issuperset(anchors) for matches in uncovered
                ),
            )
        )
        uncovered = [
            matches for matches in uncovered if not matches.issuperset(selected[-1])
        ]
    return selected


class ByteIndex:
    """Inverted index over a batch of shards, keyed by (shard, position, byte).

    `members` holds the concatenated fingerprints of all shards in the batch.
    """

    def __init__(
        self,
        members: np.ndarray,
        sizes: np.ndarray,
        masks: np.ndarray,
        min_matches: int,
    ):
        num_anchors = _anchor_count(min_matches)
        shard_ids = np.repeat(np.arange(len(sizes)), sizes)
        self._members = members.view(np.uint64)
        self._matches_needed = min_matches - num_anchors
        positions = np.argsort(_to_byte_matrix(masks) != 0xFF, axis=1, kind="stable")[
            shard_ids, num_anchors:
        ]
        keys = (
            shard_ids[:, None] << 11
            | positions << 8
            | np.take_along_axis(_to_byte_matrix(members), positions, axis=1)
        ).ravel()
        self._postings = np.argsort(keys, kind="stable") // positions.shape[1]
        _, list_ids, lengths = np.unique(keys, return_inverse=True, return_counts=True)
        list_ids = list_ids.reshape(positions.shape)
        self._starts = (np.cumsum(lengths) - lengths)[list_ids]
        self._lengths = lengths[list_ids]
        # Within each shard, the members with the longest posting lists are the most central, so order them first.
        self._costs = self._lengths.sum(axis=1)
        self._by_centrality = np.lexsort((-self._costs, shard_ids))
        self._centres = self._by_centrality[np.cumsum(sizes) - sizes][shard_ids]

    def groups(self, max_distance: int) -> np.ndarray:
        """Return each member's root: the index of the first member of its connected component within the shard.

        Members already connected to their shard's centre are not queried, since any edge that would merge components
        is found from its other endpoint. A cluster of near-duplicates therefore needs only a few queries.
        """
        roots = np.arange(len(self._members))
        pending = self._by_centrality
        while len(pending):
            rows, pending = np.split(
                pending,
                [np.searchsorted(np.cumsum(self._costs[pending]), TALLIES_AT_ONCE) + 1],
            )
            left, right = self.candidates(rows, roots)
            is_match = (
                np.bitwise_count(self._members[left] ^ self._members[right])
                <= max_distance
            )
            roots = union_groups(roots, left[is_match], right[is_match])
            pending = pending[roots[pending] != roots[self._centres[pending]]]
        return roots

    def candidates(
        self, rows: np.ndarray, roots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs between `rows` and members of other components that share enough posting lists."""
        left = np.repeat(rows, self._costs[rows])
        right = self._postings[
            concat_ranges(self._starts[rows].ravel(), self._lengths[rows].ravel())
        ]
        pairs, match_counts = np.unique(
            (left << 32 | right)[roots[left] != roots[right]], return_counts=True
        )
        return np.divmod(pairs[match_counts >= self._matches_needed], 1 << 32)


def _build_bounded_shards(
    fingerprints: DataFrame, max_distance: int, shard_rows: int, scratch: Scratch
) -> DataFrame:
    """Return (mask, bits, fingerprint) in shards of at most `shard_rows`, keeping every matching pair co-located.

    The varying bits of an oversized shard are split round-robin into `max_distance` + 1 blocks. By the pigeonhole
    principle, a pair within `max_distance` agrees on at least one whole block, so the shard is replaced by sub-shards
    that each fix one block. Every iteration reduces the number of varying bits.
    """
    anchor_masks = [
        sum(0xFF << 8 * pos for pos in anchors)
        for anchors in select_anchor_sets(POSITIONS - max_distance)
    ]
    # Repartition first: the input is so small that only a few tasks would read it and then generate all the entries.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.repartition(num_partitions, "fingerprint")
    entries = _apply_masks(
        repartitioned, lit(np.array(anchor_masks, np.uint64).view(np.int64))
    )
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    bounded_dfs = []
    while True:
        stats = entries.groupBy(_SHARD).agg(count("*").alias("rows"), varying_bits)
        oversized = scratch.keep(
            stats.filter(col("rows") > shard_rows).select(
                *_SHARD, _refine_masks(max_distance + 1)
            )
        )
        if oversized.isEmpty():
            return union_all([*bounded_dfs, entries])
        joined = salted_join(entries, oversized, _SHARD, "left")
        bounded_dfs.append(joined.filter("finer IS NULL").drop("finer"))
        entries = scratch.keep(_apply_masks(joined, col("finer")).distinct())


def _apply_masks(rows: DataFrame, masks: Column) -> DataFrame:
    exploded = rows.select("fingerprint", explode(masks).alias("mask"))
    return exploded.selectExpr("mask", "fingerprint & mask AS bits", "fingerprint")


def _refine_masks(num_blocks: int) -> Column:
    varying_bits = expr(
        "filter(transform(sequence(0, 63), at -> shiftleft(1L, at)), bit -> bit & varying != 0)"
    )

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, index: index % num_blocks == block
        )
        return aggregate(block_bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return transform(lit(list(range(num_blocks))), extend_mask).alias("finer")


def _anchor_count(min_matches: int) -> int:
    return min(ANCHOR_BYTES, min_matches - 1)


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, POSITIONS)
