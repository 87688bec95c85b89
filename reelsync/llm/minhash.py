"""MinHash signatures, LSH banding, and the sequential test of Satuluri and Parthasarathy (VLDB 2012).

A signature stores one byte per MinHash value, which is enough to estimate similarity. Buckets use the full values: with
one byte, texts that share most of a band through a common passage would often collide on the rest by chance.

A sampling-based test can't prune pairs just below the threshold, so the remaining pairs also go through the exact
bitmap filter of Sandes, Teodoro and Melo (2020): each shingle flips one bit, so the Hamming distance between two
bitmaps is a lower bound on the size of the sets' symmetric difference.
"""

from math import ceil, comb, log, log1p
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash

from reelsync.llm.batches import (
    iter_blocks,
    get_bytes_and_offsets,
    find_run_starts,
    splitmix64,
    union_groups,
)
from reelsync.llm.words import TokenizedBatch

SIGNATURE_BYTES = 384
HASHES_PER_BATCH = 32
MAX_BAND_SIZE = 16
# Probability that two different MinHash values map to the same signature byte.
RANDOM_MATCH_PROBABILITY = 1 / 256
BITMAP_BITS = 1024
SKETCH_SCHEMA = "n_shingles long, set_digest binary, signature binary, bitmap binary, buckets array<long>"

_MULTIPLIERS = (
    splitmix64(np.arange(1, SIGNATURE_BYTES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
# Sized so that a block's shingles stay in the CPU cache while all hash functions are applied.
_SKETCH_BLOCK_BYTES = 1 << 19


class Sketches(NamedTuple):
    """Arrays used to prune candidate pairs, with one row per shingle set."""

    n_shingles: np.ndarray
    signature: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> Self:
        signatures, bitmaps = (
            get_bytes_and_offsets(rows.field(name))[0].reshape(len(rows), -1)
            for name in cls._fields[1:]
        )
        return cls(
            rows.field("n_shingles").to_numpy(), signatures, bitmaps.view(np.uint64)
        )


class CandidateFilter:
    """LSH bands and pruning bounds for a similarity threshold. `miss_probability` is split evenly between the two."""

    def __init__(self, threshold: float, miss_probability: float):
        if not (0.5 <= threshold < 1 and 1e-12 <= miss_probability < 1):
            raise ValueError(
                "The threshold must be from 0.5 to below 1, and the miss probability from 1e-12."
            )
        self.threshold = threshold
        band_sizes = range(1, MAX_BAND_SIZE + 1)
        layouts = (
            (size, ceil(log(miss_probability / 2) / log1p(-(threshold**size))))
            for size in band_sizes
        )
        self.band_size, self.bands = max(
            (size, bands) for size, bands in layouts if size * bands <= SIGNATURE_BYTES
        )
        sample_sizes = range(HASHES_PER_BATCH, SIGNATURE_BYTES + 1, HASHES_PER_BATCH)
        error_budget = miss_probability / 2 / len(sample_sizes)
        self.least_matches = [
            int(np.argmax(self.posterior(n_hashes) >= error_budget))
            for n_hashes in sample_sizes
        ]

    def buckets(self, minhashes: np.ndarray) -> np.ndarray:
        """Return the LSH bucket IDs for each row of `minhashes`: a 64-bit hash of each band and its index."""
        hashes = splitmix64(np.arange(self.bands, dtype=np.uint64))
        for offset in range(self.band_size):
            hashes = splitmix64(
                hashes
                + minhashes[:, offset : self.bands * self.band_size : self.band_size]
            )
        return np.ascontiguousarray(hashes).view(np.int64)

    def posterior(self, n_hashes: int) -> np.ndarray:
        """Return the probability that a pair meets the threshold, for each possible match count out of `n_hashes`.

        Under a uniform prior the match rate has a beta posterior, whose upper tail is a binomial sum.
        """

        def upper_tail(rate: float) -> np.ndarray:
            trials, miss_rate = n_hashes + 1, 1 - rate
            return np.cumsum(
                [
                    comb(trials, hits) * rate**hits * miss_rate ** (trials - hits)
                    for hits in range(trials)
                ]
            )

        return upper_tail(
            self.threshold + (1 - self.threshold) * RANDOM_MATCH_PROBABILITY
        ) / upper_tail(RANDOM_MATCH_PROBABILITY)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass the sequential test. Pruned pairs skip the remaining hash batches."""
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, len(self.least_matches)),
            self.least_matches,
            strict=True,
        ):
            matches += np.count_nonzero(batch[left] == batch[right], axis=1)
            passed = matches >= min_matches
            left = left[passed]
            right = right[passed]
            matches = matches[passed]
        return left, right

    def within_reach(
        self, sketches: Sketches, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass the bitmap filter. The bound has a one-shingle margin for rounding error."""
        min_distance = np.bitwise_count(
            sketches.bitmap[left] ^ sketches.bitmap[right]
        ).sum(axis=1)
        sizes = sketches.n_shingles[left] + sketches.n_shingles[right]
        is_candidate = (
            min_distance < sizes * (1 - self.threshold) / (1 + self.threshold) + 1
        )
        return left[is_candidate], right[is_candidate]

    def circles(
        self, sketches: Sketches, components: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Label each row with the first row of its block that it is connected to through unpruned pairs.

        Blocks are contiguous row ranges delimited by `offsets`. Adjacent rows are tested first, and pairs that are
        already connected or share a component are skipped, so near duplicates need few comparisons.
        """
        rows = np.arange(len(components))
        roots = np.arange(len(components))
        ends = np.repeat(offsets[1:], np.diff(offsets))
        for distance in range(1, np.diff(offsets).max()):
            rows = rows[rows + distance < ends[rows]]
            unlinked = rows[
                (roots[rows] != roots[rows + distance])
                & (components[rows] != components[rows + distance])
            ]
            if len(unlinked):
                candidate_pairs = self.survivors(
                    sketches.signature, unlinked, unlinked + distance
                )
                roots = union_groups(
                    roots, *self.within_reach(sketches, *candidate_pairs)
                )
        return roots


def sketch(
    texts: pa.Array, shingle_size: int, candidate_filter: CandidateFilter
) -> dict:
    """Compute the `SKETCH_SCHEMA` columns per text. Barring hash collisions, only equal shingle sets share a digest."""
    sizes = []
    digests = []
    signatures = []
    bitmaps = []
    buckets = []
    for block in iter_blocks(texts, _SKETCH_BLOCK_BYTES):
        shingle_sets = hash_shingle_sets(TokenizedBatch(block), shingle_size)
        sizes += map(len, shingle_sets)
        digests += map(xxhash.xxh3_128_digest, shingle_sets)
        minhashes = _compute_minhashes(shingle_sets)
        signatures += map(
            np.ndarray.tobytes,
            (minhashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8),
        )
        bitmaps += map(_build_bitmap, shingle_sets)
        buckets += list(candidate_filter.buckets(minhashes))
    return {
        "n_shingles": sizes,
        "set_digest": digests,
        "signature": signatures,
        "bitmap": bitmaps,
        "buckets": buckets,
    }


def hash_shingle_sets(words: TokenizedBatch, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, sorted ascending."""
    word_hashes = np.append(words.hashes(), np.uint64(0))
    shingles = np.uint64(0)
    for word_indices in words.shingle_places(shingle_size):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + word_hashes.take(
            word_indices
        )
    sorted_hashes = map(
        np.sort,
        np.split(
            splitmix64(shingles), np.cumsum(words.shingle_counts(shingle_size))[:-1]
        ),
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_hashes]


def _build_bitmap(shingles: np.ndarray) -> bytes:
    return np.packbits(
        np.bincount(shingles.view(np.int64) % BITMAP_BITS, minlength=BITMAP_BITS) & 1
    ).tobytes()


def _compute_minhashes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    values = np.concatenate(shingle_sets).astype(np.uint32) | 1
    permuted = np.empty_like(values)
    minhashes = np.zeros((SIGNATURE_BYTES, len(shingle_sets)), np.uint32)
    minhashes[:, sizes > 0] = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in _MULTIPLIERS
    ]
    return minhashes.T
