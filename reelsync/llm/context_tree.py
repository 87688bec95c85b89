"""Code lengths under prediction by partial matching (PPM): escape method C with exclusion (Moffat, 1990), static counts.

An n-gram is a context of up to `order` bytes plus the next byte, packed into one integer after a leading 1 bit.
`ngram >> 8` is therefore its context in the same encoding, and the empty context is 1.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelsync.llm.batches import BLOCK_BYTES, get_bytes_and_offsets

MAX_ORDER = 6
EMPTY_CONTEXT = 1
_LEADING_BITS = 1 << 8 * np.arange(MAX_ORDER + 2)


class ContextTree:
    """PPM model for one language, holding the next-byte counts of each context.

    For every n-gram, the input must also contain its prefix and suffix that are one byte shorter, which holds for
    counts taken over whole texts. Texts that end in a context add to that context's escape count.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        sort_indices = np.argsort(ngrams)
        self._grams = ngrams[sort_indices]
        self._counts = counts[sort_indices]
        self._contexts, starts, num_children = np.unique(
            self._grams >> 8, return_index=True, return_counts=True
        )
        next_byte_totals = np.add.reduceat(self._counts, starts)
        self._escapes = num_children + np.maximum(
            self._count(self._contexts) - next_byte_totals, 0
        )
        self._totals = next_byte_totals + self._escapes
        # PPM exclusion: after an escape, the bytes seen in a context are excluded from the next shorter context.
        # Precompute their total count in that shorter context.
        self._ruled_out = np.add.reduceat(
            self._count(_drop_oldest_byte(self._grams)), starts
        )
        self._unseen_bytes = max(256 - int(num_children[0]), 1)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes to shorter contexts."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_counts = 0
        while len(pending):
            context_idx, is_known = _search_sorted(self._contexts, ngrams >> 8)
            count = self._count(ngrams)
            weight = np.where(count > 0, count, self._escapes[context_idx])
            bits[pending] -= np.log2(
                np.where(
                    is_known, weight / (self._totals[context_idx] - excluded_counts), 1
                )
            )
            has_context = ngrams >> 8 != EMPTY_CONTEXT
            bits[pending[(count == 0) & ~has_context]] += np.log2(self._unseen_bytes)
            escape_mask = (count == 0) & has_context
            excluded_counts = np.where(is_known, self._ruled_out[context_idx], 0)[
                escape_mask
            ]
            pending = pending[escape_mask]
            ngrams = _drop_oldest_byte(ngrams[escape_mask])
        return bits

    def _count(self, ngrams: np.ndarray) -> np.ndarray:
        indices, is_known = _search_sorted(self._grams, ngrams)
        return np.where(is_known, self._counts[indices], 0)


def iter_longest_ngrams(
    texts: pa.Array, order: int, block_size: int = BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the longest n-gram ending at each byte, in blocks of `block_size` bytes regardless of text length.

    Each item is `(ngrams, offsets)`, where `offsets` holds each text's start within the block, then the block length.
    """
    data, offsets = get_bytes_and_offsets(texts)
    data = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, offsets[-1], block_size):
        length = min(block_size, offsets[-1] - start)
        ngrams = np.full(length, EMPTY_CONTEXT)
        for position in range(start, start + order + 1):
            ngrams <<= 8
            ngrams |= data[position : position + length]
        for depth in range(order):
            truncate_idx = offsets[:-1][np.diff(offsets) > depth] + depth - start
            truncate_idx = truncate_idx[(truncate_idx >= 0) & (truncate_idx < length)]
            ngrams[truncate_idx] = (
                ngrams[truncate_idx] % _LEADING_BITS[depth + 1]
                + _LEADING_BITS[depth + 1]
            )
        yield ngrams, np.clip(offsets - start, 0, length)


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    leading_bit = _LEADING_BITS[
        np.searchsorted(_LEADING_BITS, ngrams, side="right") - 2
    ]
    return ngrams & (leading_bit - 1) | leading_bit


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
