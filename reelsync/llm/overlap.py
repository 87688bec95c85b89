"""Exact Jaccard similarity matching within a bounded block of texts, using full shingle sets rather than hashes."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from reelsync.llm.batches import factorize, concat_ranges, find_run_starts
from reelsync.llm.words import TokenizedBatch


def merge_similar_labels(
    texts: pa.Array, labels: np.ndarray, threshold: float, width: int
) -> np.ndarray:
    """Return the labels after merging those of every pair of texts with Jaccard similarity of at least `threshold`.

    A merged component keeps one of its input labels. Texts with the same input label are treated as already connected,
    and the search stops as soon as all texts are connected.
    """
    index = SetIndex(TokenizedBatch(texts), width)
    labels = labels.copy()
    ratio = Fraction(threshold).limit_denominator(10**6)
    for text_idx in range(len(texts) - 1):
        has_other_label = labels != labels[text_idx]
        if not has_other_label.any():
            break
        intersection, union = index.overlaps(text_idx)
        matched_labels = labels[
            has_other_label
            & (intersection * ratio.denominator >= union * ratio.numerator)
        ]
        labels[np.isin(labels, matched_labels)] = labels[text_idx]
    return labels


class SetIndex:
    """An inverted index of each shingle set's symmetric difference from the shingles found in most of the texts.

    The symmetric difference of two sets equals that of their symmetric differences from a third set. For near
    duplicates, or texts that share a passage, those differences are small and their posting lists are short.
    """

    def __init__(self, words: TokenizedBatch, width: int):
        num_texts = len(words.lengths)
        shingle_ids = 0
        for word_ids in words.shingle_places(width):
            unique_shingles, shingle_ids = factorize(shingle_ids << 32 | word_ids)
        entries = np.sort(
            np.repeat(np.arange(num_texts), words.shingle_counts(width)) << 32
            | shingle_ids
        )
        entries = entries[find_run_starts(entries)]
        self._sizes = np.bincount(entries >> 32, minlength=num_texts)

        majority_shingles = np.flatnonzero(
            2 * np.bincount(entries & 0xFFFFFFFF) > num_texts
        )
        differences = np.setxor1d(
            entries,
            (np.arange(num_texts)[:, None] << 32 | majority_shingles).ravel(),
            assume_unique=True,
        )
        text_indices = differences >> 32
        self._shingles = differences & 0xFFFFFFFF
        self._text_starts = np.searchsorted(text_indices, np.arange(num_texts + 1))
        self._postings = np.sort(self._shingles << 32 | text_indices) & 0xFFFFFFFF
        self._posting_lengths = np.bincount(
            self._shingles, minlength=len(unique_shingles)
        )
        self._posting_starts = np.cumsum(self._posting_lengths) - self._posting_lengths

    def overlaps(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of one text's shingle set with that of every text."""
        query_shingles = self._shingles[
            self._text_starts[text_idx] : self._text_starts[text_idx + 1]
        ]
        postings = self._postings[
            concat_ranges(
                self._posting_starts[query_shingles],
                self._posting_lengths[query_shingles],
            )
        ]
        distance = (
            len(query_shingles)
            + np.diff(self._text_starts)
            - 2 * np.bincount(postings, minlength=len(self._sizes))
        )
        total_size = self._sizes + self._sizes[text_idx]
        return (total_size - distance) // 2, (total_size + distance) // 2
