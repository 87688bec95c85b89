"""Word tokenization and shingling for a batch of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelsync.llm.batches import concat_ranges


class TokenizedBatch:
    """A batch of texts split on ASCII whitespace and dictionary-encoded. `fold_case` lowercases ASCII letters.

    `ids` holds the batch-local vocabulary id of every word of every text, in order, and `owners` holds the index of the
    text each word belongs to.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = True):
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.owners = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.lengths = np.bincount(self.owners, minlength=len(texts))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word. Unlike word ids, hashes are stable across batches."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in words], np.uint64
        )

    def shingle_counts(self, width: int) -> np.ndarray:
        """Count each text's `width`-word shingles, including duplicates. A shorter text has one, or none if it has no words."""
        return np.maximum(self.lengths - width + 1, np.minimum(self.lengths, 1))

    def shingle_places(self, width: int) -> Iterator[np.ndarray]:
        """Yield every shingle's word id at each offset in turn. Short texts are padded with an out-of-vocabulary id."""
        counts = self.shingle_counts(width)
        text_ends = np.cumsum(self.lengths)
        shingle_starts = concat_ranges(text_ends - self.lengths, counts)
        remaining_words = np.repeat(text_ends, counts) - shingle_starts
        for offset in range(width):
            yield np.where(
                offset < remaining_words,
                self.ids.take(shingle_starts + offset, mode="clip"),
                len(self.vocabulary),
            )
