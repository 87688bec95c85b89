"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, ICDM 2010).

Each text is a bag of words weighted by term frequency. A sample selects a word and a quantised level below its weight,
using gamma and uniform draws that depend only on the word. Two texts produce the same sample with probability equal to
their generalised Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sequence, size, substring

from reelsync.llm.batches import (
    factorize,
    readable,
    find_run_starts,
    splitmix64,
    with_arrow_udf_columns,
)
from reelsync.llm.words import TokenizedBatch

# Each sample is stored as a two-byte hash, so different samples collide with probability 1/65,536.
SAMPLE_DTYPE = np.dtype(">u2")


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    num_samples: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add a binary `fingerprint` of the full `text`, or one column per (output column, text column) in `columns`.

    Rows are processed independently, so duplicate rows and equal texts get equal fingerprints, and empty input returns
    no rows. A null text, or one with no words, gets all zeros. Other columns pass through, including nulls, unless an
    output column of the same name overwrites them. The standard error of `estimate_similarity` is at most
    0.5 / sqrt(`num_samples`).

    Words are split on ASCII whitespace only. A text with no whitespace, as in Chinese, is a single word and is not
    similar to any other text, so segment such texts first.
    """
    columns = dict(columns or {"fingerprint": "text"})

    def compute_fingerprints(*texts: pa.Array) -> dict:
        encoded = pa.concat_arrays(texts).dictionary_encode()
        signatures = _draw_samples(
            TokenizedBatch(encoded.dictionary), num_samples, seed
        )
        fingerprints = pa.array(
            [row.tobytes() for row in signatures], pa.binary()
        ).take(encoded.indices)
        return {
            name: fingerprints.slice(i * len(texts[0]), len(texts[0]))
            for i, name in enumerate(columns)
        }

    output_schema = ", ".join(f"{name} binary" for name in columns)
    return with_arrow_udf_columns(
        docs, compute_fingerprints, output_schema, *map(readable, columns.values())
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    width = lit(SAMPLE_DTYPE.itemsize)
    starts = sequence(lit(1), length(left), width)
    matches = F.filter(
        starts,
        lambda start: substring(left, start, width) == substring(right, start, width),
    )
    return size(matches) * width / length(left)


def _draw_samples(batch: TokenizedBatch, num_samples: int, seed: int) -> np.ndarray:
    """Return one row of sample hashes per text. Each distinct (word, weight) term is computed only once."""
    entries, weights = np.unique(batch.owners << 32 | batch.ids, return_counts=True)
    text_indices = entries >> 32
    starts = find_run_starts(text_indices)
    terms, term_indices = factorize(weights << 32 | entries & 0xFFFFFFFF)
    word_ids = terms & 0xFFFFFFFF
    log_weight = np.log(terms >> 32).astype(np.float32)
    hashes = batch.hashes(seed).take(word_ids)
    hash_halves = hashes.astype(np.uint32), (hashes >> 32).astype(np.uint32)
    multipliers = (
        splitmix64(np.arange(1, 10 * num_samples + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    ).reshape(-1, 5, 2)

    signatures = np.zeros((len(batch.lengths), num_samples), SAMPLE_DTYPE)
    for sample_idx in range(num_samples):
        bits = [
            hash_halves[0] * low + hash_halves[1] * high
            for low, high in multipliers[sample_idx]
        ]
        step = _bits_to_gamma(*bits[:2])
        scale = _bits_to_gamma(*bits[2:4])
        shift = _bits_to_uniform(bits[4])
        level = np.floor(log_weight / step + shift)
        rank = scale * np.exp(step * (shift - level - 1))
        sample_hash = (bits[0] + level.astype(np.uint32)) & 0xFFFF
        # Positive floats sort like their bit patterns, so one min over packed (rank, hash) values finds the
        # hash with the lowest rank.
        packed = rank.view(np.uint32).astype(np.int64) << 16 | sample_hash
        signatures[text_indices[starts], sample_idx] = (
            np.minimum.reduceat(packed.take(term_indices), starts) & 0xFFFF
        )
    return signatures


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map bits to the open interval (0, 1), using the high bits, forced odd, as the mantissa of a float in (1, 2)."""
    return (bits >> 9 | 0x3F800001).view(np.float32) - 1


def _bits_to_gamma(bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    """Map bits to a Gamma(2, 1) variate, computed as the sum of two exponential draws."""
    return -np.log(_bits_to_uniform(bits_a) * _bits_to_uniform(bits_b))
