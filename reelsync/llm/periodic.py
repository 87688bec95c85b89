"""Detect and collapse periodic runs of words, such as those produced by a looping generator or a stuck scraper.

Short periods are found by comparing the word sequence with itself at each lag. Longer periods are searched one scale
at a time, doubling the scale on each pass. Within a run, a window of word n-grams recurs one period later, and so does
its smallest n-gram hash, the minimizer. Two consecutive occurrences of a minimizer therefore seed a candidate period,
which is then extended word by word in both directions. No run is missed, and a text of n words takes about log n passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from reelsync.llm.batches import (
    iter_blocks,
    readable,
    find_run_starts,
    splitmix64,
    with_arrow_udf_columns,
)
from reelsync.llm.words import TokenizedBatch

MIN_REPEATS = 4
MIN_WORDS = 6
# The shortest period detected with minimizers. Must be a power of two.
FIRST_SCALE = 8

_OUTPUT_SCHEMA = (
    "runs array<struct<start long, length long, period long>>, collapsed string"
)
_BLOCK_BYTES = 1 << 18
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def with_periodic_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add `runs`, the (start, length, period) of each run in the full `text`, and `collapsed`, the text without repeats.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span that repeats its
    smallest period at least `min_repeats` times and has at least `min_words` words. Runs may overlap or nest, and are
    sorted by start, then period. `collapsed` drops every word that falls after the first period of any run and joins
    the rest with single spaces.

    A null or empty text has no runs and collapses to an empty string. Rows are processed independently, so duplicate
    rows are preserved and empty input gives empty output. Other columns pass through unchanged, including nulls, unless
    an output column of the same name overwrites them.
    """
    if min_repeats < 3:
        raise ValueError(
            "Minimizers are sure to recur only in runs of three or more repeats."
        )

    def find_runs(texts: pa.Array) -> dict:
        results = [
            _process_block(block, min_repeats, min_words)
            for block in iter_blocks(texts, _BLOCK_BYTES)
        ]
        return dict(
            zip(
                ("runs", "collapsed"), map(pa.concat_arrays, zip(*results)), strict=True
            )
        )

    return with_arrow_udf_columns(docs, find_runs, _OUTPUT_SCHEMA, readable())


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length-to-period ratio, or null if there are none. Ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _process_block(
    texts: pa.Array, min_repeats: int, min_words: int
) -> tuple[pa.Array, pa.Array]:
    words = TokenizedBatch(texts, fold_case=False)
    text_indices = np.arange(len(texts) + 1)
    text_offsets = np.append(0, np.cumsum(words.lengths))
    # Surround each text with unique sentinels so that no run crosses a text boundary.
    symbols = np.insert(words.ids, text_offsets, -1 - text_indices)
    spans = [
        *_scan_short_lags(symbols),
        *_scan_minimizers(symbols, words.lengths.max() // min_repeats, min_repeats),
    ]
    start, length, period = _select_runs(
        np.concatenate(spans), min_repeats, min_words
    ).T
    run_text_idx = np.searchsorted(text_offsets + text_indices, start) - 1
    start = start - run_text_idx - 1

    run_structs = pa.StructArray.from_arrays(
        [start - text_offsets[run_text_idx], length, period],
        ["start", "length", "period"],
    )
    repeat_starts, repeat_ends = (
        np.bincount(start + offset, minlength=len(words.ids) + 1)
        for offset in (period, length)
    )
    is_retained = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
    retained_words = words.vocabulary.take(words.ids[is_retained])
    words_per_text = pa.ListArray.from_arrays(
        np.searchsorted(words.owners[is_retained], text_indices), retained_words
    )
    collapsed = pc.binary_join(words_per_text, pa.scalar(" ", retained_words.type))
    return (
        pa.ListArray.from_arrays(
            np.searchsorted(run_text_idx, text_indices), run_structs
        ),
        collapsed,
    )


def _scan_short_lags(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield (start, length, lag) rows for every maximal span that is periodic with a lag below `FIRST_SCALE`."""
    for lag in range(1, FIRST_SCALE):
        boundaries = np.flatnonzero(np.diff(symbols[:-lag] == symbols[lag:]))
        starts = boundaries[::2] + 1
        stops = boundaries[1::2] + 1
        yield np.column_stack([starts, stops - starts + lag, np.full(len(starts), lag)])


def _scan_minimizers(
    symbols: np.ndarray, max_period: int, min_repeats: int
) -> Iterator[np.ndarray]:
    """Yield (start, length, lag) rows that include every run with a period from `FIRST_SCALE` to `max_period`.

    Each scale covers periods in [scale, 2 * scale) using n-grams of length 2 * scale. Such an n-gram contains a full
    period, so within a run it recurs no sooner than one period later. The window size leaves room for that recurrence.
    """
    ngram_hashes = splitmix64(symbols.view(np.uint64))
    scale = 1
    while scale <= max_period:
        ngram_hashes = splitmix64(
            ngram_hashes[:-scale] * np.uint64(0x9E3779B97F4A7C15)
            + ngram_hashes[scale:]
            + np.uint64(scale)
        )
        if scale >= FIRST_SCALE:
            positions = _find_minimizers(ngram_hashes, scale if min_repeats > 3 else 1)
            positions = positions[np.argsort(ngram_hashes[positions], kind="stable")]
            lags = np.diff(positions)
            is_seed = (
                (ngram_hashes[positions[:-1]] == ngram_hashes[positions[1:]])
                & (scale <= lags)
                & (lags < 2 * scale)
            )
            yield _extend_seeds(symbols, positions[:-1][is_seed], lags[is_seed])
        scale *= 2


def _find_minimizers(ngram_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the sorted, distinct positions of each window's leftmost minimum hash. `window` must be a power of two."""
    minima = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while width < window:
        minima = np.minimum(minima[:-width], minima[width:])
        width = 2 * width
    return (minima[find_run_starts(minima)] & _LOW_32_BITS_MASK).astype(np.int64)


def _extend_seeds(
    symbols: np.ndarray, positions: np.ndarray, lags: np.ndarray
) -> np.ndarray:
    """Extend each seed to its maximal periodic span, skipping seeds already covered by the previous span."""
    spans, covered_until = [], (0, 0)
    for lag, position in sorted(zip(lags.tolist(), positions.tolist(), strict=True)):
        if (lag, position) >= covered_until:
            left_length = _common_prefix_length(
                symbols[position - 1 :: -1], symbols[position + lag - 1 :: -1]
            )
            right_length = _common_prefix_length(
                symbols[position:], symbols[position + lag :]
            )
            spans.append(
                (position - left_length, left_length + right_length + lag, lag)
            )
            covered_until = (lag, position + right_length)
    return np.array(spans, np.int64).reshape(-1, 3)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length using exponential search. The sequences must differ at some shared index."""
    limit, min_length = 64, min(len(left), len(right))
    while not (
        mismatches := left[: min(limit, min_length)] != right[: min(limit, min_length)]
    ).any():
        limit *= 2
    return int(mismatches.argmax())


def _select_runs(spans: np.ndarray, min_repeats: int, min_words: int) -> np.ndarray:
    """Return the spans long enough to be runs, sorted by start and period.

    A multiple of a run's period gives the same span, so spans are deduplicated, keeping the smallest period.
    """
    runs = spans[spans[:, 1] >= np.maximum(min_words, min_repeats * spans[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[np.sort(np.unique(runs[:, 0] << 32 | runs[:, 1], return_index=True)[1])]
