"""Helpers for running NumPy code on size-limited Arrow batches of text."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from reelsync.llm.corpus import text_or_empty, unique_column_name

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 << 20
BLOCK_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit. Results are unaffected."""
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, MAX_BATCH_BYTES)


def readable(column: str = "text") -> Column:
    """Sanitise text so Python can decode it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def with_arrow_udf_columns(
    df: DataFrame, func: Callable[..., dict], output_schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in `output_schema` (DDL). `func` takes one Arrow array per input and returns the columns by name.

    Only `inputs` are sent to Python. Existing columns with an output's name are overwritten; all others pass through.
    """

    def compute(*arrays: pa.Array) -> pa.Array:
        return pa.record_batch(func(*arrays)).to_struct_array()

    limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic, or the optimiser may duplicate it in each filter or expression that uses its output.
    compute_udf = arrow_udf(compute, f"struct<{output_schema}>").asNondeterministic()
    result_col = unique_column_name(df, "results")
    result_df = df.withColumn(result_col, compute_udf(*inputs))
    field_names = result_df.schema[result_col].dataType.names
    return result_df.withColumns(
        {name: col(result_col)[name] for name in field_names}
    ).drop(result_col)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries, and their start offsets plus the end offset."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most `block_bytes` bytes excluding its last text."""
    block_starts = find_run_starts(
        get_bytes_and_offsets(texts)[1][:-1] // block_bytes
    ).tolist()
    return (texts[start:stop] for start, stop in pairwise([*block_starts, len(texts)]))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers with pseudorandom output."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of each (left, right) pair with union-find and return `roots`, each row's first group member."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
