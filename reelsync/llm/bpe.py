"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from reelsync.llm.batches import readable, with_arrow_udf_columns

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern the rank files were trained with. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where a SPLIT_PATTERN match always ends, regardless of Unicode version or the remaining text: after the
# last character before whitespace, and after a Latin letter, digit, hiragana or common ideograph before punctuation.
SEGMENT_BOUNDARY_PATTERN = re.compile(
    r"\S(?=[ \t\n\r])|[0-9A-Za-zぁ-ゖ一-龥](?=[!-/:-@\[-`{-~、。，])"
)
SEGMENT_CHARS = 1 << 16
# Before a lookahead, tiktoken's regex engine pushes a backtracking entry per repetition and fails at one million, so
# match whitespace in fixed-size strides. Lengths are still tried longest first, so the matches are identical.
_STRIDED_SPLIT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"\s(?:\s{256})*\s{0,255}(?!\S)"
)


class Tokenizer:
    """Loads a rank file on the driver and broadcasts the encoding, so executors do not need a copy of the file.

    `rank_file` defaults to `DEFAULT_RANK_FILE` in the directory set by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        if rank_file is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_RANK_FILE}."
            )
        lines = (
            Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        encoding = tiktoken.Encoding(
            "local",
            pat_str=_STRIDED_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.encoding = spark.sparkContext.broadcast(encoding)


def encode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids`, the tiktoken encoding of the full `text` without special tokens, and their count `n_tokens`.

    Long texts are encoded in segments, split only at boundaries that do not affect the tokens. Null or empty text
    yields no tokens. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    Other columns pass through unchanged, including nulls, unless an output column of the same name overwrites them.
    """
    encode_fn = partial(_encode_batch, tokenizer.encoding)
    return with_arrow_udf_columns(
        df, encode_fn, "token_ids array<int>, n_tokens long", readable()
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `decoded`, the raw bytes decoded from `token_ids`, and `packed_ids`, the ids as little-endian uint32.

    The bytes may not be valid UTF-8, since a token sequence can end mid-character. An empty array yields empty bytes.
    Both outputs are null if the array is null or contains a null or out-of-vocabulary id. Rows and other columns are
    handled as in `encode`.
    """
    return with_arrow_udf_columns(
        df,
        partial(_decode_batch, tokenizer.encoding),
        "decoded binary, packed_ids binary",
        "token_ids",
    )


def round_trip(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply `encode` then `decode`, omitting `token_ids`. Uses one Python worker per task instead of two."""
    encoding = tokenizer.encoding

    def round_trip_batch(texts: pa.Array) -> dict:
        encoded = _encode_batch(encoding, texts)
        return {
            "n_tokens": encoded["n_tokens"],
            **_decode_batch(encoding, encoded["token_ids"]),
        }

    return with_arrow_udf_columns(
        df,
        round_trip_batch,
        "n_tokens long, decoded binary, packed_ids binary",
        readable(),
    )


def encode_text(
    encoding: tiktoken.Encoding, text: str, segment_chars: int = SEGMENT_CHARS
) -> np.ndarray:
    segments = split_at_safe_boundaries(text, segment_chars)
    return np.concatenate(
        [np.array(encoding.encode_ordinary(segment), np.int32) for segment in segments]
    )


def split_at_safe_boundaries(text: str, min_chars: int) -> Iterator[str]:
    """Yield segments of `text`, each ending at the first safe token boundary after `min_chars` characters."""
    start = 0
    while boundary := SEGMENT_BOUNDARY_PATTERN.search(text, start + min_chars):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _encode_batch(encoding: Broadcast, texts: pa.Array) -> dict:
    ids = [encode_text(encoding.value, text.as_py()) for text in texts]
    return {
        "token_ids": pa.array(ids, pa.list_(pa.int32())),
        "n_tokens": pa.array(map(len, ids), pa.int64()),
    }


def _decode_batch(encoding: Broadcast, token_ids: pa.Array) -> dict:
    def decode_and_pack(ids: pa.ListScalar) -> tuple[bytes | None, bytes | None]:
        if not ids.is_valid or ids.values.null_count:
            return None, None
        id_array = ids.values.to_numpy()
        try:
            return (
                encoding.value.decode_bytes(id_array.tolist()),
                id_array.astype("<u4").tobytes(),
            )
        except (KeyError, OverflowError):
            return None, None

    decoded, packed = zip(*map(decode_and_pack, token_ids), strict=True)
    return {
        "decoded": pa.array(decoded, pa.binary()),
        "packed_ids": pa.array(packed, pa.binary()),
    }
