"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts get fingerprints that differ in few bits.

Texts are scanned once. Matching then runs on distinct fingerprints, so exact duplicates add nothing to its cost.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from reelsync.llm.batches import readable, with_arrow_udf_columns
from reelsync.llm.byte_index import find_hamming_edges
from reelsync.llm.corpus import select_rows_by_key, row_key
from reelsync.operators.components import find_component_leaders
from reelsync.operators.skew import salted_join
from reelsync.sources.scratch import Scratch, materialise


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match if their 64-bit word-shingle fingerprints differ in at most `max_distance` bits.

    `shard_rows` is the maximum number of fingerprints indexed together. Matching is exact regardless of its value, with
    no false positives or false negatives.
    """

    max_distance: int = 4
    shingle_words: int = 4
    seed: int = 42
    shard_rows: int = 16_384

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes, duplicates included, as a signed integer."""
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, zip(*shifted_words)),
                repeat(self.seed),
            ),
            "<u8",
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
        )


def with_simhash(docs: DataFrame, config: SimHashConfig = SimHashConfig()) -> DataFrame:
    """Add the 64-bit `fingerprint` of the full `text`.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than a shingle forms a single
    shingle, and a text that is null or has no words gets fingerprint zero. Rows are processed independently, so
    duplicate rows are preserved and empty input gives empty output. Other columns pass through unchanged, but an
    existing `fingerprint` column is overwritten.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": pa.array(
                [config.fingerprint(text.as_py()) for text in texts], pa.int64()
            )
        }

    return with_arrow_udf_columns(
        docs, compute_fingerprints, "fingerprint long", readable().cast("binary")
    )


def find_simhash_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, kept) for every row.

    `component_id` is the smallest id in the row's connected component, and is null only if all of those ids are null.
    Each row is fingerprinted from its own text as in `with_simhash`, so duplicate rows get the same result and all
    texts without words match each other. Other columns are ignored regardless of name, and empty input gives empty
    output.
    """
    return _mark_duplicates(docs, config).select(
        "row.doc_id", "fingerprint", "component_id", "kept"
    )


def drop_simhash_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return one copy of each row that `find_simhash_duplicates` marks as kept, with all its columns."""
    return select_rows_by_key(docs, _mark_duplicates(docs, config).filter("kept"))


def _mark_duplicates(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprinted = materialise(
        with_simhash(docs.select(row_key().alias("row"), "text"), config).drop("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        unique_fingerprints = scratch.keep(
            fingerprinted.groupBy("fingerprint").agg(
                F.min("row.doc_id").alias("first_id")
            )
        )
        edges = find_hamming_edges(
            unique_fingerprints, config.max_distance, config.shard_rows, scratch
        )
        with_leaders = unique_fingerprints.join(
            find_component_leaders(edges, scratch).toDF("fingerprint", "leader"),
            "fingerprint",
            "left",
        )
        members = materialise(
            with_leaders.withColumn("leader", coalesce("leader", "fingerprint"))
        )
    component_ids = members.groupBy("leader").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = salted_join(
        fingerprinted, salted_join(members, component_ids, "leader"), "fingerprint"
    )
    return labelled.withColumn(
        "kept", col("row.doc_id").eqNullSafe(col("component_id"))
    )
