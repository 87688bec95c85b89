"""Near-duplicate detection using MinHash with sequential Bayesian verification.

Documents with identical shingle sets are collapsed into one node. LSH banding generates candidates (`near_candidates`),
a sequential test prunes those unlikely to reach the threshold (`minhash`), and the rest are verified against their full
shingle sets (`near_links`). Texts are only compared for candidates that pass pruning.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from reelsync.llm.batches import readable, with_arrow_udf_columns
from reelsync.llm.corpus import is_broadcastable, select_rows_by_key, row_key
from reelsync.llm.minhash import SKETCH_SCHEMA, CandidateFilter, Sketches, sketch
from reelsync.llm.near_candidates import find_candidate_groups
from reelsync.llm.near_links import CandidateVerifier
from reelsync.operators.skew import HotKeys, salted_join
from reelsync.sources.scratch import Scratch, materialise


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for linking documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    There are no false positives. The false negative rate is about `miss_probability` exactly at the threshold, and far
    lower for more similar pairs. Each task compares at most two blocks of about `block_rows` texts or `block_bytes`
    bytes; block sizes do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    block_rows: int = 1024
    block_bytes: int = 4 << 20


def find_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) per row, labeling each connected component by its smallest ID.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle becomes a single
    shingle. Null texts and texts without words have no shingles and are never linked. Each row is evaluated on its own
    full text, so duplicate rows get the same result. `component_id` is null only if all IDs in the component are null.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    return _mark_duplicates(docs, config).select(
        "row.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, deduplicated and with all their columns."""
    return select_rows_by_key(docs, _mark_duplicates(docs, config).filter("kept"))


def _mark_duplicates(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    candidate_filter = CandidateFilter(config.threshold, config.miss_probability)
    shingle_size = config.shingle_words
    texts = docs.select(row_key().alias("row"), readable().alias("text"))
    with_sketches = with_arrow_udf_columns(
        texts,
        lambda batch: sketch(batch, shingle_size, candidate_filter),
        SKETCH_SCHEMA,
        "text",
    )
    block_fraction = greatest(
        octet_length("text") / config.block_bytes, lit(1 / config.block_rows)
    )
    sketches = materialise(
        with_sketches.withColumn("load", block_fraction).drop("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        shingle_sets = scratch.keep(_deduplicate_shingle_sets(sketches))
        groups = scratch.keep(
            find_candidate_groups(
                shingle_sets, candidate_filter, config.block_rows, scratch
            )
        )
        candidates = scratch.keep(
            shingle_sets.drop("buckets").join(groups.select("node").distinct(), "node")
        )
        if not is_broadcastable(candidates):
            # Texts are fetched up to three times, possibly without a broadcast. Prefilter to shuffle the corpus only once.
            texts = scratch.keep(
                salted_join(
                    texts, candidates.select("row"), "row", hot=HotKeys(sketches, "row")
                )
            )
        verifier = CandidateVerifier(
            candidates,
            texts,
            candidate_filter,
            shingle_size,
            config.block_rows,
            scratch,
        )
        joined = shingle_sets.join(verifier.components(groups), "node", "left")
        members = materialise(
            joined.selectExpr(
                "set_digest", "first_id", "coalesce(component, node) AS component"
            )
        )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    set_labels = salted_join(members, component_ids, "component").select(
        "set_digest", "component_id"
    )
    labeled = salted_join(
        sketches.select("row", "n_shingles", "set_digest"),
        set_labels,
        "set_digest",
        "left",
    )
    labeled = labeled.withColumn("component_id", coalesce("component_id", "row.doc_id"))
    return labeled.withColumn("kept", col("row.doc_id").eqNullSafe(col("component_id")))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return a node ID and a representative row per distinct non-empty set. IDs are only stable once materialized."""
    grouped = sketches.filter("n_shingles > 0").groupBy("set_digest")
    representative = F.min(struct("row", "load", *Sketches._fields, "buckets")).alias(
        "first"
    )
    distinct_sets = grouped.agg(representative, F.min("row.doc_id").alias("first_id"))
    return distinct_sets.select(
        monotonically_increasing_id().alias("node"), "set_digest", "first_id", "first.*"
    )
