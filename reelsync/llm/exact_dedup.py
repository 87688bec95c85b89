"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition becomes one sorted run of digests. Every round merges groups of `fan_in` runs, as in a k-nomial
reduction tree, leaving one entry per text with the id to keep and the row count. Each merged run is range-partitioned
by digest across its group's partitions instead of being sent to one of them, so the root has the same parallelism as
the leaves. After the first round, a task receives a text at most `fan_in` times, however many duplicates it has.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    floor,
    isnotnull,
    least,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from reelsync.llm.corpus import (
    is_broadcastable,
    select_rows_by_key,
    row_key,
    text_or_empty,
)
from reelsync.operators.skew import salted_join
from reelsync.sources.scratch import materialise

Keep = Literal["smallest", "largest"]
FAN_IN = 4

# To guard against collisions, entries with the same digest merge only if two independent checks also match:
# the byte length and a secondary hash (`witness`).
_CONTENT_KEY = ["digest", "bytes", "witness"]


class DigestCollision(RuntimeError):
    """Raised when different texts have the same digest, byte length and secondary hash."""


def find_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Group byte-identical texts and return (doc_id, keep_id, group_size, kept, digest) for every row.

    `keep_id` is the group's smallest or largest id, and `digest` is the binary SHA-256 of the full text. Null text is
    treated as empty. Duplicate rows are each counted and get the same result. A null id is chosen only if the group has
    no non-null id. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    return _mark_duplicates(docs, keep, fan_in).select(
        "row.doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Return exactly one full row per text, as chosen by `find_exact_duplicates`, even if the input has duplicate rows."""
    return select_rows_by_key(docs, _mark_duplicates(docs, keep, fan_in).filter("kept"))


def merge_runs(
    runs_df: DataFrame, num_partitions: int, keep: Keep, fan_in: int
) -> DataFrame:
    """Merge sorted runs into one, with one entry per distinct text.

    The `holder` column is the partition id of each run and must be less than `num_partitions`.
    """
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    digest_fraction = (
        conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long") / 2**32
    )
    group_width = 1
    while group_width == 1 or group_width < num_partitions:
        group_width *= fan_in
        group_start = col("holder") - col("holder") % group_width
        target_partition = group_start + floor(
            digest_fraction * least(lit(group_width), num_partitions - group_start)
        )
        shuffled_df = runs_df.withColumn(
            "holder", target_partition.cast("int")
        ).repartitionById(num_partitions, "holder")
        # Spark uses sort-based aggregation for structs, so each level merges in digest order and emits a sorted run.
        runs_df = shuffled_df.groupBy("holder", *_CONTENT_KEY).agg(
            agg_func(when(isnotnull("keep_id"), struct("keep_id")))["keep_id"].alias(
                "keep_id"
            ),
            F.sum("group_size").alias("group_size"),
        )
    return runs_df.drop("holder")


def _mark_duplicates(docs: DataFrame, keep: Keep, fan_in: int) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    digests_df = docs.select(
        row_key().alias("row"),
        *_content_key_columns(text_or_empty()),
        spark_partition_id().alias("holder"),
    )
    leaves_df = materialise(digests_df.sortWithinPartitions("digest"))
    num_partitions = (leaves_df.agg(F.max("holder")).first()[0] or 0) + 1
    runs_df = leaves_df.withColumns(
        {"keep_id": col("row.doc_id"), "group_size": lit(1).cast("long")}
    ).drop("row")
    merged_df = materialise(merge_runs(runs_df, num_partitions, keep, fan_in))
    _check_digest_collisions(docs, merged_df.filter("group_size > 1").select("witness"))
    return salted_join(leaves_df, merged_df, _CONTENT_KEY).withColumn(
        "kept", col("row.doc_id").eqNullSafe(col("keep_id"))
    )


def _content_key_columns(text: Column) -> list[Column]:
    digest = unhex(sha2(text, 256))
    byte_length = octet_length(text)
    secondary_hash = xxhash64(text)
    return [
        column.alias(name)
        for column, name in zip(
            (digest, byte_length, secondary_hash), _CONTENT_KEY, strict=True
        )
    ]


def _check_digest_collisions(docs: DataFrame, duplicate_hashes_df: DataFrame) -> None:
    """Raise `DigestCollision` if a duplicate group contains different texts. Each task shuffles a text only once."""
    texts_df = docs.select(
        text_or_empty().alias("text"), _content_key_columns(text_or_empty())[-1]
    )
    if is_broadcastable(duplicate_hashes_df):
        texts_df = texts_df.join(broadcast(duplicate_hashes_df), "witness", "left_semi")
    counts_df = (
        texts_df.select("text")
        .distinct()
        .groupBy(*_content_key_columns(col("text")))
        .count()
    )
    if collision := counts_df.filter("count > 1").first():
        raise DigestCollision(
            f"{collision['count']} different texts have the digest {collision['digest'].hex()}."
        )
