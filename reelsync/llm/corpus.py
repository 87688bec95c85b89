"""Corpus table schemas and helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from reelsync.operators.skew import top_n_per_group
from reelsync.schemas import INT, LONG, TEXT, Table, struct_of

DOCUMENTS = Table(
    "documents", struct_of(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
)
LABELS = Table("labels", struct_of(doc_id=LONG, quality=INT, toxic=INT))
CONVERSATIONS = Table(
    "conversations", struct_of(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
)

# Broadcasting this many short keys takes about 50 MB.
MAX_BROADCAST_KEYS = 500_000


def is_holdout() -> Column:
    """Return whether the row is in the 25% of `doc_id`s held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def row_key() -> Column:
    """Build a composite key of id and text hash, so different texts with null or duplicate ids stay distinct."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a materialised table of fixed-width keys is small enough to broadcast and avoid shuffling texts."""
    return keys.count() <= MAX_BROADCAST_KEYS


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `row_key` in the `row` column of `keys_df`.

    Rows with the same id and text are deduplicated by keeping the one whose other columns sort first as JSON.
    """
    key_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "place")
    non_text_cols = [
        "`{}`".format(name.replace("`", "``"))
        for name in docs.columns
        if name != "text"
    ]
    order_by = [to_json(struct(*non_text_cols)), isnull("text")]
    # Match the join key types exactly so the join needs no cast and reuses the window's shuffle.
    keyed_df = docs.withColumn(key_col, row_key().cast(keys_df.schema["row"].dataType))
    deduped_df = top_n_per_group(keyed_df, [key_col], order_by, 1, rank_col)
    return deduped_df.join(
        keys_df.select(col("row").alias(key_col)).distinct(), key_col, "left_semi"
    ).drop(key_col, rank_col)
