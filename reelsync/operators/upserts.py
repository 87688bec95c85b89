"""Classification of the outcomes of upserting documents into an index. Both inputs have one row per `id`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from reelsync.operators.combine import with_exists_flag


def classify_upserts(ids: DataFrame, index: DataFrame) -> DataFrame:
    """Return (id, outcome) for each id: 'replaced' if it is already in the index, otherwise 'inserted'."""
    flagged = with_exists_flag(ids.select("id"), "id", index, "indexed")
    return flagged.select(
        "id", when(col("indexed"), "replaced").otherwise("inserted").alias("outcome")
    )


def filter_new_or_renamed(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Return the (id, name) documents that are missing from the index or indexed under a different name."""
    existing = index.selectExpr("id AS indexed_id", "name AS indexed_name")
    return documents.join(
        existing, expr("id = indexed_id AND name <=> indexed_name"), "left_anti"
    )


def classify_upserts_by_name(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Return (id, outcome) for (id, name) documents: 'inserted', 'unchanged', 'replaced', or 'kept' if only in the index."""
    outcome = (
        when(isnull("indexed"), "inserted")
        .when(isnull("offered"), "kept")
        .when(expr("offered.name <=> indexed.name"), "unchanged")
        .otherwise("replaced")
    )
    return _full_join_with_index(documents, index, "name").select(
        "id", outcome.alias("outcome")
    )


def classify_upserts_by_version(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Return (id, outcome) using `modified` as the version: 'inserted', 'replaced' or 'kept'.

    An equal version counts as 'replaced', because editing a link or a name changes a document without updating `modified`.
    """
    is_same_or_newer = expr(
        "offered.modified >= coalesce(indexed.modified, offered.modified)"
    )
    outcome = (
        when(isnull("indexed"), "inserted")
        .when(is_same_or_newer, "replaced")
        .otherwise("kept")
    )
    return _full_join_with_index(documents, index, "modified").select(
        "id", outcome.alias("outcome")
    )


def _full_join_with_index(
    documents: DataFrame, index: DataFrame, column: str
) -> DataFrame:
    incoming = documents.select("id", struct(column).alias("offered"))
    return incoming.join(
        index.select("id", struct(column).alias("indexed")), "id", "full"
    )
