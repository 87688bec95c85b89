"""Build bulk actions as (action, index_name, id, document_line) rows, for request files or the search service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reelsync.catalogue import Catalogue
from reelsync.functions.json_text import document_json
from reelsync.operators.combine import union_all
from reelsync.operators.documents import build_documents
from reelsync.schemas import ENTITIES


def build_upsert_actions(documents: DataFrame, index_name: str) -> DataFrame:
    return _build_actions(
        documents, "index", index_name, document_json(documents.schema)
    )


def build_delete_actions(ids: DataFrame, index_name: str) -> DataFrame:
    return _build_actions(ids, "delete", index_name, lit(None).cast("string"))


def build_catalogue_upserts(catalogue: Catalogue) -> DataFrame:
    """Build upsert actions for every film, person and genre document."""
    return union_all(
        build_upsert_actions(build_documents(catalogue, entity), entity.index_name)
        for entity in ENTITIES
    )


def _build_actions(
    df: DataFrame, action: str, index_name: str, document_line: Column
) -> DataFrame:
    return df.select(
        lit(action).alias("action"),
        lit(index_name).alias("index_name"),
        col("id").cast("string").alias("id"),
        document_line.alias("document_line"),
    )
