"""Read-only audits that compare the indexes with the source and with each other."""

from pyspark.sql import DataFrame, SparkSession

from reelsync.operators import drift
from reelsync.operators.changes import get_changes_since, map_changes_to_films
from reelsync.operators.combine import union_with_label
from reelsync.operators.documents import film_documents
from reelsync.operators.orphans import compare_id_counts, orphans
from reelsync.queries.workspace import get_default_cutoffs
from reelsync.schemas import (
    ENTITIES,
    FILM_INDEX,
    FILMS,
    GENRE,
    PERSON,
    ROLE_LISTS,
    Entity,
)
from reelsync.sources.tables import read_catalogue, read_table


def orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that are in the film index but not in the source."""
    indexed_ids = read_table(spark, data_dir, FILM_INDEX).select("id")
    return orphans(
        indexed_ids, read_table(spark, data_dir, FILMS), allow_empty_source=True
    )


def index_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact document count of each index with its source table."""
    counts_by_index = {
        entity.index_name: compare_id_counts(
            *_read_index_and_source(spark, data_dir, entity)
        )
        for entity in ENTITIES
    }
    return union_with_label("index_name", counts_by_index)


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each film in the source or index as missing, orphan, stale or current, with the fields that differ."""
    return drift.detect_drift(
        film_documents(read_catalogue(spark, data_dir)),
        read_table(spark, data_dir, FILM_INDEX),
    )


def incremental_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-sync films that an incremental run would miss because no timestamp flags them as changed."""
    catalogue = read_catalogue(spark, data_dir)
    dirty_ids = (
        map_changes_to_films(
            catalogue, get_changes_since(catalogue, get_default_cutoffs(spark))
        )
        .select("id")
        .distinct()
    )
    skipped_catalogue = catalogue.for_films(
        catalogue.films.join(dirty_ids, "id", "left_anti")
    )
    return drift.classify_drift_causes(
        film_documents(skipped_catalogue), read_table(spark, data_dir, FILM_INDEX)
    )


def member_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres, cast and crew that the next full sync would add, remove or rename in each film."""
    expected_documents = film_documents(read_catalogue(spark, data_dir))
    return drift.diff_members(
        expected_documents, read_table(spark, data_dir, FILM_INDEX)
    )


def cross_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons and genres that film documents reference but that are missing from their own index."""
    films = read_table(spark, data_dir, FILM_INDEX)
    unindexed_members = {
        dimension.index_name: drift.find_unindexed_members(
            films, list_columns, *_read_index_and_source(spark, data_dir, dimension)
        )
        for dimension, list_columns in ((PERSON, list(ROLE_LISTS)), (GENRE, ["genre"]))
    }
    return union_with_label("index_name", unindexed_members)


def _read_index_and_source(
    spark: SparkSession, data_dir: str, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, entity.index_copy), read_table(
        spark, data_dir, entity.source
    )
