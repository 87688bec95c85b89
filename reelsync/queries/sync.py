"""Batch queries that load and sync the search indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reelsync.operators.combine import union_with_label, union_all
from reelsync.operators.documents import count_entries, build_dimension_documents
from reelsync.operators.upserts import classify_upserts_by_name
from reelsync.plans.backfill import backfill
from reelsync.plans.catch_up import catch_up
from reelsync.plans.change_extract import sync_changes
from reelsync.plans.sync import refresh_dimension, sync_edits, sync_indexes
from reelsync.queries.workspace import Workspace, get_default_cutoffs
from reelsync.schemas import DIMENSIONS, FILM, GENRE, MEMBER_LISTS, PERSON, Entity
from reelsync.sources.tables import checked_table


def sync_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every film, refresh the dimension indexes, save the watermarks and return the film index."""
    return _run_sync(spark, data_dir, incremental=False).read_index(FILM)


def sync_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the films changed directly or through a person or genre, and return the film index."""
    return _run_sync(spark, data_dir, incremental=True).read_index(FILM)


def sync_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync from an incremental extract and return the upserted films with their extracted link counts."""
    workspace = Workspace(spark)
    workspace.take_over(data_dir)
    extract = sync_changes(
        spark, data_dir, workspace.output, workspace.index_dir, workspace.state_dir
    )
    links = union_all(extract.links(dimension).rows for dimension in DIMENSIONS)
    link_counts = links.groupBy(col("root_id").alias("id")).agg(
        count("*").alias("link_rows")
    )
    upserted_films = workspace.read_index(FILM).join(extract.films, "id", "left_semi")
    return upserted_films.join(link_counts, "id", "left").fillna({"link_rows": 0})


def synced_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync starting from the index copies and summarise every document in all three indexes."""
    return _summarise_indexes(_run_sync(spark, data_dir, incremental=False))


def sync_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, with no existing watermarks or indexes, and summarise every document written."""
    workspace = Workspace(spark)
    sync_indexes(
        spark, data_dir, workspace.index_dir, workspace.state_dir, incremental=True
    )
    return _summarise_indexes(workspace)


def _run_sync(spark: SparkSession, data_dir: str, incremental: bool) -> Workspace:
    workspace = Workspace(spark)
    workspace.take_over(data_dir)
    sync_indexes(
        spark,
        data_dir,
        workspace.index_dir,
        workspace.state_dir,
        incremental=incremental,
    )
    return workspace


def _summarise_indexes(workspace: Workspace) -> DataFrame:
    films = workspace.read_index(FILM)
    entry_count = count_entries(*MEMBER_LISTS).alias("entries")
    summaries = {
        FILM.index_name: films.select("id", col("title").alias("label"), entry_count)
    }
    for dimension in DIMENSIONS:
        documents = workspace.read_index(dimension)
        summaries[dimension.index_name] = documents.selectExpr(
            "id", "name AS label", "0 AS entries"
        )
    return union_with_label("index_name", summaries)


def sync_film_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and edited films into the film index, and return the documents written."""
    return _run_edit_sync(spark, data_dir, FILM)


def sync_person_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate person edits to every film that credits those persons, and return the documents written."""
    return _run_edit_sync(spark, data_dir, PERSON)


def sync_genre_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate genre edits to every film in those genres, and return the documents written."""
    return _run_edit_sync(spark, data_dir, GENRE)


def _run_edit_sync(spark: SparkSession, data_dir: str, edited: Entity) -> DataFrame:
    workspace = Workspace(spark)
    workspace.adopt(data_dir, FILM)
    return sync_edits(
        spark, data_dir, workspace.index_dir, get_default_cutoffs(spark), [edited]
    )


def sync_person_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the person index and return it with each document's upsert outcome."""
    return _run_dimension_refresh(spark, data_dir, PERSON)


def sync_genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the genre index and return it with each document's upsert outcome."""
    return _run_dimension_refresh(spark, data_dir, GENRE)


def _run_dimension_refresh(
    spark: SparkSession, data_dir: str, dimension: Entity
) -> DataFrame:
    index = Workspace(spark).adopt(data_dir, dimension)
    source_df = checked_table(spark, data_dir, dimension.source)
    outcomes = classify_upserts_by_name(
        build_dimension_documents(source_df, dimension), index.read()
    )
    refresh_dimension(index, source_df, dimension)
    return index.read().join(outcomes, "id")


def sync_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog in one run per day of changes, and return metrics for each run."""
    workspace = Workspace(spark)
    workspace.take_over(data_dir)
    return catch_up(spark, data_dir, workspace.index_dir, workspace.state_dir)


def index_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the film index to a new location, partitioned by month, and return the manifest."""
    workspace = Workspace(spark)
    return backfill(
        spark, data_dir, workspace.output, workspace.index_dir, workspace.state_dir
    )
