"""Approximate queries for sync planning, and model predictions for missing film fields."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from reelsync.operators import sketches
from reelsync.operators.bulk_log import explode_request_actions
from reelsync.operators.combine import union_with_label
from reelsync.operators.enrichment import valid_rating
from reelsync.operators.genre_model import suggest_genres, train_genre_model
from reelsync.operators.rating_model import estimate_ratings
from reelsync.schemas import BULK_CALLS, CHANGE_FEED, DIMENSIONS, FILM, PERSON
from reelsync.sources.tables import read_catalogue, read_table

# Models are trained on films created before this timestamp.
DEFAULT_TRAINING_END = datetime(2023, 1, 1, tzinfo=UTC)


def approx_rebuild_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct films affected per day, to help choose between incremental and full runs."""
    return sketches.estimate_rebuild_load(
        read_table(spark, data_dir, CHANGE_FEED), read_catalogue(spark, data_dir)
    )


def approx_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the document size distribution per index, for sizing bulk requests."""
    return sketches.estimate_document_sizes(
        explode_request_actions(read_table(spark, data_dir, BULK_CALLS))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: persons and genres with so many links that a single change would overload the sync."""
    catalogue = read_catalogue(spark, data_dir)
    hot_keys_by_entity = {
        dimension.name: sketches.find_frequent_members(catalogue.links(dimension))
        for dimension in DIMENSIONS
    }
    return union_with_label("entity", hot_keys_by_entity)


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply find deleted films and persons that are still indexed, with few misses and no false positives."""
    orphans_by_index = {
        entity.index_name: sketches.find_approx_orphans(
            read_table(spark, data_dir, entity.index_copy),
            read_table(spark, data_dir, entity.source),
        )
        for entity in (FILM, PERSON)
    }
    return union_with_label("index_name", orphans_by_index)


def genre_suggestions(
    spark: SparkSession, data_dir: str, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Train a text model on films created before `training_end` and suggest three genres for each remaining film."""
    catalogue = read_catalogue(spark, data_dir)
    is_training_row = _created_before(training_end)
    model = train_genre_model(
        catalogue.films.filter(is_training_row), catalogue.genre_links, catalogue.genres
    )
    return suggest_genres(catalogue.films.filter(~is_training_row), model)


def rating_estimates(
    spark: SparkSession, data_dir: str, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Train on older films and return predicted ratings for newer or unrated films, alongside any actual rating."""
    catalogue = read_catalogue(spark, data_dir)
    known_rating = when(_created_before(training_end), valid_rating()).alias(
        "known_rating"
    )
    films_df = catalogue.films.select("id", "type", known_rating)
    estimates_df = estimate_ratings(films_df, catalogue.genre_links, catalogue.credits)
    return catalogue.films.select("id", valid_rating().alias("rating")).join(
        estimates_df, "id"
    )


def _created_before(cutoff: datetime) -> Column:
    return isnotnull("created") & (col("created") < lit(cutoff))
