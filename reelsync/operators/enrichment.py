"""Enrich search documents with filmographies and genre profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    sort_array,
    struct,
    when,
)

from reelsync.catalogue import Catalogue
from reelsync.operators.documents import build_dimension_documents
from reelsync.operators.skew import top_n_per_group
from reelsync.schemas import GENRE, PERSON, ROLES

MIN_RATING, MAX_RATING = 0.0, 10.0

_ROLE_COUNTS = {"acted": "actor", "wrote": "writer", "directed": "director"}


def valid_rating() -> Column:
    """Return the film's rating, or null if it is out of range."""
    return when(col("rating").between(MIN_RATING, MAX_RATING), col("rating"))


def build_filmographies(catalogue: Catalogue, top_n: int = 10) -> DataFrame:
    """Return every person with their per-role and total film counts and their `top_n` newest films."""
    role_flags = [
        bool_or(col("role") == role).alias(name) for name, role in _ROLE_COUNTS.items()
    ]
    pairs = catalogue.credits.in_roles(*ROLES).pairs(*role_flags)
    films = pairs.join_roots(
        catalogue.films.select("id", "title", "created")
    ).rows.withColumnRenamed("member_id", "id")
    role_counts = [count_if(name).alias(name) for name in _ROLE_COUNTS]
    counts = films.groupBy("id").agg(*role_counts, count("*").alias("films"))
    newest_films = _collect_top_films(
        films, desc_nulls_last("created"), top_n, "newest_films"
    )
    persons = (
        build_dimension_documents(catalogue.persons, PERSON)
        .join(counts, "id", "left")
        .join(newest_films, "id", "left")
    )
    return persons.fillna(0, [*_ROLE_COUNTS, "films"]).withColumn(
        "newest_films", coalesce("newest_films", array())
    )


def build_genre_profiles(catalogue: Catalogue, top_n: int = 10) -> DataFrame:
    """Return every genre with its film counts, mean rating and `top_n` highest-rated films."""
    ratings = catalogue.films.select("id", "title", valid_rating().alias("rating"))
    films = (
        catalogue.genre_links.pairs()
        .join_roots(ratings)
        .rows.withColumnRenamed("member_id", "id")
    )
    stats = films.groupBy("id").agg(
        count("*").alias("films"),
        count("rating").alias("rated_films"),
        avg("rating").alias("mean_rating"),
    )
    best_films = _collect_top_films(
        films.filter("rating IS NOT NULL"), desc("rating"), top_n, "best_films"
    )
    genres = (
        build_dimension_documents(catalogue.genres, GENRE)
        .join(stats, "id", "left")
        .join(best_films, "id", "left")
    )
    return genres.fillna(0, ["films", "rated_films"]).withColumn(
        "best_films", coalesce("best_films", array())
    )


def _collect_top_films(
    films: DataFrame, order_by: Column, top_n: int, output_column: str
) -> DataFrame:
    """Collect the first `top_n` films per `id` into an ordered array of (id, title) structs."""
    top_films = top_n_per_group(films, ["id"], [order_by, "root_id"], top_n)
    entry = struct("place", struct(col("root_id").alias("id"), "title").alias("film"))
    return top_films.groupBy("id").agg(
        sort_array(collect_list(entry))["film"].alias(output_column)
    )
