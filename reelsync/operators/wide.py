"""Denormalize the catalogue into a single flat table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelsync.catalogue import Catalogue
from reelsync.functions.names import display_name
from reelsync.operators.links import Links
from reelsync.schemas import WIDE_ROW_SCHEMA


def build_wide_rows(catalogue: Catalogue) -> DataFrame:
    """Return one row per combination of film, credit and genre link.

    Films without credits or genre links are kept with nulls in those columns, as are links to an unknown person or
    genre. Names are joined to the links first, so the full credit-by-genre product is never shuffled.
    """
    persons, genres = _members(catalogue)
    with_genres = _join_links(catalogue.films, catalogue.genre_links, genres).drop(
        "role"
    )
    wide_rows = _join_links(with_genres, catalogue.credits, persons)
    return wide_rows.select(WIDE_ROW_SCHEMA.names)


def build_stacked_rows(catalogue: Catalogue, label: Column) -> DataFrame:
    """Return the columns of `build_wide_rows` as a union of film rows and link rows instead of their product.

    Every row also includes its film's `label`, an expression over the film's columns.
    """
    stacked_rows = catalogue.films.select("*", label)
    film_labels = catalogue.films.select("id", label)
    for links, members in zip(
        (catalogue.credits, catalogue.genre_links), _members(catalogue), strict=True
    ):
        link_rows = (
            links.join_members(members).join_roots(film_labels).rows.drop("member_id")
        )
        stacked_rows = stacked_rows.unionByName(
            link_rows.withColumnRenamed("root_id", "id"), allowMissingColumns=True
        )
    return stacked_rows


def _members(catalogue: Catalogue) -> tuple[DataFrame, DataFrame]:
    persons = catalogue.persons.select(
        "id", col("id").alias("person_id"), display_name().alias("person_name")
    )
    return persons, catalogue.genres.selectExpr("id", "id AS genre_id", "name AS genre")


def _join_links(films: DataFrame, links: Links, members: DataFrame) -> DataFrame:
    joined = links.join_members(members, "left").join_roots(films, "right")
    return joined.rows.drop("member_id").withColumnRenamed("root_id", "id")
