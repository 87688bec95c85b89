"""Queries that build search documents and expose the intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from reelsync.functions import json_text
from reelsync.functions.names import display_name, indexed_name, stripped
from reelsync.functions.timestamps import utc_text
from reelsync.operators import documents
from reelsync.operators.feed import get_changed_ids
from reelsync.operators.fold import Relation, denormalize
from reelsync.operators.links import Links
from reelsync.operators.wide import build_wide_rows
from reelsync.schemas import (
    CHANGE_FEED,
    FILM,
    FILM_DOCUMENT_SCHEMA,
    FILMS,
    GENRE,
    GENRES,
    LONG,
    PERSON,
    PERSONS,
    ROLE_LISTS,
    TEXT,
    Table,
    struct_of,
)
from reelsync.sources.tables import read_catalogue, read_table

ORDERS = Table("orders", struct_of(o_orderkey=LONG, o_orderstatus=TEXT))
ORDER_LINES = Table(
    "lineitem",
    struct_of(l_orderkey=LONG, l_partkey=LONG, l_suppkey=LONG, l_returnflag=TEXT),
)
PARTS = Table("part", struct_of(p_partkey=LONG, p_name=TEXT))
SUPPLIERS = Table("supplier", struct_of(s_suppkey=LONG, s_name=TEXT))


def film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested search document per film, with its genres, actors, writers and directors."""
    return documents.film_documents(read_catalogue(spark, data_dir))


def genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an (id, name) document for every genre, including those with no films."""
    return documents.build_dimension_documents(
        read_table(spark, data_dir, GENRES), GENRE
    )


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an (id, name) document for every person, including those with no credits."""
    return documents.build_dimension_documents(
        read_table(spark, data_dir, PERSONS), PERSON
    )


def document_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each film document to a JSON line for indexing, and parse selected fields back from it."""
    json_df = film_documents(spark, data_dir).select(
        "id", json_text.document_json(FILM_DOCUMENT_SCHEMA).alias("document")
    )
    schema = "created STRING, modified STRING, title STRING, description STRING, actors_names ARRAY<STRING>"
    return json_df.select("*", inline(array(from_json("document", schema))))


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the TPC-H schema into one document per order, with its suppliers and its parts by return flag."""
    orders_df, order_lines_df, parts_df, suppliers_df = (
        read_table(spark, data_dir, table)
        for table in (ORDERS, ORDER_LINES, PARTS, SUPPLIERS)
    )
    suppliers_relation = Relation(
        Links.of(order_lines_df, "l_orderkey", "l_suppkey"),
        suppliers_df.toDF("id", "name"),
        "suppliers",
    )
    parts_relation = Relation(
        links=Links.of(
            order_lines_df,
            root_key="l_orderkey",
            member_key="l_partkey",
            role="l_returnflag",
        ),
        members=parts_df.select(
            col("p_partkey").alias("id"), stripped("p_name").alias("name")
        ),
        lists={"parts_a": "A", "parts_n": "N", "parts_r": "R"},
        merge_namesakes=True,
    )
    return denormalize(
        orders_df.toDF("id", "status"), [suppliers_relation, parts_relation]
    )


def film_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the catalogue into a wide table with one row per combination of film, credit and genre link."""
    return build_wide_rows(read_catalogue(spark, data_dir))


def film_wide_for_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide rows, including all links, for the films in the change feed."""
    changed_ids_df = get_changed_ids(read_table(spark, data_dir, CHANGE_FEED), FILM)
    return build_wide_rows(read_catalogue(spark, data_dir).for_films(changed_ids_df))


def filter_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows for the films in the change feed."""
    changed_ids_df = get_changed_ids(read_table(spark, data_dir, CHANGE_FEED), FILM)
    return read_table(spark, data_dir, FILMS).join(changed_ids_df, "id", "left_semi")


def film_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven film columns used in documents, ignoring any other columns in the stored table."""
    return read_table(spark, data_dir, FILMS)


def valid_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits used to build documents: actors, writers and directors with a full name."""
    catalogue = read_catalogue(spark, data_dir)
    credits_df = documents.build_credits_relation(
        catalogue.credits, documents.get_credited_names(catalogue.persons)
    ).entries()
    return credits_df.selectExpr(
        "root_id AS film_id", "role", "id AS person_id", "name"
    )


def role_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's actors, writers and directors as (id, name) arrays, deduplicated by name."""
    return film_documents(spark, data_dir).select("id", *ROLE_LISTS)


def role_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's actors, writers and directors as arrays of names for full-text search."""
    return film_documents(spark, data_dir).select(
        "id", *(f"{role_column}_names" for role_column in ROLE_LISTS)
    )


def film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's genres as an (id, name) array."""
    return film_documents(spark, data_dir).select("id", "genre")


def person_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's display name, as used in the wide table."""
    return read_table(spark, data_dir, PERSONS).select(
        "id", display_name().alias("name")
    )


def person_index_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's name as stored in the person index, along with their first and last names."""
    return read_table(spark, data_dir, PERSONS).select(
        "id", "first_name", "last_name", indexed_name().alias("name")
    )


def strip_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's name as used in film documents, with leading and trailing whitespace trimmed."""
    return documents.get_credited_names(read_table(spark, data_dir, PERSONS))


def timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each film's timestamps as the UTC strings used in its document."""
    films_df = read_table(spark, data_dir, FILMS)
    return films_df.select(
        "id",
        utc_text("created").alias("created"),
        utc_text("modified").alias("modified"),
    )
