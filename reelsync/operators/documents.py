"""Build search documents from the film catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, first, lit, posexplode

from reelsync.catalogue import Catalogue
from reelsync.functions.names import display_name, indexed_name, stripped
from reelsync.operators.combine import union_with_label
from reelsync.operators.fold import (
    Relation,
    collect_entries,
    denormalize,
    build_member_lists,
    deduplicate_by_name,
)
from reelsync.operators.links import Links
from reelsync.schemas import (
    FILM,
    FILM_DOCUMENT_SCHEMA,
    FILMS,
    PERSON,
    ROLE_LISTS,
    Entity,
)


def build_credits_relation(credits: Links, names: DataFrame) -> Relation:
    """Build the `Relation` for credits. `names` is the (id, name) output of `get_credited_names`."""
    return Relation(credits, names, ROLE_LISTS, merge_namesakes=True)


def get_credited_names(persons: DataFrame) -> DataFrame:
    """Return each person's (id, name) as shown in film documents. `name` is null if either part of it is missing."""
    return persons.select("id", stripped(display_name()).alias("name"))


def film_documents(catalogue: Catalogue) -> DataFrame:
    """Build one nested document per film with its own columns, genres, actors, writers and directors."""
    names = get_credited_names(catalogue.persons)
    return _build_film_documents(
        catalogue.films,
        catalogue.credits,
        names,
        catalogue.genre_links,
        catalogue.genres,
    )


def _build_film_documents(
    films: DataFrame,
    credits: Links,
    names: DataFrame,
    genre_links: Links,
    genres: DataFrame,
) -> DataFrame:
    return _with_name_lists(
        denormalize(
            films,
            [
                build_credits_relation(credits, names),
                Relation(genre_links, genres, "genre"),
            ],
        )
    )


def _with_name_lists(documents: DataFrame) -> DataFrame:
    name_lists = {
        f"{list_name}_names": col(f"{list_name}.name") for list_name in ROLE_LISTS
    }
    return documents.withColumns(name_lists).select(FILM_DOCUMENT_SCHEMA.names)


def build_dimension_documents(df: DataFrame, dimension: Entity) -> DataFrame:
    """Build (id, name) documents for persons or genres."""
    return df.select(
        "id", indexed_name().alias("name") if dimension == PERSON else "name"
    )


def build_documents(catalogue: Catalogue, entity: Entity) -> DataFrame:
    """Build the documents that the entity's index should contain."""
    return (
        film_documents(catalogue)
        if entity == FILM
        else build_dimension_documents(catalogue.rows(entity), entity)
    )


def build_documents_from_wide_rows(wide_rows: DataFrame) -> DataFrame:
    """Build film documents from a flat, pre-joined catalogue, such as a database view or a legacy extract.

    Requires one scan and one shuffle. Film-level columns only need to be populated in one of the film's rows.
    """
    genre_list = {"genre": "genre"}
    aggregated = (
        wide_rows.withColumn("person_name", stripped("person_name"))
        .groupBy("id")
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in FILMS.schema.names
                if name != "id"
            ),
            collect_entries(
                ROLE_LISTS, col("role"), col("person_id"), col("person_name")
            ).alias("persons"),
            collect_entries(
                genre_list, lit("genre"), col("genre_id"), col("genre")
            ).alias("genres"),
        )
    )
    deduplicated = aggregated.withColumn("persons", deduplicate_by_name("persons"))
    list_columns = *build_member_lists("persons", ROLE_LISTS), *build_member_lists(
        "genres", genre_list
    )
    return _with_name_lists(deduplicated.select(*FILMS.schema.names, *list_columns))


def explode_links(index: DataFrame) -> DataFrame:
    """Return one (film_id, kind, entry_no, member_id, name) row per list entry, where `kind` is 'genre' or a role."""
    entries_by_kind = {
        kind: index.select(
            col("id").alias("film_id"), posexplode(list_name).alias("position", "entry")
        )
        for list_name, kind in {"genre": "genre", **ROLE_LISTS}.items()
    }
    return union_with_label("kind", entries_by_kind).selectExpr(
        "film_id",
        "kind",
        "position + 1 AS entry_no",
        "entry.id AS member_id",
        "entry.name",
    )


def with_current_members(
    index: DataFrame, persons: DataFrame, genres: DataFrame
) -> DataFrame:
    """Refresh member names and drop deleted members in indexed films, using the documents' own lists as links."""
    links = explode_links(index)
    return _build_film_documents(
        films=index.select(FILMS.schema.names),
        credits=Links.of(
            links.filter("kind != 'genre'"), "film_id", "member_id", "kind"
        ),
        names=get_credited_names(persons),
        genre_links=Links.of(links.filter("kind = 'genre'"), "film_id", "member_id"),
        genres=genres,
    )


def count_entries(*list_names: str) -> Column:
    """Return the total size of the given list columns, treating null lists as empty."""
    return expr(
        " + ".join(f"coalesce(array_size({name}.id), 0)" for name in list_names)
    )
