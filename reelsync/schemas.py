"""Table schemas and the mapping from source tables to search indexes."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    name: str
    schema: StructType


# Catalogue source tables.
FILMS = Table(
    "movies_filmwork",
    struct_of(
        id=TEXT,
        title=TEXT,
        description=TEXT,
        rating=DOUBLE,
        type=TEXT,
        created=TIMESTAMP,
        modified=TIMESTAMP,
    ),
)
PERSONS = Table(
    "movies_person",
    struct_of(id=TEXT, first_name=TEXT, last_name=TEXT, modified=TIMESTAMP),
)
GENRES = Table("movies_genre", struct_of(id=TEXT, name=TEXT, modified=TIMESTAMP))
CREDITS = Table(
    "movies_personfilmwork", struct_of(film_work_id=TEXT, person_id=TEXT, role=TEXT)
)
GENRE_LINKS = Table("movies_genrefilmwork", struct_of(film_work_id=TEXT, genre_id=TEXT))
CATALOGUE_TABLES = (FILMS, PERSONS, GENRES, CREDITS, GENRE_LINKS)
# Lookup key columns for each table.
KEY_COLUMNS = {
    FILMS: ("id",),
    PERSONS: ("id",),
    GENRES: ("id",),
    CREDITS: ("film_work_id", "person_id"),
    GENRE_LINKS: ("film_work_id", "genre_id"),
}

# Denormalised join of the catalogue tables.
WIDE_ROW_SCHEMA = StructType(
    [
        *FILMS.schema,
        *struct_of(
            person_id=TEXT, person_name=TEXT, role=TEXT, genre_id=TEXT, genre=TEXT
        ),
    ]
)

# Maps each person array in a film document to the credit role that populates it.
ROLE_LISTS = {"actors": "actor", "writers": "writer", "directors": "director"}
ROLES = tuple(ROLE_LISTS.values())
MEMBER_LISTS = ("genre", *ROLE_LISTS)

# Search document schemas.
NAMED_DOCUMENT_SCHEMA = struct_of(id=TEXT, name=TEXT)
FILM_LISTS_SCHEMA = struct_of(
    genre=ArrayType(NAMED_DOCUMENT_SCHEMA),
    actors_names=ArrayType(TEXT),
    actors=ArrayType(NAMED_DOCUMENT_SCHEMA),
    writers_names=ArrayType(TEXT),
    writers=ArrayType(NAMED_DOCUMENT_SCHEMA),
    directors=ArrayType(NAMED_DOCUMENT_SCHEMA),
    directors_names=ArrayType(TEXT),
)
FILM_DOCUMENT_SCHEMA = StructType([*FILMS.schema, *FILM_LISTS_SCHEMA])

# Copies of the search indexes.
FILM_INDEX = Table("film_index", FILM_DOCUMENT_SCHEMA)
PERSON_INDEX = Table("person_index", NAMED_DOCUMENT_SCHEMA)
GENRE_INDEX = Table("genre_index", NAMED_DOCUMENT_SCHEMA)

# Log tables: change events, bulk requests with their responses, and fetched search result pages.
CHANGE_FEED = Table(
    "change_feed",
    struct_of(
        change_id=LONG,
        entity=TEXT,
        row_id=TEXT,
        op=TEXT,
        changed_at=TIMESTAMP,
        logged_at=TIMESTAMP,
        prior_modified=TEXT,
    ),
)
BULK_CALLS = Table(
    "bulk_calls",
    struct_of(
        call_id=LONG,
        sent_at=TIMESTAMP,
        request_body=TEXT,
        http_status=INT,
        response_body=TEXT,
    ),
)
SEARCH_PAGES = Table(
    "search_pages",
    struct_of(
        fetch_id=LONG,
        scan_id=LONG,
        page_from=LONG,
        fetched_at=TIMESTAMP,
        response_body=TEXT,
    ),
)


@dataclass(frozen=True)
class Entity:
    """An entity type with its own source table and search index."""

    name: str
    source: Table
    index_name: str
    index_copy: Table


# Entity types, each with its name in the change feed and the name of its search index.
FILM = Entity("film", FILMS, "movie_test", FILM_INDEX)
PERSON = Entity("person", PERSONS, "person", PERSON_INDEX)
GENRE = Entity("genre", GENRES, "genre", GENRE_INDEX)
DIMENSIONS = (PERSON, GENRE)
ENTITIES = (FILM, *DIMENSIONS)
LINK_TABLES = {PERSON: CREDITS, GENRE: GENRE_LINKS}
