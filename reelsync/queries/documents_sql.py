"""DuckDB SQL equivalents of the queries in `documents`."""

from reelsync.queries.shared_sql import FRESH, ROLES, WIDE, stripped, utc_text

_CHANGE_FEED_FILM_IDS = "SELECT row_id FROM change_feed WHERE entity = 'film'"
_CREDITED_NAME = stripped("first_name || ' ' || last_name")

FILM_DOCUMENTS = f"WITH {FRESH} FROM fresh"
ROLE_MEMBERS = f"WITH {FRESH} SELECT id, actors, writers, directors FROM fresh"
ROLE_NAMES = (
    f"WITH {FRESH} SELECT id, actors_names, writers_names, directors_names FROM fresh"
)
FILM_GENRES = f"WITH {FRESH} SELECT id, genre FROM fresh"

GENRE_DOCUMENTS = "SELECT id, name FROM movies_genre"
PERSON_DOCUMENTS = "SELECT id, concat(last_name, first_name) AS name FROM movies_person"

FILM_WIDE = f"WITH {WIDE} FROM wide"
FILM_WIDE_FOR_IDS = f"WITH {WIDE} FROM wide WHERE id IN ({_CHANGE_FEED_FILM_IDS})"
FILM_COLUMNS = "SELECT id, title, description, rating, type, created, modified FROM movies_filmwork"
FILTER_BY_IDS = f"{FILM_COLUMNS} WHERE id IN ({_CHANGE_FEED_FILM_IDS})"

PERSON_DISPLAY_NAME = (
    "SELECT id, first_name || ' ' || last_name AS name FROM movies_person"
)
PERSON_INDEX_NAME = "SELECT id, first_name, last_name, concat(last_name, first_name) AS name FROM movies_person"
STRIP_NAME = f"SELECT id, {_CREDITED_NAME} AS name FROM movies_person"
TIMESTAMP_TEXT = f"SELECT id, {utc_text('created')} AS created, {utc_text('modified')} AS modified FROM movies_filmwork"

VALID_CREDITS = f"""
SELECT film_work_id AS film_id, role, person_id, {_CREDITED_NAME} AS name
FROM movies_personfilmwork JOIN movies_person ON id = person_id
WHERE film_work_id IS NOT NULL AND role IN {ROLES} AND first_name IS NOT NULL AND last_name IS NOT NULL
"""

ORDER_DOCUMENTS = f"""
WITH entries AS (
    SELECT l_orderkey, 'part ' || l_returnflag AS kind, min(p_partkey) AS id, {stripped("p_name")} AS name
    FROM lineitem JOIN part ON p_partkey = l_partkey GROUP BY ALL
    UNION SELECT l_orderkey, 'supplier', s_suppkey, s_name FROM lineitem JOIN supplier ON s_suppkey = l_suppkey
), lists AS (
    SELECT l_orderkey, kind, list(struct_pack(id, name) ORDER BY name, id) AS members
    FROM entries WHERE name IS NOT NULL GROUP BY ALL
)
SELECT o_orderkey AS id, o_orderstatus AS status,
       coalesce(any_value(members) FILTER (kind = 'supplier'), []) AS suppliers,
       coalesce(any_value(members) FILTER (kind = 'part A'), []) AS parts_a,
       coalesce(any_value(members) FILTER (kind = 'part N'), []) AS parts_n,
       coalesce(any_value(members) FILTER (kind = 'part R'), []) AS parts_r
FROM orders LEFT JOIN lists ON l_orderkey = o_orderkey GROUP BY o_orderkey, o_orderstatus
"""
