"""DuckDB SQL equivalents of the queries in `sync`."""

from reelsync.queries.shared_sql import (
    FRESH,
    INDEXED,
    SOURCE_ROWS,
    TOUCHES,
    in_utc,
    index_with_rebuilt,
)

_FILM_SUMMARY = """SELECT 'movie_test' AS index_name, id, title AS label,
                          len(list_concat(genre, actors, writers, directors))::INT AS entries"""


def _edit_sync_sql(entity: str) -> str:
    return f"""
    WITH {FRESH}, {TOUCHES}
    SELECT *, if(id IN (SELECT id FROM film_index), 'replaced', 'inserted') AS outcome
    FROM fresh WHERE id IN (SELECT film_id FROM touches WHERE entity = '{entity}')
    """


def _dimension_refresh_sql(dimension: str) -> str:
    return f"""
    WITH {SOURCE_ROWS}
    SELECT coalesce(s.id, i.id) AS id, if(s.id IS NULL, i.name, s.name) AS name,
           CASE WHEN i.id IS NULL THEN 'inserted' WHEN s.id IS NULL THEN 'kept'
                WHEN s.name IS DISTINCT FROM i.name THEN 'replaced' ELSE 'unchanged' END AS outcome
    FROM (FROM source_rows WHERE entity = '{dimension}') s FULL JOIN {dimension}_index i ON i.id = s.id
    """


SYNC_FULL = f"WITH {FRESH} {index_with_rebuilt('SELECT id FROM movies_filmwork')}"
SYNC_INCREMENTAL = (
    f"WITH {FRESH}, {TOUCHES} {index_with_rebuilt('SELECT film_id FROM touches')}"
)
SYNC_FILM_EDITS = _edit_sync_sql("film")
SYNC_PERSON_EDITS = _edit_sync_sql("person")
SYNC_GENRE_EDITS = _edit_sync_sql("genre")
SYNC_PERSON_INDEX = _dimension_refresh_sql("person")
SYNC_GENRE_INDEX = _dimension_refresh_sql("genre")

SYNC_FROM_CHANGES = f"""
WITH {FRESH}, {TOUCHES}
SELECT *, (SELECT count(*) FROM links WHERE film_id = fresh.id) AS link_rows
FROM fresh WHERE id IN (SELECT film_id FROM touches)
"""

SYNC_FIRST_LOAD = f"""
WITH {FRESH}, {SOURCE_ROWS}, {INDEXED}
{_FILM_SUMMARY} FROM fresh
UNION ALL SELECT index_name, id, name, 0 FROM source_rows WHERE entity != 'film'
"""

SYNCED_INDEXES = f"""
{SYNC_FIRST_LOAD}
UNION ALL {_FILM_SUMMARY} FROM film_index ANTI JOIN movies_filmwork USING (id)
UNION ALL SELECT index_name, id, name, 0 FROM indexed ANTI JOIN source_rows USING (index_name, id)
          WHERE index_name != 'movie_test'
"""

SYNC_CATCH_UP = f"""
WITH {TOUCHES}, days AS (
    SELECT {in_utc("modified")}::DATE AS run_day, count(*) AS changed_rows FROM changed GROUP BY ALL
), work AS (
    SELECT DISTINCT {in_utc("modified")}::DATE AS day, film_id FROM touches
), arrivals AS (
    SELECT min(day) AS day FROM work WHERE film_id NOT IN (SELECT id FROM film_index) GROUP BY film_id
)
SELECT run_day, changed_rows, (SELECT count(*) FROM work WHERE day = run_day) AS rebuilt,
       (SELECT count(*) FROM arrivals WHERE day = run_day) AS inserted,
       (SELECT count(*) FROM film_index) + (SELECT count(*) FROM arrivals WHERE day <= run_day) AS index_size
FROM days
"""

INDEX_BACKFILL = f"""
WITH {FRESH}
SELECT coalesce(strftime({in_utc("created")}, '%Y-%m'), 'unknown') AS created_month, count(*) AS documents,
       sum(len(genre))::BIGINT AS genre_entries, sum(len(actors || writers || directors))::BIGINT AS person_entries,
       max(modified) AS max_modified
FROM fresh GROUP BY ALL
"""
