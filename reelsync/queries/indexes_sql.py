"""DuckDB SQL equivalents of the queries in `indexes`."""

from reelsync.queries.shared_sql import (
    COPIED_AT,
    DELETABLE,
    DRIFT,
    FRESH,
    HITS,
    SENT_FILMS,
    index_entries,
    index_with_rebuilt,
)

_ROW_NUMBER = "row_number() OVER (ORDER BY created NULLS LAST, id)"
_CHANGE_FEED_FILM_IDS = "SELECT row_id FROM change_feed WHERE entity = 'film'"

INDEX_IDS = "SELECT id FROM film_index"
INDEX_UPSERT = f"WITH {FRESH} {index_with_rebuilt(_CHANGE_FEED_FILM_IDS)}"
INDEX_PAGE = (
    f"SELECT {_ROW_NUMBER} AS place, * FROM film_index QUALIFY place BETWEEN 31 AND 45"
)

INDEX_PAGED_EXPORT = f"""
SELECT id, created, (place - 1) // 15 * 15 AS page_from, ((place - 1) % 15 + 1)::INT AS hit_no
FROM (SELECT id, created, {_ROW_NUMBER} AS place FROM film_index)
"""

INDEX_TO_LINKS = f"""
SELECT film_id, rtrim(list_name, 's') AS kind, entry_no, member_id, name FROM ({index_entries("film_index")})
"""

INDEX_UPSERT_IF_NEWER = f"""
WITH {FRESH}, written AS (
    SELECT f.*, if(i.id IS NULL, 'inserted', 'replaced') AS outcome
    FROM fresh f LEFT JOIN film_index i ON i.id = f.id
    WHERE i.id IS NULL OR (f.modified IS NOT NULL AND (i.modified IS NULL OR i.modified <= f.modified))
)
FROM written UNION ALL BY NAME SELECT *, 'kept' AS outcome FROM film_index ANTI JOIN written USING (id)
"""

INDEX_DELETE = """
WITH latest AS (
    FROM change_feed WHERE entity = 'film'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
FROM film_index ANTI JOIN (FROM latest WHERE op = 'delete') ON id = row_id
"""

INDEX_REPAIR = f"""
WITH {DRIFT}
SELECT CASE status WHEN 'missing' THEN 'insert' WHEN 'stale' THEN 'replace' ELSE 'delete' END AS action,
       d.id, f.* EXCLUDE (id)
FROM drift d LEFT JOIN fresh f ON f.id = d.id WHERE status != 'current' AND EXISTS (FROM movies_filmwork)
"""

INDEX_RESTORE = f"""
WITH {SENT_FILMS}, applied AS (
    FROM actions
    WHERE sent_at > {COPIED_AT} AND index_name = 'movie_test' AND id IS NOT NULL AND outcome = 'accepted' AND is_whole
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, call_id DESC, action_no DESC) = 1
)
SELECT * EXCLUDE (call_id, action_no) FROM (FROM sent_films SEMI JOIN applied USING (call_id, action_no))
UNION ALL BY NAME FROM film_index ANTI JOIN applied USING (id)
"""

# CTEs shadow the film table with the index, and the link tables with its exploded arrays.
INDEX_REFRESH_MEMBERS = f"""
WITH listed AS ({INDEX_TO_LINKS}), movies_filmwork AS (FROM film_index),
movies_personfilmwork AS (SELECT film_id AS film_work_id, member_id AS person_id, kind AS role FROM listed),
movies_genrefilmwork AS (SELECT film_id AS film_work_id, member_id AS genre_id FROM listed WHERE kind = 'genre'),
{FRESH} FROM fresh
"""

RECONCILE_DELETES = "FROM film_index WHERE id IN (SELECT id FROM movies_filmwork) OR NOT EXISTS (FROM movies_filmwork)"

RECONCILE_DIMENSION_DELETES = f"""
WITH {DELETABLE}
SELECT i.*, d.id IS NOT NULL AS removed
FROM indexed i LEFT JOIN deletable d ON d.index_name = i.index_name AND d.id = i.id WHERE i.index_name != 'movie_test'
"""

RECONCILE_DELETES_FROM_SEARCH = f"""
WITH {HITS}
SELECT id, 'movie_test' AS index_name, max(fetched_at) AS last_seen
FROM hits ANTI JOIN movies_filmwork USING (id) WHERE id IS NOT NULL AND EXISTS (FROM movies_filmwork) GROUP BY id
"""
