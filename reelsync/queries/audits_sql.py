"""DuckDB SQL equivalents of the queries in `audits`."""

from reelsync.queries.shared_sql import (
    DRIFT,
    FRESH,
    INDEXED,
    SOURCE_ROWS,
    TOUCHES,
    index_entries,
)
from reelsync.schemas import ENTITIES

ORPHAN_IDS = "SELECT id FROM film_index EXCEPT SELECT id FROM movies_filmwork"
INDEX_DRIFT_AUDIT = f"WITH {DRIFT} SELECT id, status, differing FROM drift"

INDEX_COUNT = " UNION ALL ".join(
    f"""SELECT '{entity.index_name}' AS index_name, count(i.id) AS documents, count(s.id) AS source_rows,
               count(*) - count(i.id) AS missing, count(*) - count(s.id) AS orphans
        FROM {entity.index_copy.name} i FULL JOIN {entity.source.name} s ON s.id = i.id"""
    for entity in ENTITIES
)

INCREMENTAL_BLIND_SPOTS = f"""
WITH {DRIFT}, {TOUCHES}
SELECT id, CASE WHEN status = 'missing' THEN 'missing' WHEN in_columns THEN 'columns' ELSE 'lists' END AS cause
FROM drift WHERE status IN ('missing', 'stale') AND id NOT IN (SELECT film_id FROM touches)
"""

MEMBER_DIFF = f"""
WITH {FRESH}, was AS (
    SELECT film_id, list_name, member_id, min(name) AS old_name, true AS was_listed
    FROM ({index_entries("film_index")}) WHERE member_id IS NOT NULL GROUP BY ALL
)
SELECT film_id, list_name, member_id,
       CASE WHEN was_listed IS NULL THEN 'added' WHEN name IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       old_name, name AS new_name
FROM was FULL JOIN ({index_entries("fresh")}) USING (film_id, list_name, member_id)
WHERE film_id IN (SELECT id FROM film_index INTERSECT SELECT id FROM movies_filmwork) AND (old_name = name) IS NOT TRUE
"""

CROSS_INDEX_AUDIT = f"""
WITH {SOURCE_ROWS}, {INDEXED}, listed AS (
    SELECT if(list_name = 'genre', 'genre', 'person') AS index_name, member_id AS id, count(DISTINCT film_id) AS films
    FROM ({index_entries("film_index")}) WHERE member_id IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (FROM source_rows s WHERE s.index_name = listed.index_name AND s.id = listed.id) AS in_source
FROM listed ANTI JOIN indexed USING (index_name, id)
"""
