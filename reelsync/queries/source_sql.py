"""DuckDB SQL equivalents of the queries in `source`."""

from reelsync.queries.shared_sql import LINKS, ROLES, SOURCE_ROWS, stripped
from reelsync.schemas import CATALOGUE_TABLES

TABLE_SCAN = "SELECT film_work_id, person_id, role FROM movies_personfilmwork"
SOURCE_IDS = "SELECT id FROM movies_filmwork"

SOURCE_SNAPSHOT = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count FROM {table.name}"""
    for table in CATALOGUE_TABLES
    for column in table.schema.names
)

LINK_VALIDATION = f"""
WITH {LINKS}, {SOURCE_ROWS}, judged AS (
    SELECT if(l.entity = 'person', 'credit', 'genre_link') AS link_table, film_id AS film_work_id, l.id AS member_id,
           role, copies,
           CASE WHEN film_id IS NULL OR l.id IS NULL THEN 'null_key'
                WHEN film_id NOT IN (SELECT id FROM movies_filmwork) THEN 'unknown_film'
                WHEN s.id IS NULL THEN 'unknown_member'
                WHEN copies > 1 THEN 'repeated' END AS problem
    FROM (SELECT *, count(*) AS copies FROM links GROUP BY ALL) l
    LEFT JOIN source_rows s ON s.entity = l.entity AND s.id = l.id
)
FROM judged WHERE problem IS NOT NULL
"""

DROPPED_CREDITS = f"""
WITH credits AS (
    SELECT DISTINCT film_work_id, person_id, role, p.id, {stripped("first_name || ' ' || last_name")} AS name
    FROM movies_personfilmwork LEFT JOIN movies_person p ON p.id = person_id
    WHERE film_work_id IN (SELECT id FROM movies_filmwork)
), judged AS (
    SELECT *, CASE WHEN id IS NULL THEN 'unknown_person'
                   WHEN role IS NULL OR role NOT IN {ROLES} THEN 'other_role'
                   WHEN name IS NULL THEN 'null_name'
                   WHEN id > smallest THEN 'namesake' END AS reason
    FROM (SELECT *, min(id) OVER (PARTITION BY film_work_id, role, name) AS smallest FROM credits)
)
SELECT film_work_id, person_id, role, reason, CASE WHEN reason = 'namesake' THEN smallest END AS kept_id
FROM judged WHERE reason IS NOT NULL
"""
