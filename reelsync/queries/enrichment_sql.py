"""DuckDB SQL equivalents of the queries in `enrichment`."""

from reelsync.queries.shared_sql import ROLES, WHITE_SPACE

_CREDITS_CTE = """credits AS (
    SELECT DISTINCT film_work_id AS film_id, person_id, role FROM movies_personfilmwork
    WHERE film_work_id IN (SELECT id FROM movies_filmwork) AND person_id IN (SELECT id FROM movies_person)
)"""
_PAIRS_CTE = f"{_CREDITS_CTE}, pairs AS (SELECT DISTINCT film_id, person_id FROM credits WHERE role IN {ROLES})"


def _connected_components_sql(
    nodes_table: str, memberships_sql: str, label_column: str, size_column: str
) -> str:
    """Build SQL that labels each id in `nodes_table` with its component, linking ids by `bond` in `memberships_sql`."""
    return f"""
    WITH RECURSIVE {_CREDITS_CTE}, memberships AS ({memberships_sql}), labels(id, label) USING KEY (id) AS (
        SELECT id, id FROM {nodes_table}
        UNION ALL
        SELECT m.id, min(offer.label)
        FROM (SELECT bond, min(label) AS label FROM labels JOIN memberships USING (id) GROUP BY bond) offer
        JOIN memberships m USING (bond) JOIN recurring.labels known ON known.id = m.id
        WHERE offer.label < known.label GROUP BY m.id
    )
    SELECT id, label AS {label_column}, count(*) OVER (PARTITION BY label) AS {size_column} FROM labels
    """


PERSON_FILMOGRAPHIES = f"""
WITH {_PAIRS_CTE}, newest AS (
    SELECT person_id, list(struct_pack(id, title) ORDER BY created DESC NULLS LAST, id)[:10] AS films
    FROM pairs JOIN movies_filmwork ON id = film_id GROUP BY person_id
)
SELECT id, concat(last_name, first_name) AS name, count(*) FILTER (role = 'actor') AS acted,
       count(*) FILTER (role = 'writer') AS wrote, count(*) FILTER (role = 'director') AS directed,
       count(DISTINCT film_id) FILTER (role IN {ROLES}) AS films, coalesce(any_value(n.films), []) AS newest_films
FROM movies_person LEFT JOIN credits c ON c.person_id = id LEFT JOIN newest n ON n.person_id = id
GROUP BY id, first_name, last_name
"""

GENRE_PROFILES = """
WITH films AS (
    SELECT DISTINCT genre_id, id, title, CASE WHEN rating BETWEEN 0 AND 10 THEN rating END AS rating
    FROM movies_genrefilmwork JOIN movies_filmwork ON id = film_work_id
)
SELECT g.id, g.name, count(f.id) AS films, count(rating) AS rated_films, avg(rating) AS mean_rating,
       coalesce(list({id: f.id, title: f.title} ORDER BY rating DESC, f.id) FILTER (rating IS NOT NULL), [])[:10]
           AS best_films
FROM movies_genre g LEFT JOIN films f ON genre_id = g.id GROUP BY g.id, g.name
"""

RELATED_FILMS = f"""
WITH {_PAIRS_CTE}, telling AS (FROM pairs QUALIFY count(*) OVER (PARTITION BY person_id) <= 200), shared AS (
    SELECT own.film_id AS id, other.film_id AS related_id, count(*) AS shared_persons
    FROM telling own JOIN telling other USING (person_id) WHERE own.film_id != other.film_id GROUP BY ALL
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY shared_persons DESC, related_id)::INT AS place, related_id,
       shared_persons
FROM shared QUALIFY place <= 5
"""

REBUILD_GROUPS = _connected_components_sql(
    "movies_filmwork",
    "SELECT film_id AS id, person_id AS bond FROM credits",
    "group_id",
    "group_size",
)

_NAME_MATCH_KEYS = f"""
SELECT id, (film_id, name) AS bond FROM credits JOIN (
    SELECT id, trim(regexp_replace(nfc_normalize(lower(first_name || ' ' || last_name)), '{WHITE_SPACE}+', ' ', 'g'))
        AS name
    FROM movies_person
) ON id = person_id WHERE name != ''
"""
DUPLICATE_PERSON_CLUSTERS = _connected_components_sql(
    "movies_person", _NAME_MATCH_KEYS, "canonical_id", "cluster_size"
)

FILM_RANK = f"""
WITH RECURSIVE {_PAIRS_CTE}, edges AS (
    SELECT *, count(*) OVER (PARTITION BY giver) AS degree FROM (
        SELECT 'film ' || film_id AS giver, 'person ' || person_id AS taker FROM pairs
        UNION ALL SELECT 'person ' || person_id, 'film ' || film_id FROM pairs
    )
), scores(iteration, node, score) AS (
    SELECT DISTINCT 0, giver, 1::DOUBLE FROM edges
    UNION ALL
    SELECT iteration + 1, taker, 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN edges ON giver = node WHERE iteration < 10 GROUP BY ALL
)
SELECT id, (SELECT count(*) FROM pairs WHERE film_id = id) AS persons, coalesce(score, 0.15) AS score
FROM movies_filmwork LEFT JOIN (FROM scores WHERE iteration = 10) ON node = 'film ' || id
"""
