"""DuckDB SQL equivalents of the queries in `changes`."""

from reelsync.queries.shared_sql import (
    CHANGED,
    COPIED_AT,
    CUTOFF,
    ITEMS,
    LINKS,
    NOTICES,
    SOURCE_ROWS,
    TOUCHES,
    WALL_CLOCK_TEXT,
    offset_instant,
    utc_text,
)

_QUEUE_CTE = f"""{CHANGED}, queue AS (
    SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY modified, id)::INT AS place, id, modified
    FROM changed
)"""

CHANGED_SINCE = f"WITH {CHANGED} FROM changed"
FILMS_BY_CHANGED_PERSON = (
    f"WITH {TOUCHES} SELECT DISTINCT film_id AS id FROM touches WHERE entity = 'person'"
)
FILMS_BY_CHANGED_GENRE = (
    f"WITH {TOUCHES} SELECT DISTINCT film_id AS id FROM touches WHERE entity = 'genre'"
)
OLDEST_CHANGES = f"WITH {_QUEUE_CTE} FROM queue WHERE entity != 'film' AND place <= 100"

DIRTY_FILMS = f"""
WITH {TOUCHES}
SELECT film_id AS id, bool_or(entity = 'film') AS film_changed, count(*) FILTER (entity = 'person') AS changed_persons,
       count(*) FILTER (entity = 'genre') AS changed_genres, max(modified) AS latest_change
FROM touches GROUP BY film_id
"""

OLDEST_AFFECTED_FILMS = f"""
WITH {_QUEUE_CTE}, {LINKS}, ranked AS (
    SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY f.modified NULLS LAST, film_id)::INT AS place,
           film_id, f.modified AS film_modified
    FROM (FROM queue WHERE place <= 100) JOIN links USING (entity, id) JOIN movies_filmwork f ON f.id = film_id
)
FROM ranked WHERE place <= 100
"""

CHANGE_CHUNKS = f"""
WITH {_QUEUE_CTE}
SELECT entity, ((place + 99) // 100)::BIGINT AS chunk_no, count(*)::INT AS row_count,
       min(modified) AS first_modified, arg_min(id, place) AS first_id,
       max(modified) AS last_modified, arg_max(id, place) AS last_id
FROM queue GROUP BY ALL
"""

HIGH_WATER_MARK = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, greatest(max(modified), {COPIED_AT}) AS mark, count(*) AS rows_read
        FROM {table} WHERE modified > {CUTOFF}"""
    for table in ("movies_filmwork", "movies_person", "movies_genre")
)

CHANGE_FANOUT = f"""
WITH {SOURCE_ROWS}, {LINKS}
SELECT entity, id, count(film_id) AS link_rows, count(DISTINCT film_id) AS films,
       coalesce(modified > {CUTOFF}, false) AS changed
FROM source_rows LEFT JOIN live_links USING (entity, id) WHERE entity != 'film' GROUP BY ALL
"""

# Resolve ambiguous local times (e.g. DST overlaps) explicitly, because DuckDB would use the post-transition offset.
TIMESTAMP_INSTANT = f"""
WITH {NOTICES}, parsed AS (
    SELECT change_id, prior_modified AS text, {offset_instant("prior_modified")} AS with_offset,
           CASE WHEN regexp_full_match(text, '{WALL_CLOCK_TEXT}') AND text NOT LIKE '0000%'
                THEN TRY_CAST(text AS TIMESTAMP) END AS wall_clock,
           timezone('Europe/Moscow', wall_clock) AS later, later - INTERVAL 1 HOUR AS earlier,
           coalesce(with_offset, if(timezone('Europe/Moscow', earlier) = wall_clock, earlier, later)) AS instant
    FROM notices
)
SELECT change_id,
       CASE WHEN coalesce(text, '') IN ('', 'None') THEN 'missing' WHEN with_offset IS NOT NULL THEN 'offset'
            WHEN wall_clock IS NOT NULL THEN 'local' ELSE 'invalid' END AS form,
       instant, {utc_text("instant")} AS utc_text
FROM parsed
"""

FEED_GAP_AUDIT = f"""
WITH {CHANGED}
SELECT c.entity, c.id, c.modified, max(n.changed_at) AS last_notice_at
FROM changed c LEFT JOIN change_feed n ON n.entity = c.entity AND n.row_id = c.id
GROUP BY c.entity, c.id, c.modified HAVING last_notice_at IS NULL OR last_notice_at < c.modified
"""

LOOKBACK_MISSES = f"""
WITH {NOTICES}, trials AS (
    SELECT entity, row_id, epoch_us(logged_at) - epoch_us(changed_at) AS delay,
           unnest([0, 60, 3600, 10800, 86400]) AS lookback_seconds
    FROM notices WHERE changed_at IS NOT NULL
)
SELECT entity, lookback_seconds, count(*) AS notices, count(*) FILTER (is_missed) AS missed,
       count(DISTINCT row_id) FILTER (is_missed) AS missed_rows
FROM (SELECT *, delay > lookback_seconds::BIGINT * 1000000 AS is_missed FROM trials) GROUP BY ALL
"""

SYNC_LAG = f"""
WITH {NOTICES}, {ITEMS}
SELECT change_id, entity, row_id, changed_at, min(sent_at) AS indexed_at,
       epoch_us(min(sent_at)) - epoch_us(changed_at) AS lag_micros
FROM notices LEFT JOIN (FROM items WHERE NOT failed)
    ON index_name = if(entity = 'film', 'movie_test', entity) AND id = row_id AND sent_at >= changed_at
WHERE entity IN ('film', 'person', 'genre') AND row_id IS NOT NULL AND changed_at IS NOT NULL
GROUP BY change_id, entity, row_id, changed_at
"""
