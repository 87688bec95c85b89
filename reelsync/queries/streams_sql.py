"""DuckDB SQL equivalents of the queries in `streams`, evaluated in batch over the complete logs."""

from reelsync.queries.shared_sql import (
    FRESH,
    INDEXED,
    ITEMS,
    NOTICED_FILMS,
    NOTICES,
    SOURCE_ROWS,
    index_with_rebuilt,
)

STREAM_SYNC = f"WITH {FRESH}, {NOTICED_FILMS} {index_with_rebuilt('SELECT film_id FROM noticed_films')}"

STREAM_DIMENSION_SYNC = f"""
WITH {SOURCE_ROWS}, {INDEXED}, named AS (SELECT entity AS index_name, row_id AS id FROM change_feed), documents AS (
    SELECT index_name, id, name FROM source_rows SEMI JOIN named USING (index_name, id)
    UNION ALL FROM indexed ANTI JOIN named USING (index_name, id)
)
FROM documents WHERE index_name != 'movie_test'
"""

STREAM_LATEST_CHANGES = f"""
WITH {NOTICES}
SELECT entity, row_id, change_id, op, changed_at, count(*) OVER (PARTITION BY entity, row_id) AS notices
FROM notices WHERE entity IN ('film', 'person', 'genre') AND row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, row_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
"""

STREAM_REBUILD_QUEUE = f"""
WITH {NOTICED_FILMS}
SELECT id, count(*) AS notices, min(changed_at) AS first_change, max(changed_at) AS last_change
FROM noticed_films JOIN movies_filmwork ON id = film_id GROUP BY id
"""

STREAM_CHANGE_COUNTS = f"""
WITH {NOTICES}
SELECT date_trunc('minute', changed_at) AS minute_start, entity, count(*) AS notices,
       count(DISTINCT row_id) AS changed_rows, count(*) FILTER (op = 'delete') AS deletes
FROM notices WHERE changed_at IS NOT NULL GROUP BY ALL
"""

STREAM_EDIT_BURSTS = f"""
WITH {NOTICES}, gaps AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER in_time AS gap
    FROM notices WHERE row_id IS NOT NULL AND changed_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY entity, row_id ORDER BY changed_at)
)
SELECT entity, row_id, min(changed_at) AS burst_start, max(changed_at) AS burst_end, count(*) AS notices
FROM (SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY entity, row_id ORDER BY changed_at) AS burst
      FROM gaps)
GROUP BY entity, row_id, burst
"""

STREAM_DEAD_LETTERS = f"""
WITH {ITEMS}, unresolved AS (
    SELECT *, row_number() OVER newest_first AS age FROM items WHERE index_name IS NOT NULL AND id IS NOT NULL
    WINDOW newest_first AS (PARTITION BY index_name, id ORDER BY sent_at DESC, call_id DESC, item_no DESC)
    QUALIFY bool_and(failed) OVER newest_first
)
SELECT index_name, id, count(*) AS failures, min(sent_at) AS failing_since,
       min(status) FILTER (age = 1) AS status, min(error_type) FILTER (age = 1) AS error_type
FROM unresolved GROUP BY ALL
"""

STREAM_OVERDUE_CHANGES = f"""
WITH {NOTICES}, {ITEMS}
SELECT change_id, row_id AS film_id, changed_at FROM notices
WHERE entity = 'film' AND row_id IS NOT NULL AND changed_at IS NOT NULL AND NOT EXISTS (
    FROM items WHERE index_name = 'movie_test' AND id = row_id AND NOT failed
        AND epoch_us(sent_at) - epoch_us(changed_at) BETWEEN 0 AND 300000000
)
"""
