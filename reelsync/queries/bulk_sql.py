"""DuckDB SQL equivalents of the queries in `bulk`."""

from reelsync.queries.shared_sql import (
    ACTIONS,
    COPIED_AT,
    DELETABLE,
    HITS,
    ITEMS,
    SENT_FILMS,
    in_utc,
)

BULK_DOCUMENT_IMPORT = f"WITH {SENT_FILMS} FROM sent_films"
SEARCH_HITS = f"WITH {HITS} SELECT fetch_id, hit_no, scan_id, id, total FROM hits"

_DELETE_LINE = "json_object('delete', json_object('_index', index_name, '_id', id))::VARCHAR AS action_line"

BULK_DELETE_EXPORT = (
    f"WITH {DELETABLE} SELECT index_name, id, {_DELETE_LINE} FROM deletable"
)

DELETE_REQUEST_RUN = f"""
WITH {DELETABLE}, {ITEMS}, last_writes AS (
    FROM items WHERE sent_at > {COPIED_AT} AND action IN ('index', 'delete') AND id IS NOT NULL AND NOT failed
    QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY sent_at DESC, call_id DESC, item_no DESC) = 1
), held AS (
    SELECT index_name, id FROM last_writes WHERE action = 'index'
    UNION ALL SELECT index_name, id FROM indexed ANTI JOIN last_writes USING (index_name, id)
)
SELECT index_name, id, {_DELETE_LINE}
FROM held ANTI JOIN source_rows USING (index_name, id) WHERE index_name IN (SELECT index_name FROM source_rows)
"""

BULK_REJECTS = f"""
WITH {ITEMS} SELECT call_id, item_no, action, index_name, id, status, error_type, error_reason FROM items WHERE failed
"""

BULK_RETRY_EXPORT = f"""
WITH {ACTIONS}
SELECT index_name, id, action, call_id, action_no, status, document_line
FROM actions WHERE index_name IS NOT NULL AND id IS NOT NULL AND is_whole
QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY sent_at DESC, call_id DESC, action_no DESC) = 1
    AND (outcome = 'unanswered' OR status = 429 OR status >= 500)
"""

BULK_OUTCOME_SUMMARY = f"""
WITH {ACTIONS}
SELECT {in_utc("sent_at")}::DATE AS sent_day, coalesce(index_name, '') AS index_name, action, outcome,
       count(*) AS actions, count(DISTINCT id) AS ids, count(DISTINCT call_id) AS calls
FROM actions GROUP BY ALL
"""

DOCUMENT_VERSIONS = f"""
WITH {ACTIONS}, writes AS (
    SELECT *, row_number() OVER (PARTITION BY index_name, id ORDER BY sent_at, call_id, action_no) AS place
    FROM actions WHERE index_name IS NOT NULL AND id IS NOT NULL AND outcome = 'accepted' AND is_whole
), runs AS (
    SELECT index_name, id, document_line IS NULL AS deleted, count(*) AS writes, min(sent_at) AS valid_from,
           min(place) AS place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY index_name, id, document_line ORDER BY place) AS island
          FROM writes)
    GROUP BY index_name, id, document_line, island
)
SELECT index_name, id, (row_number() OVER history)::INT AS version_no, deleted, writes, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM runs WINDOW history AS (PARTITION BY index_name, id ORDER BY place)
"""

SEARCH_SCAN_AUDIT = f"""
WITH {HITS}, used AS (
    FROM fetches WHERE is_readable
    QUALIFY row_number() OVER (PARTITION BY scan_id, page_from ORDER BY fetched_at DESC, fetch_id DESC) = 1
), seen AS (
    SELECT scan_id, id, count(*) AS times FROM hits SEMI JOIN used USING (fetch_id) WHERE id IS NOT NULL GROUP BY ALL
), scans AS (
    SELECT scan_id, count(*) AS fetches, count(*) FILTER (NOT is_readable) AS unreadable,
           (SELECT count(*) FROM used WHERE scan_id = f.scan_id) AS pages,
           (SELECT max(total) FROM used WHERE scan_id = f.scan_id) AS reported_total,
           (SELECT count(*) FROM seen WHERE scan_id = f.scan_id) AS distinct_ids,
           (SELECT count(*) FROM seen WHERE scan_id = f.scan_id AND times > 1) AS repeated_ids
    FROM fetches f GROUP BY scan_id
)
SELECT *, coalesce(distinct_ids >= reported_total, false) AS complete FROM scans
"""
