"""The search service's wire formats: bulk requests, bulk responses and search responses.

A bulk request is NDJSON. `{"index": {"_index": ..., "_id": ...}}` is followed by a line containing its document;
`{"delete": {...}}` has no document line. The response has one item per action, in the same order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    create_map,
    from_json,
    get,
    map_keys,
    map_values,
    regexp_extract,
    split,
    struct,
    to_json,
    transform,
    when,
)

from reelsync.functions.json_text import is_json_object, parse_json_fields, json_object

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVER_ERROR = 500

_ACTION_KEY_PATTERN = r'\A\s*\{\s*"(index|delete)"'
_ACTION_METADATA_SCHEMA = "STRUCT<_index: STRING, _id: STRING>"
_ACTION_LINE_SCHEMA = (
    f"index {_ACTION_METADATA_SCHEMA}, delete {_ACTION_METADATA_SCHEMA}"
)
# Items and hits are read as JSON strings and then parsed individually, so a malformed one does not affect the rest.
_BULK_RESPONSE_SCHEMA = "items ARRAY<STRING>"
_SEARCH_RESPONSE_SCHEMA = "hits STRUCT<total: STRING, hits: ARRAY<STRING>>"
# `error` is kept as a JSON string so that errors are detected regardless of their structure.
_RESPONSE_ITEM_SCHEMA = (
    "MAP<STRING, STRUCT<_index: STRING, _id: STRING, status: INT, error: STRING>>"
)


def serialize_bulk_action() -> Column:
    """Serialise an (action, index_name, id, document_line) row as bulk request NDJSON, without a trailing newline."""
    metadata = struct(col("index_name").alias("_index"), col("id").alias("_id"))
    return concat_ws("\n", to_json(create_map("action", metadata)), "document_line")


def parse_request_lines(body: Column) -> Column:
    """Split a request body into an array of (text, header). `header` is null unless the line is an action."""

    def parse_line(text: Column) -> Column:
        header = when(
            text.rlike(_ACTION_KEY_PATTERN), json_object(text, _ACTION_LINE_SCHEMA)
        )
        return struct(text.alias("text"), header.alias("header"))

    return transform(split(body, "\n"), parse_line)


def parse_request_actions(lines: Column, *, check_documents: bool = True) -> Column:
    """Turn `parse_request_lines` output into an array of (action, index_name, id, action_line, document_line, action_no).

    `document_line` is the line after an index action, even if incomplete, and is null for a delete. `check_documents`
    costs an extra pass over the document text and adds `is_whole`, which is false for a truncated or missing document.
    """

    def parse_action(line: Column, position: Column) -> Column:
        action = regexp_extract(line["text"], _ACTION_KEY_PATTERN, 1)
        metadata = coalesce(line["header"]["index"], line["header"]["delete"])
        fields = struct(
            action.alias("action"),
            metadata["_index"].alias("index_name"),
            metadata["_id"].alias("id"),
            line["text"].alias("action_line"),
            when(action == "index", get(lines, position + 1)["text"]).alias(
                "document_line"
            ),
        )
        return when(line["header"].isNotNull(), fields)

    def annotate_action(action: Column, position: Column) -> Column:
        numbered = action.withField("action_no", position + 1)
        if not check_documents:
            return numbered
        return numbered.withField(
            "is_whole",
            (action["action"] == "delete") | is_json_object(action["document_line"]),
        )

    return transform(array_compact(transform(lines, parse_action)), annotate_action)


def find_orphan_lines(lines: Column) -> Column:
    """Return the text of non-blank `parse_request_lines` entries that are not actions and follow no index action."""

    def is_orphan(line: Column, position: Column) -> Column:
        follows_index_action = get(lines, position - 1)["header"]["index"].isNotNull()
        return (
            line["header"].isNull() & ~follows_index_action & line["text"].rlike(r"\S")
        )

    return F.filter(lines, is_orphan)["text"]


def parse_response_items(http_status: Column, body: Column) -> Column:
    """Parse a bulk response into an array of (item_no, action, index_name, id, status, error).

    Returns null if the request failed or the body is not a complete JSON object with items.
    """

    def flatten_item(item: Column, position: Column) -> Column:
        result = get(map_values(item), 0)
        return struct(
            (position + 1).alias("item_no"),
            get(map_keys(item), 0).alias("action"),
            result["_index"].alias("index_name"),
            result["_id"].alias("id"),
            result["status"].alias("status"),
            result["error"].alias("error"),
        )

    items = transform(
        json_object(body, _BULK_RESPONSE_SCHEMA)["items"],
        lambda item: parse_json_fields(item, _RESPONSE_ITEM_SCHEMA),
    )
    return when(http_status == HTTP_OK, transform(items, flatten_item))


def get_error_field(error: Column | str, field_name: str) -> Column:
    """Extract the `type` or `reason` field from an item's error."""
    return from_json(error, f"{field_name} STRING")[field_name]


def is_transient_failure(status: Column | int) -> Column | bool:
    """Return whether the status indicates that the write may succeed on retry."""
    return (status == HTTP_TOO_MANY_REQUESTS) | (status >= HTTP_SERVER_ERROR)


def parse_search_response(body: Column) -> Column:
    """Parse the `hits` object for `get_total_hits` and `get_hit_ids`. Returns null unless the body is complete JSON."""
    return json_object(body, _SEARCH_RESPONSE_SCHEMA)["hits"]


def get_total_hits(search_result: Column) -> Column:
    return parse_json_fields(search_result["total"], "value BIGINT")["value"]


def get_hit_ids(search_result: Column) -> Column:
    """Return an array of each hit's `_id` (null where missing), or null if the hits are not an array."""
    return transform(
        search_result["hits"], lambda hit: parse_json_fields(hit, "_id STRING")["_id"]
    )
