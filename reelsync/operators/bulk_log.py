"""Parse and analyze the write log, which records bulk calls with their request and response bodies.

Request actions are matched to response items while both are still arrays in the call's row, so parsing needs no
shuffle. No operator in this module shuffles a full request or response body.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    equal_null,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    transform,
    when,
)

from reelsync.functions import wire
from reelsync.functions.json_text import cast_document_fields, parse_raw_document
from reelsync.functions.timestamps import utc_date
from reelsync.operators.ordering import RunningAggregate, add_running_aggregates
from reelsync.operators.skew import last_per_group
from reelsync.schemas import FILM, FILM_DOCUMENT_SCHEMA

DOCUMENT_KEY = ["index_name", "id"]
WRITE_ORDER = ["sent_at", "call_id", "action_no"]


def _parse_items() -> Column:
    return wire.parse_response_items(col("http_status"), col("response_body"))


def _parse_lines() -> Column:
    return wire.parse_request_lines(col("request_body")).alias("lines")


def explode_response_items(calls: DataFrame) -> DataFrame:
    """Return one row per item of each parseable response. `error` is null unless it failed. Supports streaming."""
    return calls.select("call_id", "sent_at", inline(_parse_items()))


def get_accepted_writes(calls: DataFrame) -> DataFrame:
    """Return (index_name, id, sent_at) for every successful item. Supports streaming."""
    return (
        explode_response_items(calls)
        .filter("error IS NULL")
        .select(*DOCUMENT_KEY, "sent_at")
    )


def get_indexed_document_keys(
    snapshot_keys: DataFrame, calls: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Return the currently indexed (index_name, id) keys by applying later calls to a snapshot of the indexes.

    The last accepted write per document wins. Only responses are read, so calls with truncated requests still count.
    """
    items = explode_response_items(calls.filter(col("sent_at") > lit(snapshot_at)))
    accepted = items.filter("error IS NULL AND action IN ('index', 'delete')").dropna(
        subset=DOCUMENT_KEY
    )
    writes = accepted.select(
        *DOCUMENT_KEY, struct("sent_at", "call_id", "item_no", "action").alias("write")
    )
    latest = (
        snapshot_keys.unionByName(writes, allowMissingColumns=True)
        .groupBy(DOCUMENT_KEY)
        .agg(F.max("write").alias("write"))
    )
    return latest.filter("write.action IS DISTINCT FROM 'delete'").drop("write")


def get_failures(calls: DataFrame) -> DataFrame:
    """Return one row per rejected item, plus one with `problem` and `evidence` per failed or unparseable call."""
    rejected_items = F.filter(_parse_items(), lambda item: item["error"].isNotNull())
    parsed = calls.select(
        "call_id", "http_status", "response_body", rejected_items.alias("refused")
    )
    problem = when(
        equal_null("http_status", lit(wire.HTTP_OK)), "unreadable_response"
    ).otherwise("failed_call")
    classified = parsed.select(
        "call_id",
        "refused",
        when(isnull("refused"), problem).alias("problem"),
        when(isnull("refused"), col("response_body")).alias("evidence"),
    )
    exploded = classified.select(
        "call_id", inline_outer("refused"), "problem", "evidence"
    )
    error_columns = {
        f"error_{name}": wire.get_error_field("error", name)
        for name in ("type", "reason")
    }
    return (
        exploded.filter("error IS NOT NULL OR problem IS NOT NULL")
        .withColumns(error_columns)
        .drop("error")
    )


def explode_request_actions(calls: DataFrame) -> DataFrame:
    """Return one row per request action, regardless of the response."""
    return calls.select("call_id", _parse_lines()).select(
        "call_id", inline(wire.parse_request_actions(col("lines")))
    )


def get_action_outcomes(calls: DataFrame, *, check_documents: bool = True) -> DataFrame:
    """Return each action with its response item's `status` and an `outcome`: 'accepted', 'rejected' or 'unanswered'."""

    def attach_response_item(action: Column, position: Column) -> Column:
        return action.withField("item", get("items", position))

    parsed = calls.select(
        "call_id", "sent_at", _parse_lines(), _parse_items().alias("items")
    )
    request_actions = wire.parse_request_actions(
        col("lines"), check_documents=check_documents
    )
    actions = parsed.select(
        "call_id", "sent_at", inline(transform(request_actions, attach_response_item))
    )
    outcome = (
        when(isnull("item.action"), "unanswered")
        .when(isnull("item.error"), "accepted")
        .otherwise("rejected")
    )
    return actions.withColumns({"status": col("item.status"), "outcome": outcome}).drop(
        "item"
    )


def _filter_replayable(actions: DataFrame) -> DataFrame:
    """Keep actions that have a non-null document key and either are deletes or include a complete document."""
    return actions.dropna(subset=DOCUMENT_KEY).filter("is_whole")


def summarize_outcomes(calls: DataFrame) -> DataFrame:
    """Compute exact counts of actions, distinct ids and distinct calls per UTC day, index, action and outcome."""
    group_keys = [
        utc_date("sent_at").alias("sent_day"),
        coalesce("index_name", lit("")).alias("index_name"),
        "action",
        "outcome",
    ]
    counts = [
        count("*").alias("actions"),
        count_distinct("id").alias("ids"),
        count_distinct("call_id").alias("calls"),
    ]
    return (
        get_action_outcomes(calls, check_documents=False)
        .groupBy(*group_keys)
        .agg(*counts)
    )


def get_actions_to_retry(calls: DataFrame) -> DataFrame:
    """Return each document's latest replayable action if it got no response or failed with a transient error.

    Earlier failures are never retried, because that would overwrite a later action.
    """
    is_retryable = (col("outcome") == "unanswered") | wire.is_transient_failure(
        col("status")
    )
    actions = _filter_replayable(get_action_outcomes(calls)).select(
        *DOCUMENT_KEY,
        *WRITE_ORDER,
        "action",
        "status",
        is_retryable.alias("retry"),
        when(is_retryable, col("document_line")).alias("document_line"),
    )
    retries = last_per_group(actions, DOCUMENT_KEY, WRITE_ORDER).filter("retry")
    return retries.select(
        *DOCUMENT_KEY, "action", "call_id", "action_no", "status", "document_line"
    )


def parse_sent_film_documents(calls: DataFrame) -> DataFrame:
    """Parse every film document in the requests into typed columns, taking `id` from its action.

    Index actions without a complete document, and orphan lines that belong to no action, are returned with a
    `problem` and their raw text as `evidence`.
    """
    lines = col("lines")
    # Zip the arrays to explode both in one pass; after stacking, each row holds an action or an orphan line.
    zipped = arrays_zip(
        wire.parse_request_actions(lines).alias("sent"),
        wire.find_orphan_lines(lines).alias("stray"),
    )
    exploded = calls.select("call_id", _parse_lines()).select("call_id", inline(zipped))
    exploded = exploded.selectExpr(
        "call_id", "stack(2, sent, NULL, NULL, stray) AS (sent, stray)"
    ).select("*", "sent.*")
    problem = when(isnotnull("stray"), "broken_line").when(
        ~col("is_whole"), "no_document"
    )
    is_film = (col("action") == "index") & (col("index_name") == FILM.index_name)
    classified = exploded.withColumn("problem", problem).filter(
        is_film | isnotnull("problem")
    )
    document = parse_raw_document(
        when(col("is_whole"), col("document_line")), FILM_DOCUMENT_SCHEMA
    )
    return classified.withColumn("document", document).select(
        "call_id",
        "action_no",
        "id",
        *cast_document_fields(col("document"), FILM_DOCUMENT_SCHEMA),
        "problem",
        when(
            isnotnull("problem"),
            concat_ws("\n", "action_line", "document_line", "stray"),
        ).alias("evidence"),
    )


def get_latest_film_writes(calls: DataFrame, after: datetime) -> DataFrame:
    """Return each film's latest accepted `action` sent strictly after `after`, with the document for 'index'."""
    actions = get_action_outcomes(calls.filter(col("sent_at") > lit(after)))
    accepted = actions.filter(
        (col("index_name") == FILM.index_name) & (col("outcome") == "accepted")
    )
    latest = last_per_group(_filter_replayable(accepted), ["id"], WRITE_ORDER)
    parsed = latest.select(
        "action",
        "id",
        parse_raw_document(col("document_line"), FILM_DOCUMENT_SCHEMA).alias(
            "document"
        ),
    )
    return parsed.select(
        "action", "id", *cast_document_fields(col("document"), FILM_DOCUMENT_SCHEMA)
    )


def build_document_history(calls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per document, merging consecutive identical accepted writes into one version."""
    accepted = _filter_replayable(
        get_action_outcomes(calls).filter("outcome = 'accepted'")
    )
    content_hash = coalesce(sha2("document_line", 256), lit("deleted"))
    writes = add_running_aggregates(
        accepted.select(*DOCUMENT_KEY, *WRITE_ORDER, content_hash.alias("content")),
        DOCUMENT_KEY,
        WRITE_ORDER,
        previous=RunningAggregate(F.max, struct(*WRITE_ORDER, "content")),
        writes_after=RunningAggregate(F.sum, lit(1), over_later_rows=True),
    )
    version_starts = writes.filter("NOT content <=> previous.content").selectExpr(
        *DOCUMENT_KEY,
        *WRITE_ORDER,
        "content = 'deleted' AS deleted",
        "coalesce(writes_after, 0) + 1 AS writes_left",
    )
    versions = add_running_aggregates(
        version_starts,
        DOCUMENT_KEY,
        WRITE_ORDER,
        versions_before=RunningAggregate(F.sum, lit(1)),
        following=RunningAggregate(
            F.min, struct(*WRITE_ORDER, "writes_left"), over_later_rows=True
        ),
    )
    return versions.selectExpr(
        *DOCUMENT_KEY,
        "CAST(coalesce(versions_before, 0) + 1 AS INT) AS version_no",
        "deleted",
        "writes_left - coalesce(following.writes_left, 0) AS writes",
        "sent_at AS valid_from",
        "following.sent_at AS valid_to",
    )
