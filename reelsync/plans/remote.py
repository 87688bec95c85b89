"""Load and delete runs against a live search service."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, equal_null, inline, isnotnull

from reelsync.functions.wire import get_error_field, parse_response_items
from reelsync.marks import DEFAULT_LOOKBACK
from reelsync.operators.bulk_actions import (
    build_catalogue_upserts,
    build_delete_actions,
)
from reelsync.operators.combine import union_all
from reelsync.operators.orphans import orphans
from reelsync.plans.progress import SyncRun
from reelsync.schemas import ENTITIES, FILM, GENRE, INT, PERSON, TEXT, Entity, struct_of
from reelsync.sources.commits import retry_on_conflict
from reelsync.sources.files import unique_name
from reelsync.sources.keyed_table import KeyedTable
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.scratch import Scratch
from reelsync.sources.search_service import SearchService, SearchServiceError
from reelsync.sources.tables import open_catalogue, open_tables, write_table

OUTCOME_SCHEMA = struct_of(
    index_name=TEXT,
    id=TEXT,
    action=TEXT,
    status=INT,
    error_type=TEXT,
    error_reason=TEXT,
)


def open_rejects(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Open the table of writes the service rejected in the last load run and in each index's last delete run."""
    return KeyedTable(
        spark, f"{state_dir}/rejects", OUTCOME_SCHEMA, ["index_name", "id", "action"]
    )


def push_documents(
    spark: SparkSession,
    source: str,
    service: SearchService,
    state_dir: str,
    *,
    incremental: bool = False,
    lookback: timedelta = DEFAULT_LOOKBACK,
    as_of: datetime | None = None,
) -> DataFrame:
    """Send all or only the changed film documents, plus every person and genre. Returns the outcome of each write.

    The watermarks advance only after every request has a complete response and the rejected documents are stored.
    The next run retries those documents. A failed request raises and leaves the watermarks unchanged. Given `as_of`,
    the time up to which the source is current, an incremental run sends only the films, persons and genres with
    pending edits (see `ledger`).
    """
    watermark_store = MarkStore(spark, state_dir)
    catalogue = open_catalogue(spark, source)
    run = SyncRun(catalogue, watermark_store, lookback, incremental, as_of)

    def add_rejected_ids(entity: Entity, ids: DataFrame) -> DataFrame:
        rejects = (
            open_rejects(spark, state_dir)
            .read()
            .filter(col("index_name") == entity.index_name)
        )
        return ids.select("id").unionByName(rejects.select("id"))

    def get_rows_to_send(dimension: Entity, scratch: Scratch) -> DataFrame:
        if not run.due:
            return catalogue.rows(dimension)
        return catalogue.rows_of(
            dimension, add_rejected_ids(dimension, run.due.of(dimension)), scratch
        )

    with Scratch(spark) as scratch:
        if not run.full:
            dirty_catalogue = catalogue.for_films(
                add_rejected_ids(FILM, run.dirty_film_ids(scratch)), scratch
            )
            catalogue = replace(
                dirty_catalogue,
                persons=get_rows_to_send(PERSON, scratch),
                genres=get_rows_to_send(GENRE, scratch),
            )
        outcomes = _send_actions(service, build_catalogue_upserts(catalogue), state_dir)
    run.write_then_save_marks(
        lambda: _store_rejects(outcomes, state_dir, replacing=col("action") == "index")
    )
    return outcomes


def push_deletes(
    spark: SparkSession,
    source: str,
    service: SearchService,
    state_dir: str,
    entities: Sequence[Entity] = ENTITIES,
    *,
    allow_empty_source: bool = False,
) -> DataFrame:
    """Scan the indexes and delete documents whose source row no longer exists. Returns the outcome of each delete.

    The scans finish before the source is opened, so a row inserted and indexed concurrently is never mistaken for an
    orphan. Rejected deletes are stored with the other rejects, and the next run detects their orphans again.
    """
    with Scratch(spark) as scratch:
        indexed_ids = [
            scratch.keep(service.scan_ids(spark, entity.index_name))
            for entity in entities
        ]
        source_tables = open_tables(
            spark, source, [entity.source for entity in entities]
        )
        deletes = [
            build_delete_actions(
                orphans(ids, rows, allow_empty_source=allow_empty_source),
                entity.index_name,
            )
            for entity, ids, rows in zip(
                entities, indexed_ids, source_tables, strict=True
            )
        ]
        outcomes = _send_actions(service, union_all(deletes), state_dir)
    is_scanned_index = col("index_name").isin(
        [entity.index_name for entity in entities]
    )
    _store_rejects(
        outcomes, state_dir, replacing=(col("action") == "delete") & is_scanned_index
    )
    return outcomes


def sync_service(
    spark: SparkSession, source: str, service: SearchService, state_dir: str
) -> DataFrame:
    """Run the deletes and then a full load, so the watermarks advance only after the rejects of both are stored."""
    delete_outcomes = push_deletes(spark, source, service, state_dir)
    return push_documents(spark, source, service, state_dir).unionByName(
        delete_outcomes
    )


def _store_rejects(outcomes: DataFrame, state_dir: str, replacing: Column) -> None:
    def replace_rejects() -> None:
        rejects = open_rejects(outcomes.sparkSession, state_dir)
        rejects.replace(
            rejects.read()
            .filter(~replacing)
            .unionByName(outcomes.filter("rejected").drop("rejected"))
        )

    retry_on_conflict(replace_rejects)


def _send_actions(
    service: SearchService, actions: DataFrame, state_dir: str
) -> DataFrame:
    """Send the actions, save the responses to a new folder in `state_dir/responses`, and verify each is complete."""
    bulk_calls = write_table(
        service.send(actions), f"{state_dir}/responses/{unique_name('run')}"
    )
    items = parse_response_items(col("http_status"), col("response_body"))
    item_count = array_size(F.filter(items, lambda item: item["id"].isNotNull()))
    if incomplete_count := bulk_calls.filter(
        ~equal_null(item_count, "actions")
    ).count():
        raise SearchServiceError(
            f"{incomplete_count} bulk responses don't answer every action of their request."
        )
    return bulk_calls.select(inline(items)).select(
        "index_name",
        "id",
        "action",
        "status",
        isnotnull("error").alias("rejected"),
        get_error_field("error", "type").alias("error_type"),
        get_error_field("error", "reason").alias("error_reason"),
    )
