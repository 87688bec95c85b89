"""Streaming jobs that sync the stored indexes from the change feed.

A change event only identifies which row changed. Each micro-batch rebuilds documents from the current state of the
source, so duplicate events, late events and replayed batches all produce the same index. The source must be at least
as fresh as the feed: publish a snapshot before the events it covers. Each batch queries the snapshot or database only
for the keys it needs.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelsync.operators.documents import build_dimension_documents
from reelsync.operators.feed import fan_out_to_films, get_changed_ids
from reelsync.plans.sync import rebuild_films
from reelsync.schemas import DIMENSIONS, FILM, Entity, Table
from reelsync.session import run_concurrently
from reelsync.sources.commits import retry_on_conflict
from reelsync.sources.database import Database, DatabaseTable, open_source
from reelsync.sources.indexes import open_index
from reelsync.sources.lookup import Lookup
from reelsync.sources.scratch import Scratch
from reelsync.sources.tables import open_id_lookup
from reelsync.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_stream


def _get_distinct_row_keys(change_events: DataFrame) -> DataFrame:
    return change_events.select("entity", "row_id").dropna().distinct()


def start_film_sync(
    notices: DataFrame,
    source: str | Database,
    index_dir: str,
    progress_dir: str,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Rebuild the films affected by each batch, directly or through a person or genre. Never deletes documents."""
    spark = notices.sparkSession

    def rebuild_affected_films(changed_keys: DataFrame, scratch: Scratch) -> None:
        index = open_index(spark, index_dir, FILM)
        catalogue = open_source(spark, source)
        rebuild_films(
            index,
            catalogue,
            fan_out_to_films(changed_keys, catalogue, scratch).select("id").distinct(),
        )

    def process_batch(batch_df: DataFrame, _batch_id: int, scratch: Scratch) -> None:
        retry_on_conflict(
            partial(
                rebuild_affected_films,
                scratch.keep(_get_distinct_row_keys(batch_df)),
                scratch,
            )
        )

    return start_stream(notices, process_batch, progress_dir, every)


def start_dimension_sync(
    notices: DataFrame,
    source: str | Database,
    index_dir: str,
    progress_dir: str,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert changed persons and genres that exist in the source, and delete those that do not."""
    spark = notices.sparkSession

    def open_lookup(table: Table) -> Lookup:
        is_database = isinstance(source, Database)
        return (
            DatabaseTable(spark, source, table, "id")
            if is_database
            else open_id_lookup(spark, source, table)
        )

    def sync_dimension(
        changed_keys: DataFrame, dimension: Entity, scratch: Scratch
    ) -> None:
        index = open_index(spark, index_dir, dimension)
        changed_ids = get_changed_ids(changed_keys, dimension)
        source_rows = open_lookup(dimension.source).rows_of(changed_ids, scratch)
        index.merge(
            upserts=build_dimension_documents(source_rows, dimension),
            deletes=changed_ids,
        )

    def process_batch(batch_df: DataFrame, _batch_id: int, scratch: Scratch) -> None:
        changed_keys = scratch.keep(_get_distinct_row_keys(batch_df))
        sync_tasks = [
            partial(sync_dimension, changed_keys, dimension, scratch)
            for dimension in DIMENSIONS
        ]
        run_concurrently(
            spark, (partial(retry_on_conflict, task) for task in sync_tasks)
        )

    return start_stream(notices, process_batch, progress_dir, every)
