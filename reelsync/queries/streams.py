"""Streaming queries, each run until all available log records have been processed."""

from pyspark.sql import DataFrame, SparkSession

from reelsync.operators.combine import union_with_label
from reelsync.queries.workspace import Workspace
from reelsync.schemas import CHANGE_FEED, DIMENSIONS, FILM
from reelsync.sources.files import Folder
from reelsync.sources.tables import stream_table, table_path
from reelsync.streaming.feed_tables import (
    ChangeCounts,
    EditBursts,
    LatestChanges,
    RebuildQueue,
)
from reelsync.streaming.index_sync import start_dimension_sync, start_film_sync
from reelsync.streaming.live_table import LiveTable
from reelsync.streaming.write_tables import DeadLetters, OverdueChanges

_LOG_BYTES_PER_STATE_PARTITION = 4 * 1024 * 1024
_MIN_STATE_PARTITIONS = 8


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every film affected by the change feed and return the film index."""
    workspace = Workspace(spark)
    workspace.adopt(data_dir, FILM)
    change_events = stream_table(spark, data_dir, CHANGE_FEED)
    start_film_sync(
        change_events, data_dir, workspace.index_dir, workspace.state_dir, every=None
    ).awaitTermination()
    return workspace.read_index(FILM)


def stream_dimension_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert or delete each person and genre document referenced by the change feed and return both indexes."""
    workspace = Workspace(spark)
    for dimension in DIMENSIONS:
        workspace.adopt(data_dir, dimension)
    change_events = stream_table(spark, data_dir, CHANGE_FEED)
    start_dimension_sync(
        change_events, data_dir, workspace.index_dir, workspace.state_dir, every=None
    ).awaitTermination()
    indexes = {
        dimension.index_name: workspace.read_index(dimension)
        for dimension in DIMENSIONS
    }
    return union_with_label("index_name", indexes)


def stream_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change feed to the latest event for each film, person and genre."""
    return _drain_stream(LatestChanges(spark, Workspace(spark).output), data_dir)


def stream_rebuild_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one queue entry per film to rebuild, with the count and time range of its change events."""
    return _drain_stream(
        RebuildQueue(spark, Workspace(spark).output, source=data_dir), data_dir
    )


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sync workload as change counts per minute and entity type."""
    return _drain_stream(ChangeCounts(spark, Workspace(spark).output), data_dir)


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize rapid edits to the same row into bursts, each of which needs only one rebuild."""
    return _drain_stream(EditBursts(spark, Workspace(spark).output), data_dir)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents whose latest index write failed."""
    return _drain_stream(DeadLetters(spark, Workspace(spark).output), data_dir)


def stream_overdue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film changes that were not indexed within five minutes."""
    return _drain_stream(OverdueChanges(spark, Workspace(spark).output), data_dir)


def _drain_stream(table: LiveTable, data_dir: str) -> DataFrame:
    """Process all available log records and return the resulting table.

    Each state partition adds overhead to every micro-batch. These logs won't grow, so their size sets the count.
    """
    log_bytes = sum(
        Folder(table.spark, table_path(data_dir, log)).size() for log in table.logs
    )
    target_partitions = max(
        _MIN_STATE_PARTITIONS, log_bytes // _LOG_BYTES_PER_STATE_PARTITION
    )
    num_partitions = min(
        target_partitions, int(table.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    table.follow(
        data_dir, every=None, state_partitions=num_partitions
    ).awaitTermination()
    return table.read()
