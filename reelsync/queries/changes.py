"""Queries that detect changes since the index snapshot, using source timestamps and the change feed."""

from pyspark.sql import DataFrame, SparkSession

from reelsync.operators import changes, feed
from reelsync.operators.bulk_log import get_accepted_writes
from reelsync.plans.sync import advance_watermarks
from reelsync.queries.workspace import Workspace, get_default_cutoffs
from reelsync.schemas import BULK_CALLS, CHANGE_FEED, GENRE, PERSON
from reelsync.sources.tables import read_catalogue, read_table


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films, persons and genres modified after the cutoff (watermark minus lookback)."""
    return changes.get_all_changed_rows(
        read_catalogue(spark, data_dir), get_default_cutoffs(spark)
    )


def films_by_changed_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of films that credit a changed person in any role."""
    catalogue = read_catalogue(spark, data_dir)
    return changes.dirty_film_ids(
        catalogue,
        changes.get_changes_since(catalogue, get_default_cutoffs(spark), [PERSON]),
    )


def films_by_changed_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of films linked to a changed genre."""
    catalogue = read_catalogue(spark, data_dir)
    return changes.dirty_film_ids(
        catalogue,
        changes.get_changes_since(catalogue, get_default_cutoffs(spark), [GENRE]),
    )


def dirty_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films an incremental sync would rebuild, with a summary of the changes affecting each."""
    catalogue = read_catalogue(spark, data_dir)
    return changes.summarize_film_changes(
        catalogue, changes.get_changes_since(catalogue, get_default_cutoffs(spark))
    )


def oldest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next chunk to process: the 100 oldest pending changes each for persons and genres."""
    return changes.get_oldest_changes(
        read_catalogue(spark, data_dir), get_default_cutoffs(spark)
    )


def oldest_affected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 film links each for the next person and genre chunks, ordered by film modification time."""
    return changes.get_oldest_affected_films(
        read_catalogue(spark, data_dir), get_default_cutoffs(spark)
    )


def change_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the change backlog into chunks of 100 rows, each with its resume cursor."""
    return changes.chunk_changes(changed_since(spark, data_dir))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the new watermark for each source table."""
    workspace = Workspace(spark)
    workspace.take_over(data_dir)
    return advance_watermarks(spark, data_dir, workspace.state_dir)


def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the film documents that a change to each person or genre would rebuild."""
    return changes.compute_change_fanout(
        read_catalogue(spark, data_dir), get_default_cutoffs(spark)
    )


def timestamp_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the change feed's mixed-format timestamp strings into instants and canonical UTC strings."""
    return feed.parse_prior_timestamps(read_table(spark, data_dir, CHANGE_FEED))


def feed_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source changes with no matching change feed event, which a streaming sync would miss."""
    return feed.find_changes_without_events(
        changed_since(spark, data_dir), read_table(spark, data_dir, CHANGE_FEED)
    )


def lookback_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving changes that each candidate lookback window would miss."""
    return feed.count_lookback_misses(read_table(spark, data_dir, CHANGE_FEED))


def sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each change took to reach its search index."""
    accepted_writes_df = get_accepted_writes(read_table(spark, data_dir, BULK_CALLS))
    return feed.sync_lag(read_table(spark, data_dir, CHANGE_FEED), accepted_writes_df)
