"""Command-line interface: `python -m reelsync <job> ...`. Each job's options are derived from its parameters."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from reelsync.marks import DEFAULT_LOOKBACK, compute_cutoffs, parse_instant
from reelsync.plans import exports, maintenance, remote
from reelsync.plans.backfill import DEFAULT_CONCURRENT_MONTHS, backfill
from reelsync.plans.catch_up import catch_up
from reelsync.plans.change_extract import sync_changes
from reelsync.plans.reconcile import remove_orphans
from reelsync.plans.snapshot import extract_changes, refresh_snapshot, take_snapshot
from reelsync.plans.sync import sync_indexes, take_over
from reelsync.queries.listing import discover_queries
from reelsync.schemas import BULK_CALLS, CHANGE_FEED, ENTITIES, FILM
from reelsync.session import create_session
from reelsync.sources.database import Database
from reelsync.sources.indexes import open_index
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.request_files import FileLimits
from reelsync.sources.search_service import HttpTransport, SearchService
from reelsync.sources.tables import checked_table, open_catalogue, stream_table
from reelsync.streaming.feed_tables import (
    ChangeCounts,
    EditBursts,
    LatestChanges,
    RebuildQueue,
)
from reelsync.streaming.index_sync import start_dimension_sync, start_film_sync
from reelsync.streaming.runner import DEFAULT_TRIGGER_INTERVAL
from reelsync.streaming.snapshot_sync import start_snapshot_sync
from reelsync.streaming.write_tables import DeadLetters, OverdueChanges

log = logging.getLogger(__name__)

# Secrets come from the environment, so that they stay out of process lists and Spark's logs.
DATABASE_LOGIN = {"user": "REELSYNC_DB_USER", "password": "REELSYNC_DB_PASSWORD"}
SEARCH_LOGIN = {"Authorization": "REELSYNC_SEARCH_AUTHORIZATION"}

MONITORS = {
    "latest-changes": LatestChanges,
    "change-counts": ChangeCounts,
    "edit-bursts": EditBursts,
    "dead-letters": DeadLetters,
    "overdue-changes": OverdueChanges,
}


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_instant_or_now(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else parse_instant(text)


_OPTIONS = {
    "source": {
        "required": True,
        "help": "folder of the five source tables, or of their snapshots",
    },
    "index": {"required": True, "help": "folder of the stored indexes"},
    "state": {"required": True, "help": "folder of the saved progress"},
    "logs": {"required": True, "help": "folder of the change feed and the write log"},
    "target": {"required": True, "help": "folder to write to"},
    "copies": {"required": True, "help": "folder of the three index copies"},
    "copied_at": {
        "required": True,
        "type": parse_instant,
        "help": "when the indexes were copied, as ISO text",
    },
    "logged_after": {
        "type": parse_instant,
        "help": "leave out the notices logged up to this moment, as ISO text",
    },
    "rewrite": {
        "action": "store_true",
        "help": "write all five tables anew, not only what has changed",
    },
    "incremental": {
        "action": "store_true",
        "help": "rebuild only the films changed since the marks",
    },
    "lookback": {
        "type": _parse_hours,
        "default": DEFAULT_LOOKBACK,
        "help": "hours to read behind the marks (3)",
    },
    "as_of": {
        "type": _parse_instant_or_now,
        "help": "skip synced edits; how current the source is: now, or ISO text",
    },
    "all_indexes": {
        "action": "store_true",
        "help": "persons and genres as well as films",
    },
    "allow_empty_source": {
        "action": "store_true",
        "help": "delete even if a source table is empty",
    },
    "drain": {
        "action": "store_true",
        "help": "stop when the input is used up, instead of running every minute",
    },
    "jdbc_url": {
        "required": True,
        "help": f"the database; its login is in {' and '.join(DATABASE_LOGIN.values())}",
    },
    "db_schema": {
        "default": "public",
        "help": "schema of the tables in the database (public)",
    },
    "key_ranges": {
        "type": int,
        "default": Database.key_ranges,
        "help": "parallel reads per table (%(default)s)",
    },
    "member_ranges": {
        "type": int,
        "default": Database.member_ranges,
        "help": "cuts of each range of a link table",
    },
    "origin": {
        "required": True,
        "help": "the database as a jdbc: URL, or a folder of the five source tables",
    },
    "write_log": {
        "help": "folder of the write log, for what was written since the copies were taken"
    },
    "search_log": {
        "help": "folder of fetched search pages, to use in place of the film index copy"
    },
    "url": {
        "required": True,
        "help": f"the search service; its login is read from {SEARCH_LOGIN['Authorization']}",
    },
    "connections": {
        "type": int,
        "help": "most requests to have under way at once (one per running task)",
    },
    "actions_per_file": {
        "type": int,
        "default": FileLimits.actions,
        "help": "most actions in a file (%(default)s)",
    },
    "bytes_per_file": {
        "type": int,
        "default": FileLimits.bytes,
        "help": "most bytes in a file (%(default)s)",
    },
    "months_at_once": {
        "type": int,
        "default": DEFAULT_CONCURRENT_MONTHS,
        "help": "months to fold side by side",
    },
    "monitor": {"required": True, "choices": MONITORS},
    "name": {
        "required": True,
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {
        "required": True,
        "help": "folder of the source tables, index copies and logs",
    },
}


def _read_env_vars(env_vars: dict[str, str]) -> dict[str, str]:
    return {
        key: os.environ[env_var]
        for key, env_var in env_vars.items()
        if env_var in os.environ
    }


def _build_database(
    jdbc_url: str, db_schema: str, key_ranges: int, member_ranges: int = 1
) -> Database:
    return Database(
        jdbc_url, _read_env_vars(DATABASE_LOGIN), db_schema, key_ranges, member_ranges
    )


def _origin(
    origin: str, db_schema: str, key_ranges: int = 1, member_ranges: int = 1
) -> Database | str:
    return (
        _build_database(origin, db_schema, key_ranges, member_ranges)
        if origin.startswith("jdbc:")
        else origin
    )


def _build_search_service(url: str, connections: int | None) -> SearchService:
    return SearchService(HttpTransport(url, _read_env_vars(SEARCH_LOGIN)), connections)


def _get_trigger_interval(drain: bool) -> timedelta | None:
    return None if drain else DEFAULT_TRIGGER_INTERVAL


def run_extract(
    spark: SparkSession,
    jdbc_url: str,
    db_schema: str,
    key_ranges: int,
    member_ranges: int,
    target: str,
) -> None:
    """Copy the source tables from the database into a new snapshot."""
    take_snapshot(
        _build_database(jdbc_url, db_schema, key_ranges, member_ranges).catalogue(
            spark
        ),
        target,
    )


def run_refresh(
    spark: SparkSession,
    origin: str,
    db_schema: str,
    key_ranges: int,
    member_ranges: int,
    logs: str,
    logged_after: datetime | None,
    target: str,
    rewrite: bool,
) -> None:
    """Refresh the snapshot, reading only the source rows referenced by the change feed."""
    source = _origin(origin, db_schema, key_ranges, member_ranges)
    refresh_snapshot(spark, source, logs, target, logged_after, rewrite=rewrite)


def run_extract_changes(
    spark: SparkSession,
    jdbc_url: str,
    db_schema: str,
    key_ranges: int,
    state: str,
    lookback: timedelta,
    target: str,
) -> None:
    """Extract only the films, persons and genres changed since the watermarks from the database."""
    cutoffs = compute_cutoffs(MarkStore(spark, state).load(), lookback)
    extract_changes(
        spark, _build_database(jdbc_url, db_schema, key_ranges), cutoffs, target
    )


def run_take_over(
    spark: SparkSession, copies: str, copied_at: datetime, index: str, state: str
) -> None:
    """Bootstrap the stored indexes from another loader's index copies."""
    take_over(spark, copies, index, state, copied_at)


def run_sync(
    spark: SparkSession,
    source: str,
    index: str,
    state: str,
    incremental: bool,
    lookback: timedelta,
    as_of: datetime | None,
) -> None:
    """Load film, person and genre documents into the stored indexes."""
    result = sync_indexes(
        spark,
        source,
        index,
        state,
        incremental=incremental,
        lookback=lookback,
        as_of=as_of,
    )
    log.info(
        "Synced up to %s.",
        {entity.name: str(watermark) for entity, watermark in result.marks.items()},
    )


def run_sync_changes(
    spark: SparkSession,
    origin: str,
    db_schema: str,
    key_ranges: int,
    member_ranges: int,
    target: str,
    index: str,
    state: str,
    lookback: timedelta,
    as_of: datetime | None,
) -> None:
    """Extract only the rows affected by changes since the watermarks and load them into the stored indexes."""
    source = _origin(origin, db_schema, key_ranges, member_ranges)
    log.info(
        "Rebuilt %d films.",
        sync_changes(
            spark, source, target, index, state, lookback, as_of
        ).films.count(),
    )


def run_catch_up(
    spark: SparkSession, source: str, index: str, state: str, lookback: timedelta
) -> None:
    """Process a backlog of changes in daily batches."""
    catch_up(spark, source, index, state, lookback).orderBy("run_day").show(
        truncate=False
    )


def run_reconcile(
    spark: SparkSession,
    source: str,
    index: str,
    all_indexes: bool,
    allow_empty_source: bool,
) -> None:
    """Delete stored documents whose source row no longer exists."""
    for entity in ENTITIES if all_indexes else [FILM]:
        removed_ids = remove_orphans(
            spark, source, index, entity, allow_empty_source=allow_empty_source
        ).removed_ids
        log.info(
            "Removed %d documents from %s.", removed_ids.count(), entity.index_name
        )


def run_repair(
    spark: SparkSession, source: str, index: str, allow_empty_source: bool
) -> None:
    """Make the stored film index match the source with the fewest writes."""
    film_index = open_index(spark, index, FILM)
    writes_df = maintenance.repair(
        film_index, open_catalogue(spark, source), allow_empty_source=allow_empty_source
    )
    writes_df.groupBy("action").count().show()


def run_restore(
    spark: SparkSession, logs: str, copied_at: datetime, index: str
) -> None:
    """Replay the write log onto a film index that was bootstrapped from a copy."""
    maintenance.restore(
        open_index(spark, index, FILM),
        checked_table(spark, logs, BULK_CALLS),
        copied_at,
    )


def run_backfill(
    spark: SparkSession,
    source: str,
    target: str,
    index: str,
    state: str,
    months_at_once: int,
) -> None:
    """Rebuild the film index in a new location and cut over to it."""
    backfill(spark, source, target, index, state, months_at_once)


def run_export(
    spark: SparkSession,
    source: str,
    target: str,
    actions_per_file: int,
    bytes_per_file: int,
) -> None:
    """Export all documents as bulk request files."""
    exports.export_upserts(
        open_catalogue(spark, source),
        target,
        FileLimits(actions_per_file, bytes_per_file),
    )


def run_export_deletes(
    spark: SparkSession,
    source: str,
    index: str,
    target: str,
    allow_empty_source: bool,
    actions_per_file: int,
    bytes_per_file: int,
) -> None:
    """Export deletes for orphaned documents in the stored indexes as bulk request files."""
    indexes = {entity: open_index(spark, index, entity).read() for entity in ENTITIES}
    catalogue = open_catalogue(spark, source)
    limits = FileLimits(actions_per_file, bytes_per_file)
    exports.export_deletes(
        indexes, catalogue, target, limits, allow_empty_source=allow_empty_source
    )


def run_request_deletes(
    spark: SparkSession,
    source: str,
    copies: str,
    copied_at: datetime,
    write_log: str | None,
    search_log: str | None,
    target: str,
    allow_empty_source: bool,
    actions_per_file: int,
    bytes_per_file: int,
) -> None:
    """Export pending deletes for remote indexes as bulk request files, based on their copies and logs."""
    output_dir = exports.request_deletes(
        spark,
        source,
        copies,
        target,
        copied_at,
        write_log_dir=write_log,
        search_log_dir=search_log,
        allow_empty_source=allow_empty_source,
        limits=FileLimits(actions_per_file, bytes_per_file),
    )
    print(output_dir)


def run_push(
    spark: SparkSession,
    source: str,
    url: str,
    connections: int | None,
    state: str,
    incremental: bool,
    lookback: timedelta,
    as_of: datetime | None,
) -> None:
    """Load film, person and genre documents into a search service."""
    service = _build_search_service(url, connections)
    remote.push_documents(
        spark,
        source,
        service,
        state,
        incremental=incremental,
        lookback=lookback,
        as_of=as_of,
    )
    log.info(
        "The service refused %d documents.",
        remote.open_rejects(spark, state).read().count(),
    )


def run_push_deletes(
    spark: SparkSession,
    source: str,
    url: str,
    connections: int | None,
    state: str,
    all_indexes: bool,
    allow_empty_source: bool,
) -> None:
    """Delete documents from a search service if their source row no longer exists."""
    service = _build_search_service(url, connections)
    entities = ENTITIES if all_indexes else [FILM]
    outcomes_df = remote.push_deletes(
        spark, source, service, state, entities, allow_empty_source=allow_empty_source
    )
    outcomes_df.groupBy("index_name", "rejected").count().show()


def run_stream_films(
    spark: SparkSession,
    logs: str,
    source: str,
    db_schema: str,
    index: str,
    state: str,
    drain: bool,
) -> None:
    """Stream the change feed into the stored film index. The source may also be a jdbc: URL."""
    events_df = stream_table(spark, logs, CHANGE_FEED)
    origin = _origin(source, db_schema)
    start_film_sync(
        events_df, origin, index, f"{state}/film-stream", _get_trigger_interval(drain)
    ).awaitTermination()


def run_stream_dimensions(
    spark: SparkSession,
    logs: str,
    source: str,
    db_schema: str,
    index: str,
    state: str,
    drain: bool,
) -> None:
    """Stream the change feed into the stored person and genre indexes. The source may also be a jdbc: URL."""
    events_df = stream_table(spark, logs, CHANGE_FEED)
    origin = _origin(source, db_schema)
    start_dimension_sync(
        events_df,
        origin,
        index,
        f"{state}/dimension-stream",
        _get_trigger_interval(drain),
    ).awaitTermination()


def run_stream_snapshot(
    spark: SparkSession,
    origin: str,
    db_schema: str,
    key_ranges: int,
    member_ranges: int,
    logs: str,
    target: str,
    state: str,
    drain: bool,
) -> None:
    """Stream the change feed into the snapshot, looking up each change event in the source only once."""
    events_df = stream_table(spark, logs, CHANGE_FEED)
    source = _origin(origin, db_schema, key_ranges, member_ranges)
    start_snapshot_sync(
        events_df,
        source,
        target,
        f"{state}/snapshot-stream",
        _get_trigger_interval(drain),
    ).awaitTermination()


def run_stream_queue(
    spark: SparkSession, logs: str, source: str, target: str, drain: bool
) -> None:
    """Maintain a queue of films to rebuild."""
    RebuildQueue(spark, target, source).follow(
        logs, _get_trigger_interval(drain)
    ).awaitTermination()


def run_monitor(
    spark: SparkSession, monitor: str, logs: str, target: str, drain: bool
) -> None:
    """Maintain a streaming summary of the change feed or the write log."""
    MONITORS[monitor](spark, target).follow(
        logs, _get_trigger_interval(drain)
    ).awaitTermination()


def run_query(spark: SparkSession, name: str, data: str, target: str) -> None:
    """Run the named query and write its result as Parquet."""
    discover_queries()[name](spark, data).write.parquet(target)


JOBS = {
    "extract": run_extract,
    "refresh": run_refresh,
    "extract-changes": run_extract_changes,
    "take-over": run_take_over,
    "sync": run_sync,
    "sync-changes": run_sync_changes,
    "catch-up": run_catch_up,
    "reconcile": run_reconcile,
    "repair": run_repair,
    "restore": run_restore,
    "backfill": run_backfill,
    "export": run_export,
    "export-deletes": run_export_deletes,
    "request-deletes": run_request_deletes,
    "push": run_push,
    "push-deletes": run_push_deletes,
    "stream-films": run_stream_films,
    "stream-dimensions": run_stream_dimensions,
    "stream-snapshot": run_stream_snapshot,
    "stream-queue": run_stream_queue,
    "monitor": run_monitor,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelsync",
        description="Keep search indexes in sync with a film catalogue.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        _session, *options = inspect.signature(job).parameters
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(arguments))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelsync").setLevel(logging.INFO)
    JOBS[job](create_session(f"reelsync {job}"), **options)
