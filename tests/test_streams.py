"""Test that streaming results match the batch queries regardless of event order, batching and restarts."""

import os
import random
import time
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from reelsync import schemas
from reelsync.operators.combine import union_with_label
from reelsync.operators.skew import HOT_ROWS_SETTING
from reelsync.queries import streams_sql
from reelsync.schemas import BULK_CALLS, CHANGE_FEED, DIMENSIONS, FILM
from reelsync.session import temporary_settings
from reelsync.sources.commits import CommitLog
from reelsync.sources.scratch import Scratch
from reelsync.sources.tables import stream_table
from reelsync.streaming.feed_tables import (
    ChangeCounts,
    EditBursts,
    LatestChanges,
    RebuildQueue,
)
from reelsync.streaming.index_sync import start_dimension_sync, start_film_sync
from reelsync.streaming.write_tables import DeadLetters, OverdueChanges
from tests import awkward
from tests.awkward import (
    answer,
    june_timestamp,
    make_notice,
    make_error_item,
    make_success_item,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    collect_by_id,
    collect_records,
    run_sql,
    stopping,
    write_rows,
    write_tables,
)


def append_log_file(
    log_dir: Path,
    table: schemas.Table,
    rows: list[tuple],
    age: timedelta = timedelta(0),
) -> None:
    """Append a Parquet file to a log table. Write to a hidden path and rename so streams never read a partial file."""
    temp_path = log_dir / f"{table.name}.parquet" / ".draft"
    write_rows(temp_path, table, rows)
    os.utime(temp_path, (time.time() - age.total_seconds(),) * 2)
    temp_path.rename(temp_path.with_name(f"{uuid4().hex}.parquet"))


def run_with_restarts(start_query, log_dir: Path) -> None:
    """Stream the shuffled edge-case logs in three parts, each with a file mtime 30 days older than the previous one.

    Inject a failure after the writes of one micro-batch and before the writes of another, restarting each time.
    """
    rng = random.Random(11)
    shuffled_logs = {
        table: rng.sample(awkward.TABLES[table], len(awkward.TABLES[table]))
        for table in (CHANGE_FEED, BULK_CALLS)
    }
    for part, failure_point in enumerate(
        [None, (Scratch, "__exit__"), (CommitLog, "commit")]
    ):
        for table, rows in shuffled_logs.items():
            append_log_file(
                log_dir, table, rows[part::3], age=timedelta(days=30 * part)
            )
        append_log_file(log_dir, CHANGE_FEED, shuffled_logs[CHANGE_FEED][::6])
        if failure_point:
            with stopping(*failure_point), pytest.raises(
                StreamingQueryException, match="Stop"
            ):
                start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(
            LatestChanges, streams_sql.STREAM_LATEST_CHANGES, id="latest changes"
        ),
        pytest.param(
            ChangeCounts, streams_sql.STREAM_CHANGE_COUNTS, id="change counts"
        ),
        pytest.param(EditBursts, streams_sql.STREAM_EDIT_BURSTS, id="edit bursts"),
        pytest.param(
            RebuildQueue, streams_sql.STREAM_REBUILD_QUEUE, id="rebuild queue"
        ),
        pytest.param(DeadLetters, streams_sql.STREAM_DEAD_LETTERS, id="dead letters"),
        pytest.param(
            OverdueChanges, streams_sql.STREAM_OVERDUE_CHANGES, id="overdue changes"
        ),
    ],
)
def test_live_table_is_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, kind, statement
):
    table = kind(
        spark, str(tmp_path / "table"), *([awkward_dir] if kind is RebuildQueue else [])
    )
    run_with_restarts(lambda: table.follow(str(tmp_path), every=None), tmp_path)
    assert_rows_equal(table.read(), run_sql(statement, awkward_dir))


def test_state_store_uses_rocksdb_and_requested_partitions_without_changing_session_conf(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    query = LatestChanges(spark, str(tmp_path)).follow(
        awkward_dir, every=None, state_partitions=3
    )
    query.awaitTermination()
    assert spark.conf.getAll == original_conf
    assert [
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    ] == [3, 3]
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def make_stream_starter(start_sync, log_dir: Path, source_dir: str, workspace):
    def start_query(**options):
        changes_df = stream_table(workspace.spark, str(log_dir), CHANGE_FEED)
        return start_sync(
            changes_df,
            source_dir,
            workspace.index_dir,
            workspace.output,
            **{"every": None} | options,
        )

    return start_query


def test_film_sync_is_exactly_once_across_restarts(awkward_dir, workspace, tmp_path):
    run_with_restarts(
        make_stream_starter(start_film_sync, tmp_path, awkward_dir, workspace), tmp_path
    )
    assert_rows_equal(
        workspace.read_index(FILM), run_sql(streams_sql.STREAM_SYNC, awkward_dir)
    )


def test_dimension_sync_is_exactly_once_across_restarts(
    awkward_dir, workspace, tmp_path
):
    run_with_restarts(
        make_stream_starter(start_dimension_sync, tmp_path, awkward_dir, workspace),
        tmp_path,
    )
    indexes = {
        dimension.index_name: workspace.read_index(dimension)
        for dimension in DIMENSIONS
    }
    assert_rows_equal(
        union_with_label("index_name", indexes),
        run_sql(streams_sql.STREAM_DIMENSION_SYNC, awkward_dir),
    )


def test_running_stream_reloads_source_for_each_micro_batch(
    source, workspace, tmp_path
):
    append_log_file(
        tmp_path,
        CHANGE_FEED,
        [make_notice(1, "film", "f1", "update", june_timestamp(9))],
    )
    query = make_stream_starter(start_film_sync, tmp_path, source, workspace)(
        every=timedelta(milliseconds=200)
    )
    try:
        query.processAllAvailable()
        assert collect_by_id(workspace.read_index(FILM), "actors_names")["f1"] == [
            "Ann Lee"
        ]
        write_tables(
            source, {schemas.PERSONS: [("p1", "Ann", "Married", june_timestamp(2))]}
        )
        append_log_file(
            tmp_path,
            CHANGE_FEED,
            [make_notice(2, "person", "p1", "update", june_timestamp(2))],
        )
        query.processAllAvailable()
        assert collect_by_id(workspace.read_index(FILM), "actors_names")["f1"] == [
            "Ann Married"
        ]
    finally:
        query.stop()


def collect_after_each_delivery(
    live_table, log_dir: Path, batches: list[dict], *columns: str
) -> list[list[tuple]]:
    """Process each batch of log rows and return the live table's sorted rows after each one."""
    results = []
    for batch in batches:
        for log_table, rows in batch.items():
            append_log_file(log_dir, log_table, rows)
        live_table.follow(str(log_dir), every=None).awaitTermination()
        results.append(
            sorted(
                tuple(row.values())
                for row in collect_records(live_table.read().select(*columns))
            )
        )
    return results


def test_late_event_merges_two_bursts(spark, tmp_path):
    events = [
        make_notice(minute, "film", "f1", "update", june_timestamp(2, f"10:0{minute}"))
        for minute in range(3)
    ]
    batches = [{CHANGE_FEED: events[::2]}, {CHANGE_FEED: events[1:]}]
    assert collect_after_each_delivery(
        EditBursts(spark, str(tmp_path)), tmp_path, batches, "notices"
    ) == [[(1,), (1,)], [(3,)]]


def test_hot_key_bursts_span_time_buckets(spark, tmp_path):
    minutes = [*range(500), *range(501, 600), 700]
    events = [
        make_notice(
            minute,
            "film",
            "f1",
            "update",
            june_timestamp(2) + timedelta(minutes=minute),
        )
        for minute in minutes
    ]
    with temporary_settings(spark, LARGE_TABLE_CONF | {HOT_ROWS_SETTING: 50}):
        results = collect_after_each_delivery(
            EditBursts(spark, str(tmp_path)),
            tmp_path,
            [{CHANGE_FEED: events}],
            "burst_start",
            "notices",
        )
    assert results == [
        [
            (june_timestamp(2) + timedelta(minutes=start), size)
            for start, size in ((0, 500), (501, 99), (700, 1))
        ]
    ]


def test_late_success_clears_only_earlier_failures(spark, tmp_path):
    def make_bulk_call(day: int, item: dict) -> tuple:
        return (day, june_timestamp(day), "", 200, answer(item))

    failures = [
        make_bulk_call(day, make_error_item("index", "f1", 429)) for day in (1, 3, 4)
    ]
    batches = [
        {BULK_CALLS: calls}
        for calls in (
            failures,
            [make_bulk_call(2, make_success_item("f1"))],
            [make_bulk_call(5, make_success_item("f1"))],
        )
    ]
    results = collect_after_each_delivery(
        DeadLetters(spark, str(tmp_path)),
        tmp_path,
        batches,
        "failures",
        "failing_since",
    )
    assert results == [[(3, june_timestamp(1))], [(2, june_timestamp(3))], []]


def test_write_clears_matching_changes_regardless_of_arrival_order(spark, tmp_path):
    event_times = ["11:56:59.999999", "11:57", "12:02", "12:02:00.000001"]
    events = [
        make_notice(change_id, "film", "f1", "update", june_timestamp(2, event_time))
        for change_id, event_time in enumerate(event_times)
    ]
    bulk_call = (
        1,
        june_timestamp(2, "12:02"),
        "",
        200,
        answer(make_success_item("f1")),
    )
    batches = [
        {CHANGE_FEED: events[:2], BULK_CALLS: []},
        {BULK_CALLS: [bulk_call]},
        {CHANGE_FEED: events[1:]},
    ]
    results = collect_after_each_delivery(
        OverdueChanges(spark, str(tmp_path)), tmp_path, batches, "change_id"
    )
    assert results == [[(0,), (1,)], [(0,)], [(0,), (3,)]]
