"""Tests for key lookups, clustered snapshots, and the resulting low read volume of the per-minute jobs."""

import os
import shutil
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from reelsync.operators.documents import film_documents
from reelsync.plans.catch_up import catch_up
from reelsync.plans.change_extract import sync_changes
from reelsync.plans.sync import sync_indexes
from reelsync.queries.streams_sql import STREAM_SYNC
from reelsync.queries.sync_sql import SYNC_INCREMENTAL
from reelsync.queries.workspace import Workspace
from reelsync.schemas import (
    CHANGE_FEED,
    CREDITS,
    ENTITIES,
    FILM,
    FILMS,
    GENRE_LINKS,
    GENRES,
    PERSONS,
)
from reelsync.session import temporary_settings
from reelsync.sources import clustered, lookup, tables
from reelsync.sources.scratch import Scratch
from reelsync.streaming.index_sync import start_dimension_sync, start_film_sync
from tests.support import LARGE_TABLE_CONF, assert_rows_equal

# Keys that would expose SQL escaping or sort order bugs.
EDGE_CASE_KEYS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "it's",
    "back\\slash",
    "${env:HOME}",
    "`",
    "\x00",
    "é",
    "￿",
    "😀",
    "z" * 300,
]

LARGE_FILMS = 200_000
LARGE_PERSONS = 240_000
CREDITS_PER_FILM = 12
LARGE_CREDITS = LARGE_FILMS * CREDITS_PER_FILM


@pytest.fixture(scope="module")
def odd_table(spark, tmp_path_factory) -> tuple[list[tuple], clustered.ClusteredTable]:
    rows = [
        *((key, value) for key in (*EDGE_CASE_KEYS, None) for value in (1, 1, 2)),
        *[("hot", 0)] * 600,
    ]
    path = str(tmp_path_factory.mktemp("odd") / "table")
    with temporary_settings(spark, LARGE_TABLE_CONF):
        written = clustered.write_clustered(
            spark.createDataFrame(rows, "key string, value int"), path, "key"
        )
    return rows, clustered.ClusteredTable(spark, path, written.schema, "key")


def test_lookup_returns_each_matching_row_once(spark, odd_table, any_path):
    rows, table = odd_table
    for source in (table, lookup.UnsortedTable(spark.read.parquet(table.path), "key")):
        for keys in (
            EDGE_CASE_KEYS[::2] * 2,
            [*EDGE_CASE_KEYS[1::2], "hot", "absent", None],
            [None],
        ):
            matched_df = source.rows_of(
                spark.createDataFrame([(key,) for key in keys], "id string"),
                Scratch(spark),
            )
            assert Counter(matched_df.collect()) == Counter(
                row for row in rows if row[0] is not None and row[0] in keys
            )


def test_hot_key_duplicates_span_multiple_files_and_other_keys_read_one_file(odd_table):
    _, table = odd_table
    assert len(table._listed([b"hot"]).inputFiles()) > 2
    assert len(table._listed([b"a"]).inputFiles()) == 1


def run_job(
    job: str,
    source_dir: str,
    workspace: Workspace,
    log_dir: str | None = None,
    **options,
) -> None:
    spark = workspace.spark
    workspace_dirs = (workspace.index_dir, workspace.state_dir)
    if job == "incremental":
        sync_indexes(spark, source_dir, *workspace_dirs, incremental=True, **options)
    elif job == "from changes":
        sync_changes(spark, source_dir, workspace.output, *workspace_dirs, **options)
    elif job == "catch-up":
        catch_up(spark, source_dir, *workspace_dirs)
    else:
        start_sync = start_film_sync if job == "stream" else start_dimension_sync
        change_stream = tables.stream_table(spark, log_dir, CHANGE_FEED)
        start_sync(
            change_stream, source_dir, workspace.index_dir, workspace.output, every=None
        ).awaitTermination()


STALE_TABLES = {
    FILMS: [
        (film, "Outdated", None, None, None, None, None)
        for film in ("f1", "f4", "f7", "deleted")
    ],
    PERSONS: [(person, "Out", "Dated", None) for person in ("p1", "p2", "gone")],
    GENRES: [("g1", "Outdated", None), ("g2", "Outdated", None)],
    CREDITS: [
        ("f1", "p9", "actor"),
        ("f7", "p1", None),
        ("f7", "gone", "actor"),
        *[("f7", None, "actor")] * 2,
    ],
    GENRE_LINKS: [("f4", "g6"), ("f7", "g2"), ("f7", "g5"), (None, "g1"), (None, None)],
}
NOTICES = [
    ("film", "f1"),
    ("credit", "f4"),
    ("genre_link", "deleted"),
    ("person", "p1"),
    ("person", "gone"),
]
NOTICES += [
    ("genre", "g2"),
    ("genre", "g2"),
    ("film", None),
    ("review", "f7"),
    ("Film", "f7"),
    ("genre", "p2"),
]


def assert_snapshot_equals(spark, snapshot_dir: str, expected: dict) -> None:
    for table, df in tables.open_catalogue(spark, snapshot_dir).tables().items():
        assert_rows_equal(df, spark.createDataFrame(expected[table], table.schema))
