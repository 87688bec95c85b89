"""Tests that ledger-based runs skip already-synced edits without missing late data in the lookback window."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from reelsync.marks import DEFAULT_LOOKBACK
from reelsync.plans.change_extract import sync_changes
from reelsync.plans.ledger import LEDGER_SCHEMA, build_next_ledger
from reelsync.plans.remote import push_documents
from reelsync.plans.sync import sync_indexes
from reelsync.queries.sync_sql import SYNC_INCREMENTAL
from reelsync.schemas import CREDITS, ENTITIES, FILM, FILMS, GENRE, PERSON, PERSONS
from reelsync.session import temporary_settings
from reelsync.sources.indexes import open_index
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.search_service import SearchService
from tests import awkward
from tests.awkward import MICROSECOND, june_timestamp
from tests.fake_search import FakeSearch
from tests.support import (
    LARGE_TABLE_CONF,
    Stop,
    assert_rows_equal,
    collect_by_id,
    collect_records,
    run_sql,
    stopping,
    write_tables,
)

START = june_timestamp(8)
MINUTE = timedelta(minutes=1)
EDITS_SCHEMA = "entity string, id string, modified timestamp_ltz, is_leaving boolean"


def test_edit_is_due_when_first_seen_and_when_lookback_expires(spark):
    rng, lookback = random.Random(3), 3 * MINUTE
    run_times = [START + minutes * MINUTE for minutes in (0, 1, 1, 3, 4, 9)]
    # Each edit is visible to a contiguous range of runs. Ids are reused across tables and edits.
    edits = [
        (entity.name, f"r{i}", june_timestamp(day))
        for entity in ENTITIES
        for i in range(12)
        for day in (1, 2)
    ]
    run_ranges = {
        edit: sorted(rng.choices(range(len(run_times)), k=2)) for edit in edits
    }

    ledger, due_counts = [], Counter()
    for run_idx, now in enumerate(run_times):
        visible_edits = [
            (*edit, run_idx == last)
            for edit, (first, last) in run_ranges.items()
            if first <= run_idx <= last
        ]
        input_dfs = spark.createDataFrame(
            visible_edits, EDITS_SCHEMA
        ), spark.createDataFrame(ledger, LEDGER_SCHEMA)
        next_ledger = [
            tuple(row.values())
            for row in collect_records(build_next_ledger(*input_dfs, now, lookback))
        ]
        assert len(next_ledger) == len(visible_edits)
        ledger = [row[:4] for row in next_ledger]
        due_counts.update((row[:3], run_idx) for row in next_ledger if row[4])

    expected = set()
    for edit, (first, last) in run_ranges.items():
        expiry_run = min(
            i
            for i in range(first, last + 1)
            if i == last or run_times[i] >= run_times[first] + lookback
        )
        expected |= {(edit, first), (edit, expiry_run)}
    assert due_counts == Counter(expected)


def test_rejects_naive_datetime(spark):
    input_dfs = spark.createDataFrame([], EDITS_SCHEMA), spark.createDataFrame(
        [], LEDGER_SCHEMA
    )
    with pytest.raises(ValueError, match="time zone"):
        build_next_ledger(*input_dfs, datetime(2024, 6, 8), DEFAULT_LOOKBACK)


@pytest.fixture(params=["incremental", "from changes"])
def run(request, spark, source, workspace):
    """Return a function that runs a sync as of a timestamp and returns the entities whose indexes it wrote to."""
    dirs = workspace.index_dir, workspace.state_dir

    def get_index_versions() -> set:
        return {
            (entity, open_index(spark, workspace.index_dir, entity).version)
            for entity in ENTITIES
        }

    def run_as_of(run_time: datetime) -> set:
        versions_before = get_index_versions()
        if request.param == "incremental":
            sync_indexes(spark, source, *dirs, incremental=True, as_of=run_time)
        else:
            sync_changes(spark, source, workspace.output, *dirs, as_of=run_time)
        return {entity for entity, _ in get_index_versions() - versions_before}

    return run_as_of


def test_late_link_syncs_when_lookback_expires_and_later_runs_are_noops(
    awkward_dir, source, workspace, run
):
    with temporary_settings(workspace.spark, LARGE_TABLE_CONF):
        assert run(START) == {FILM, PERSON, GENRE}
    assert_rows_equal(
        workspace.read_index(FILM), run_sql(SYNC_INCREMENTAL, awkward_dir)
    )
    write_tables(source, {CREDITS: [*awkward.CREDITS, ("f3", "p3", "actor")]})
    assert run(START + DEFAULT_LOOKBACK - MICROSECOND) == set()
    assert FILM in run(START + DEFAULT_LOOKBACK)
    assert collect_by_id(workspace.read_index(FILM), "actors_names")["f3"] == [
        "Bob Ray"
    ]
    assert run(START + 9 * DEFAULT_LOOKBACK) == set()
    assert (
        len(
            list(Path(workspace.state_dir.removeprefix("file:")).glob("marks/ledger-*"))
        )
        == 2
    )


def test_late_row_syncs_immediately_and_edit_leaving_lookback_is_resynced(
    source, workspace, run
):
    run(START)
    late_person = ("p9", "Late", "Comer", june_timestamp(5, "11:00"))
    updated_tables = {
        FILMS: [*awkward.FILMS, ("f8", "Far ahead", *[None] * 4, june_timestamp(8))],
        PERSONS: [
            *(person for person in awkward.PERSONS if person[0] != "p9"),
            late_person,
        ],
        CREDITS: [*awkward.CREDITS, ("f3", "p3", "actor")],
    }
    write_tables(source, updated_tables)
    assert run(START + MINUTE) == {FILM, PERSON}
    films = collect_by_id(workspace.read_index(FILM))
    assert "Late Comer" in films["f7"]["directors_names"] and films["f3"][
        "actors_names"
    ] == ["Bob Ray"]
    assert (
        films["f8"]["title"] == "Far ahead"
        and collect_by_id(workspace.read_index(PERSON), "name")["p9"] == "ComerLate"
    )


def test_edits_are_reprocessed_after_crash_and_after_index_replacement(
    awkward_dir, workspace, run
):
    with stopping(MarkStore, "save"), pytest.raises(Stop):
        run(START)
    assert run(START + MINUTE) == {FILM, PERSON, GENRE}
    watermark_store = MarkStore(workspace.spark, workspace.state_dir)
    watermark_store.save(dict.fromkeys(ENTITIES, awkward.SNAPSHOT_AT))
    open_index(workspace.spark, workspace.index_dir, FILM).start_from(
        f"{awkward_dir}/{FILM.index_copy.name}.parquet"
    )
    run(START + 2 * MINUTE)
    assert_rows_equal(
        workspace.read_index(FILM), run_sql(SYNC_INCREMENTAL, awkward_dir)
    )


def test_empty_source_writes_no_ledger(spark, empty_dir, tmp_path):
    for run_time in (START, START + MINUTE):
        sync_indexes(
            spark,
            empty_dir,
            f"{tmp_path}/index",
            f"{tmp_path}/state",
            incremental=True,
            as_of=run_time,
        )
    assert MarkStore(spark, f"{tmp_path}/state").ledger is None and not list(
        tmp_path.glob("state/marks/ledger-*")
    )


def test_push_sends_only_due_or_previously_rejected_documents(
    spark, awkward_dir, workspace, tmp_path
):
    def push_and_collect_ids(minutes: int, *rejected_ids: str) -> set:
        service = SearchService(FakeSearch(tmp_path, rejected_ids), connections=1)
        run_time = START + minutes * MINUTE
        outcomes = push_documents(
            spark,
            awkward_dir,
            service,
            workspace.state_dir,
            incremental=True,
            as_of=run_time,
        )
        return set(collect_by_id(outcomes))

    assert push_and_collect_ids(0, "f1", "p5") == {
        "f1",
        "f2",
        "f3",
        "f5",
        "f6",
        "p1",
        "p4",
        "p5",
        "p14",
        "g2",
        "g6",
    }
    assert push_and_collect_ids(1) == {"f1", "p5"}
    assert push_and_collect_ids(2) == set()
