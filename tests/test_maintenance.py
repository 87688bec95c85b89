"""Tests for the side effects and idempotency of index deletes, repairs and restores."""

import pytest

from reelsync import schemas
from reelsync.operators import drift, paging
from reelsync.operators.documents import film_documents
from reelsync.plans import maintenance, reconcile
from reelsync.queries import indexes_sql
from reelsync.schemas import FILM, PERSON
from reelsync.sources.indexes import open_index
from reelsync.sources.keyed_table import KeyedTable
from reelsync.sources.tables import open_tables, read_catalogue, read_table
from tests import awkward
from tests.sql_cases import check_against_sql
from tests.support import (
    Stop,
    assert_rows_equal,
    collect_by_id,
    collect_records,
    run_sql,
    stopping,
    write_tables,
)


@pytest.fixture
def index(spark, workspace):
    return open_index(spark, workspace.index_dir, FILM)


@pytest.fixture
def catalogue(spark, awkward_dir):
    return read_catalogue(spark, awkward_dir)


def test_rerun_completes_interrupted_delete(spark, awkward_dir, workspace):
    with stopping(KeyedTable, "merge"), pytest.raises(Stop):
        reconcile.remove_orphans(spark, awkward_dir, workspace.index_dir)
    assert workspace.read_index(FILM).count() == len(awkward.FILM_INDEX)

    removed_ids = reconcile.remove_orphans(
        spark, awkward_dir, workspace.index_dir
    ).removed_ids
    assert set(collect_by_id(removed_ids)) == {"deleted", *(f"x{i}" for i in range(33))}
    assert all(
        f"{workspace.index_dir}/removed/" in file for file in removed_ids.inputFiles()
    )

    rerun_result = reconcile.remove_orphans(spark, awkward_dir, workspace.index_dir)
    assert rerun_result.removed_ids.isEmpty()
    assert_rows_equal(
        rerun_result.remaining, run_sql(indexes_sql.RECONCILE_DELETES, awkward_dir)
    )


def test_empty_source_deletes_only_with_allow_empty_source(spark, empty_dir, workspace):
    assert reconcile.remove_orphans(
        spark, empty_dir, workspace.index_dir, PERSON
    ).removed_ids.isEmpty()
    assert workspace.read_index(PERSON).count() == len(awkward.PERSON_INDEX)
    reconcile.remove_orphans(
        spark, empty_dir, workspace.index_dir, PERSON, allow_empty_source=True
    )
    assert workspace.read_index(PERSON).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_deletes",
        "reconcile_deletes_from_search",
        "reconcile_dimension_deletes",
        "bulk_delete_export",
        "index_repair",
    ],
)
def test_empty_source_guard_applies_per_index(spark, tmp_path, name):
    check_against_sql(
        spark,
        name,
        write_tables(
            tmp_path, awkward.TABLES | {schemas.FILMS: [], schemas.GENRES: []}
        ),
    )


def test_repair_removes_drift_and_is_idempotent(index, catalogue):
    unsorted_but_matching = collect_by_id(index.read())["f7"]
    maintenance.repair(index, catalogue)
    assert set(
        collect_by_id(
            drift.detect_drift(film_documents(catalogue), index.read()), "status"
        ).values()
    ) == {"current"}
    assert collect_by_id(index.read())["f7"] == unsorted_but_matching
    assert maintenance.repair(index, catalogue).isEmpty()


def test_restore_from_bulk_log_is_idempotent(spark, awkward_dir, index):
    for _ in range(2):
        maintenance.restore(
            index,
            read_table(spark, awkward_dir, schemas.BULK_CALLS),
            awkward.SNAPSHOT_AT,
        )
        assert_rows_equal(index.read(), run_sql(indexes_sql.INDEX_RESTORE, awkward_dir))
    titles = collect_by_id(index.read(), "title")
    assert (
        titles.items()
        >= {
            "f1": "A",
            "f3": "Whole",
            "f5": None,
            "f7": "Eta",
            "deleted": "Gone",
        }.items()
    )
    assert "f2" not in titles


def test_upsert_if_newer_never_overwrites_newer_version(awkward_dir, index, catalogue):
    outcomes = collect_by_id(
        maintenance.upsert_if_newer(index, film_documents(catalogue)), "outcome"
    )
    expected = {
        "f1": "replaced",
        "f2": "kept",
        "f3": "inserted",
        "f5": "kept",
        "f6": "replaced",
    }
    assert outcomes.items() >= expected.items()
    maintenance.upsert_if_newer(index, film_documents(catalogue))
    assert_rows_equal(
        index.read(),
        run_sql(indexes_sql.INDEX_UPSERT_IF_NEWER, awkward_dir).drop_columns("outcome"),
    )


def test_refresh_members_is_idempotent(awkward_dir, index, catalogue):
    for _ in range(2):
        maintenance.refresh_members(index, catalogue.persons, catalogue.genres)
    assert_rows_equal(
        index.read(), run_sql(indexes_sql.INDEX_REFRESH_MEMBERS, awkward_dir)
    )


def test_paginate_ids_returns_ordered_ids_and_total(index):
    pages = collect_records(paging.paginate_ids(index.read()).orderBy("page_from"))
    assert [(page["page_from"], len(page["ids"])) for page in pages] == [
        (0, 15),
        (15, 15),
        (30, 10),
    ]
    assert {page["total"] for page in pages} == {40}
    assert pages[0]["ids"][:4] == ["f6", "x0", "x1", "x10"]
    assert pages[2]["ids"][-2:] == ["deleted", "f5"]
