"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from reelsync.operators.bulk_log import explode_response_items
from reelsync.operators.documents import build_documents_from_wide_rows
from reelsync.operators.skew import HOT_ROWS_SETTING
from reelsync.plans.sync import sync_indexes
from reelsync.queries import audits, changes, documents, estimates
from reelsync.schemas import BULK_CALLS, CREDITS, ENTITIES
from reelsync.session import temporary_settings
from reelsync.sources.keyed_table import KeyedTable
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.scratch import materialise
from reelsync.sources.tables import read_table
from tests.awkward import june_timestamp
from tests.sql_cases import QUERIES
from tests.support import LARGE_TABLE_CONF, counting_scans, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with temporary_settings(spark, LARGE_TABLE_CONF):
        yield


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_denormalization_scans_each_table_once_and_never_reshuffles_documents(
    spark, awkward_dir
):
    operators = extract_operators(
        get_physical_plan(documents.film_documents(spark, awkward_dir))
    )
    assert operators.count("Scan") == 5
    assert operators.count("Exchange") == 7


def test_unused_relations_are_pruned(spark, awkward_dir):
    assert (
        extract_operators(
            get_physical_plan(documents.film_documents(spark, awkward_dir).select("id"))
        ).count("Scan")
        == 1
    )
    assert "person" not in get_physical_plan(documents.film_genres(spark, awkward_dir))


def test_cutoff_filter_and_projection_are_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(changes.changed_since(spark, awkward_dir))
    assert (
        plan.count("GreaterThan(modified,")
        == plan.count("ReadSchema: struct<id:string,modified:timestamp>")
        == 3
    )


def test_response_parsing_avoids_shuffle_and_prunes_request_body(spark, awkward_dir):
    plan = get_physical_plan(
        explode_response_items(read_table(spark, awkward_dir, BULK_CALLS))
    )
    assert "Exchange" not in extract_operators(plan) and "request_body" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "film_documents",
        "film_wide",
        "document_json",
        "dirty_films",
        "sync_lag",
        "index_drift_audit",
        "related_films",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, awkward_dir, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas|Arrow",
        get_physical_plan(QUERIES[name](spark, awkward_dir)),
    )


@pytest.fixture
def hot_films(spark):
    with temporary_settings(spark, {HOT_ROWS_SETTING: 2}):
        yield


# One scan estimates the hot keys, one finds the dirty films (if the job needs them), and one feeds denormalization.
@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("film_documents", 2),
        ("sync_full", 2),
        ("index_backfill", 2),
        ("sync_incremental", 3),
        ("sync_catch_up", 3),
    ],
)
def test_credits_scan_count_with_hot_films(spark, awkward_dir, hot_films, name, passes):
    with counting_scans(spark) as scans:
        QUERIES[name](spark, awkward_dir).collect()
    assert scans[CREDITS.name] == passes


def test_catch_up_reads_one_partition_per_day_without_shuffle(
    spark, awkward_dir, monkeypatch
):
    merge_calls = []
    monkeypatch.setattr(
        KeyedTable,
        "merge",
        lambda _, upserts: merge_calls.append(
            (get_physical_plan(upserts), upserts.count())
        ),
    )
    runs = sorted(QUERIES["sync_catch_up"](spark, awkward_dir).collect())
    assert len(runs) > 1
    for run, (plan, count) in zip(runs, merge_calls, strict=True):
        assert count == run.rebuilt
        assert "Exchange" not in extract_operators(plan)
        assert re.search(rf"PartitionFilters: .*run_day#\d+ = {run.run_day}", plan)


def test_incremental_sync_without_changes_skips_credits_scan(
    spark, awkward_dir, workspace
):
    MarkStore(spark, workspace.state_dir).save(
        dict.fromkeys(ENTITIES, june_timestamp(20))
    )
    with counting_scans(spark) as scans:
        sync_indexes(
            spark,
            awkward_dir,
            workspace.index_dir,
            workspace.state_dir,
            incremental=True,
        )
    assert scans[CREDITS.name] == 0


def test_building_documents_from_wide_rows_uses_one_scan_and_one_shuffle(
    spark, awkward_dir
):
    operators = extract_operators(
        get_physical_plan(
            build_documents_from_wide_rows(
                materialise(documents.film_wide(spark, awkward_dir))
            )
        )
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_genre_scores_are_never_shuffled(spark, awkward_dir):
    shuffle_keys = re.findall(
        r"hashpartitioning\(([^)]*)",
        get_physical_plan(estimates.genre_suggestions(spark, awkward_dir)),
    )
    assert len(shuffle_keys) == 3 and not any("genre_id" in key for key in shuffle_keys)


def test_blind_spot_audit_excludes_links_of_dirty_films(spark, awkward_dir):
    plan = get_physical_plan(audits.incremental_blind_spots(spark, awkward_dir))
    assert (
        len(
            re.findall(
                r"Left keys \[1\]: \[film_work_id#\d+\]\n.*\nJoin type: LeftSemi", plan
            )
        )
        == 2
    )
