"""Tests that a refresh finds the affected links in unclustered tables in one scan, regardless of the number of ids."""

from collections import Counter

import pytest

from reelsync.operators.skew import HOT_ROWS_SETTING
from reelsync.schemas import CREDITS, ENTITIES, FILM, GENRE, GENRE_LINKS, PERSON
from reelsync.session import temporary_settings
from reelsync.sources import lookup
from reelsync.sources.amendments import CatalogueDelta
from reelsync.sources.scratch import Scratch, materialise
from reelsync.sources.tables import read_catalogue
from tests import awkward
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, counting_scans

FEW_IDS = {FILM: ["f4", "deleted"], PERSON: ["p1"], GENRE: ["g2"]}
MANY_IDS = {
    FILM: ["f4", "f5", "deleted", "", None],
    PERSON: ["p1", "p3", "gone", "it's"],
    GENRE: ["g1", "g2", "dropped"],
}
NO_IDS = dict.fromkeys(ENTITIES, ())


def materialise_ids(spark, ids: dict) -> dict:
    return {
        entity: materialise(spark.createDataFrame(zip(ids[entity]), "id string"))
        for entity in ENTITIES
    }


def assert_contains_affected_rows(spark, delta: CatalogueDelta, ids: dict) -> None:
    requested_ids = {key for keys in ids.values() for key in keys} - {None}
    for table, df in delta.rows.tables().items():
        num_key_columns = 2 if table in (CREDITS, GENRE_LINKS) else 1
        expected = [
            row
            for row in awkward.CATALOGUE[table]
            if requested_ids.intersection(row[:num_key_columns])
        ]
        assert_rows_equal(df, spark.createDataFrame(expected, table.schema))


@pytest.mark.parametrize(
    "ids",
    [
        FEW_IDS,
        FEW_IDS | {FILM: MANY_IDS[FILM]},
        MANY_IDS | {FILM: []},
        MANY_IDS,
        NO_IDS,
    ],
    ids=["few", "many films", "only members", "many", "none"],
)
def test_scans_each_table_once_and_preserves_duplicates_and_null_keys(
    spark, awkward_dir, monkeypatch, ids
):
    monkeypatch.setattr(lookup, "KEYS_PER_BATCH", 2)
    scratch = Scratch(spark)
    ids_by_entity = materialise_ids(spark, ids)
    materialised_columns = []
    original_keep = scratch.keep
    monkeypatch.setattr(
        scratch,
        "keep",
        lambda df: materialised_columns.append(df.columns) or original_keep(df),
    )
    with temporary_settings(spark, LARGE_TABLE_CONF | {HOT_ROWS_SETTING: 1}):
        source = read_catalogue(spark, awkward_dir)
        source.hot_keys()
        with counting_scans(spark) as scans:
            delta = CatalogueDelta.fetched(source, ids_by_entity, scratch)
    assert_contains_affected_rows(spark, delta, ids)
    assert scans <= Counter(table.name for table in awkward.CATALOGUE)
    assert sorted(materialised_columns) == sorted(
        table.schema.names for table in awkward.CATALOGUE
    )
