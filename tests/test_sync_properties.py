"""Property tests that incremental sync and orphan removal keep the indexes consistent with the source catalogue."""

from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync import schemas
from reelsync.plans.reconcile import remove_orphans
from reelsync.plans.sync import sync_indexes
from reelsync.queries import documents_sql
from reelsync.queries.workspace import Workspace
from reelsync.schemas import FILM, GENRE, PERSON
from tests.awkward import june_timestamp
from tests.support import assert_rows_equal, run_sql, write_tables
from tests.tangled import RandomDataGenerator


def edited(base_tables: dict, update_tables: dict) -> dict:
    """Return the catalogue with two films deleted and up to two rows upserted per entity with a new `modified`."""
    merged_tables = base_tables | {schemas.FILMS: base_tables[schemas.FILMS][2:]}
    for entity in schemas.ENTITIES:
        upserts = {
            row[0]: (*row[:-1], june_timestamp(9))
            for row in update_tables[entity.source][:2]
        }
        merged_tables[entity.source] = list(
            ({row[0]: row for row in merged_tables[entity.source]} | upserts).values()
        )
    return merged_tables


@settings(max_examples=2, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(0, 10**6))
def test_incremental_sync_with_orphan_removal_matches_full_load(
    spark, tmp_path_factory, seed
):
    generator = RandomDataGenerator(seed)
    workspace = Workspace(spark)
    initial_tables = generator.catalogue()
    for tables in (initial_tables, edited(initial_tables, generator.catalogue())):
        source_dir = write_tables(tmp_path_factory.mktemp("source"), tables)
        sync_result = sync_indexes(
            spark,
            source_dir,
            workspace.index_dir,
            workspace.state_dir,
            incremental=True,
        )
    remove_orphans(spark, source_dir, workspace.index_dir)

    assert not sync_result.full
    assert_rows_equal(
        workspace.read_index(FILM), run_sql(documents_sql.FILM_DOCUMENTS, source_dir)
    )
    assert_rows_equal(
        workspace.read_index(PERSON),
        run_sql(documents_sql.PERSON_DOCUMENTS, source_dir),
    )
    assert_rows_equal(
        workspace.read_index(GENRE), run_sql(documents_sql.GENRE_DOCUMENTS, source_dir)
    )
