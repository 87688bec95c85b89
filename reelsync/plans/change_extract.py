"""Incremental load without a snapshot: extract only the rows affected by changes, and sync from that extract."""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalogue import Catalogue
from reelsync.marks import DEFAULT_LOOKBACK, has_all_watermarks, compute_cutoffs
from reelsync.operators.changes import (
    collect_progress,
    compute_high_water_marks,
    is_changed,
)
from reelsync.operators.combine import union_all
from reelsync.operators.documents import film_documents, build_dimension_documents
from reelsync.operators.links import Links
from reelsync.plans.ledger import PendingEdits
from reelsync.schemas import DIMENSIONS, ENTITIES, FILM, FILMS, LINK_TABLES, Entity
from reelsync.session import run_concurrently
from reelsync.sources.database import Database, open_source
from reelsync.sources.files import unique_name
from reelsync.sources.indexes import open_index
from reelsync.sources.lookup import KeySet
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.scratch import Scratch
from reelsync.sources.tables import table_path, write_catalogue, write_table


def sync_changes(
    spark: SparkSession,
    source: str | Database,
    extract_dir: str,
    index_dir: str,
    state_dir: str,
    lookback: timedelta = DEFAULT_LOOKBACK,
    as_of: datetime | None = None,
) -> Catalogue:
    """Upsert the films, persons and genres changed since the watermarks, and return the extract they were built from.

    The extract is a new folder in `extract_dir` with five tables. They hold the changed rows, the affected films, all
    links of those films, and the members those links reference. Related rows are looked up in the source by key,
    regardless of how many there are. Without watermarks, the whole source is extracted and the run is a full load.

    The new watermarks are computed from the initial read of the changed rows, so an edit made during the run is left
    for the next one. They are saved after all writes. Given `as_of`, the time up to which the source is current, edits
    already synced by earlier runs are skipped (see `ledger`).
    """
    watermark_store = MarkStore(spark, state_dir)
    indexes = {entity: open_index(spark, index_dir, entity) for entity in ENTITIES}
    previous_watermarks = watermark_store.load()
    cutoffs = compute_cutoffs(previous_watermarks, lookback)
    catalogue = open_source(spark, source)
    folder = f"{extract_dir}/{unique_name('changes')}"

    def get_changed_rows(tables: Catalogue, entity: Entity) -> DataFrame:
        rows = tables.rows(entity)
        return (
            rows.filter(is_changed(cutoffs, entity))
            if has_all_watermarks(previous_watermarks)
            else rows
        )

    pending_edits = None
    with Scratch(spark) as scratch:
        if has_all_watermarks(previous_watermarks):
            read_tasks = (
                partial(scratch.keep, get_changed_rows(catalogue, entity))
                for entity in ENTITIES
            )
            changes = dict(
                zip(ENTITIES, run_concurrently(spark, read_tasks), strict=True)
            )
            initial_read = catalogue.with_rows(changes)
            watermarks = collect_progress(
                compute_high_water_marks(initial_read, previous_watermarks, cutoffs)
            ).marks
            if as_of:
                pending_edits = PendingEdits(
                    initial_read, watermark_store, watermarks, lookback, as_of
                )
                changes = {
                    entity: rows.join(pending_edits.of(entity), "id", "left_semi")
                    for entity, rows in changes.items()
                }
            affected_rows = _extract_affected_rows(changes, catalogue, folder, scratch)
            extract = write_catalogue(
                affected_rows, folder, written=(FILMS, *LINK_TABLES.values())
            )
            extract = extract.with_hot_keys_of(catalogue)
        else:
            extract = write_catalogue(catalogue, folder)
            watermarks = collect_progress(
                compute_high_water_marks(extract, previous_watermarks, cutoffs)
            ).marks

    documents = {
        dimension: build_dimension_documents(
            get_changed_rows(extract, dimension), dimension
        )
        for dimension in DIMENSIONS
    }
    documents[FILM] = film_documents(extract)
    run_concurrently(
        spark,
        (partial(indexes[entity].merge, documents[entity]) for entity in ENTITIES),
    )
    watermark_store.save(watermarks, pending_edits and pending_edits.ledger)
    return extract


def _extract_affected_rows(
    changes: Mapping[Entity, DataFrame],
    catalogue: Catalogue,
    folder: str,
    scratch: Scratch,
) -> Catalogue:
    """Return the changed rows together with their related rows, which are looked up in the source by key.

    Films and their links are written directly to `folder`, and the keys for the next lookup are read back from there.
    The caller is responsible for writing the persons and genres.
    """

    def get_changed_and_referenced_rows(entity: Entity, ids: DataFrame) -> DataFrame:
        unchanged_ids = ids.distinct().join(changes[entity], "id", "left_anti")
        return changes[entity].unionByName(
            catalogue.rows_of(entity, unchanged_ids, scratch, keep=False)
        )

    def get_affected_film_ids(dimension: Entity) -> DataFrame:
        links = catalogue.links_of(
            dimension, dimension, changes[dimension], scratch, keep=False
        )
        return links.rows.selectExpr("root_id AS id")

    def extract_links_and_members(dimension: Entity) -> tuple[Links, DataFrame]:
        table = LINK_TABLES[dimension]
        link_rows = catalogue.links_of(
            dimension, FILM, dirty_film_keys, scratch, keep=False
        ).as_table(*table.schema.names)
        links = Links.of(
            write_table(link_rows, table_path(folder, table)), *table.schema.names
        )
        return links, get_changed_and_referenced_rows(dimension, links.member_ids())

    def run_per_dimension(func: Callable[[Entity], object]) -> list:
        return run_concurrently(
            catalogue.films.sparkSession,
            (partial(func, dimension) for dimension in DIMENSIONS),
        )

    films = write_table(
        get_changed_and_referenced_rows(
            FILM, union_all(run_per_dimension(get_affected_film_ids))
        ),
        table_path(folder, FILMS),
    )
    dirty_film_keys = KeySet.of(films.select("id"), scratch)
    (credits, persons), (genre_links, genres) = run_per_dimension(
        extract_links_and_members
    )
    return Catalogue(films, persons, genres, credits, genre_links)
