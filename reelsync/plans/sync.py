"""The load run: sync the three indexes with the source, then save the watermarks.

Watermarks and documents are derived from the same files, and the watermarks are saved after the last write. A run
interrupted at any point leaves the indexes readable and the watermarks unchanged, and the next run repeats its work
idempotently.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalogue import Catalogue
from reelsync.marks import DEFAULT_LOOKBACK, Cutoffs, compute_cutoffs
from reelsync.operators.changes import (
    collect_progress,
    get_changes_since,
    dirty_film_ids,
    compute_high_water_marks,
)
from reelsync.operators.documents import film_documents, build_dimension_documents
from reelsync.operators.orphans import orphans
from reelsync.operators.upserts import filter_new_or_renamed, classify_upserts
from reelsync.plans.progress import SyncRun
from reelsync.schemas import DIMENSIONS, ENTITIES, FILM, Entity
from reelsync.sources.indexes import init_index_from_copy, open_index
from reelsync.sources.keyed_table import KeyedTable
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.scratch import Scratch, materialise
from reelsync.sources.tables import open_catalogue


def sync_indexes(
    spark: SparkSession,
    source: str,
    index_dir: str,
    state_dir: str,
    *,
    incremental: bool = False,
    lookback: timedelta = DEFAULT_LOOKBACK,
    as_of: datetime | None = None,
) -> SyncRun:
    """Upsert film, person and genre documents into the stored indexes. Nothing is deleted.

    An incremental run rebuilds only the films that changed, either directly or through a person or genre. When the
    source is a snapshot, it reads only those films' links. Editing a link does not update any timestamp, so also
    schedule a full run or run the streaming job.

    Given `as_of`, the time up to which the source is current, an incremental run skips edits already synced by earlier
    runs (see `ledger`) and upserts only the edited persons and genres. Otherwise, all persons and genres are compared
    with their indexes.
    """
    watermark_store = MarkStore(spark, state_dir)
    indexes = {entity: open_index(spark, index_dir, entity) for entity in ENTITIES}
    catalogue = open_catalogue(spark, source)
    run = SyncRun(catalogue, watermark_store, lookback, incremental, as_of)
    dimension_tasks = [
        partial(_sync_dimension, indexes[entity], catalogue, run, entity)
        for entity in DIMENSIONS
    ]
    run.write_then_save_marks(
        partial(_sync_films, indexes[FILM], catalogue, run), *dimension_tasks
    )
    return run


def _sync_films(index: KeyedTable, catalogue: Catalogue, run: SyncRun) -> None:
    with Scratch(index.spark) as scratch:
        if run.full:
            # A full run overwrites all but the orphans. Find those by id first to avoid shuffling every document.
            existing_documents = index.read()
            orphan_ids = scratch.keep_if_large(
                orphans(
                    existing_documents.select("id"),
                    catalogue.films,
                    allow_empty_source=True,
                )
            )
            index.replace(
                film_documents(catalogue).unionByName(
                    existing_documents.join(orphan_ids, "id", "left_semi")
                )
            )
        elif run.edited:
            rebuild_films(index, catalogue, run.dirty_film_ids(scratch))


def _sync_dimension(
    index: KeyedTable, catalogue: Catalogue, run: SyncRun, dimension: Entity
) -> None:
    if not run.due:
        refresh_dimension(index, catalogue.rows(dimension), dimension)
    elif dimension in run.edited:
        with Scratch(index.spark) as scratch:
            index.merge(
                build_dimension_documents(
                    catalogue.rows_of(dimension, run.due.of(dimension), scratch),
                    dimension,
                )
            )


def rebuild_films(index: KeyedTable, catalogue: Catalogue, ids: DataFrame) -> None:
    """Rebuild and upsert the document of each existing film in `ids`, using all of its links."""
    with Scratch(index.spark) as scratch:
        index.merge(film_documents(catalogue.for_films(ids, scratch)))


def refresh_dimension(index: KeyedTable, rows: DataFrame, dimension: Entity) -> None:
    """Upsert person or genre documents, skipping those that are already up to date in the index."""
    index.merge(
        filter_new_or_renamed(build_dimension_documents(rows, dimension), index.read())
    )


def sync_edits(
    spark: SparkSession,
    source: str,
    index_dir: str,
    cutoffs: Cutoffs,
    entities: Sequence[Entity],
) -> DataFrame:
    """Propagate edits in `entities` to the film index. Returns the documents written, each with its `outcome`."""
    index = open_index(spark, index_dir, FILM)
    catalogue = open_catalogue(spark, source)
    dirty_ids = dirty_film_ids(
        catalogue, get_changes_since(catalogue, cutoffs, entities)
    )
    outcomes = materialise(classify_upserts(dirty_ids, index.read()))
    rebuild_films(index, catalogue, outcomes)
    return index.read().join(outcomes, "id")


def advance_watermarks(
    spark: SparkSession,
    source: str,
    state_dir: str,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Advance the watermarks to match the source without loading data, for indexes that were loaded by other means."""
    watermark_store = MarkStore(spark, state_dir)
    previous_watermarks = watermark_store.load()
    cutoffs = compute_cutoffs(previous_watermarks, lookback)
    progress = materialise(
        compute_high_water_marks(
            open_catalogue(spark, source), previous_watermarks, cutoffs
        )
    )
    watermark_store.save(collect_progress(progress).marks)
    return progress


def take_over(
    spark: SparkSession,
    copy_dir: str,
    index_dir: str,
    state_dir: str,
    copied_at: datetime,
) -> None:
    """Migrate from another loader: bootstrap from copies of its indexes and set every watermark to `copied_at`."""
    for entity in ENTITIES:
        init_index_from_copy(spark, copy_dir, index_dir, entity)
    MarkStore(spark, state_dir).save(dict.fromkeys(ENTITIES, copied_at))
