"""Maintenance jobs for the stored film index. Each is idempotent and ends in a single commit."""

from datetime import datetime

from pyspark.sql import DataFrame

from reelsync.catalogue import Catalogue
from reelsync.operators.bulk_log import get_latest_film_writes
from reelsync.operators.documents import film_documents, with_current_members
from reelsync.operators.drift import plan_repairs
from reelsync.operators.orphans import should_allow_deletes
from reelsync.operators.upserts import classify_upserts_by_version
from reelsync.sources.keyed_table import KeyedTable
from reelsync.sources.scratch import Scratch, materialise


def repair(
    index: KeyedTable, catalogue: Catalogue, *, allow_empty_source: bool = False
) -> DataFrame:
    """Apply and return the minimal writes that make the index match the source. Open the index before the source."""
    writes = plan_repairs(film_documents(catalogue), index.read())
    if not should_allow_deletes(catalogue.films, allow_empty_source):
        writes = writes.filter("action != 'delete'")
    writes = materialise(writes)
    _apply(index, writes)
    return writes


def restore(index: KeyedTable, bulk_calls: DataFrame, copied_at: datetime) -> None:
    """Roll a copy of the index forward by replaying the logged writes that were accepted after `copied_at`."""
    with Scratch(index.spark) as scratch:
        _apply(index, scratch.keep(get_latest_film_writes(bulk_calls, after=copied_at)))


def _apply(index: KeyedTable, writes: DataFrame) -> None:
    index.merge(
        upserts=writes.filter("action != 'delete'"),
        deletes=writes.filter("action = 'delete'"),
    )


def upsert_if_newer(index: KeyedTable, documents: DataFrame) -> DataFrame:
    """Upsert documents, skipping any that are older than the indexed version. Returns (id, outcome) for all ids."""
    outcomes = materialise(classify_upserts_by_version(documents, index.read()))
    index.merge(documents.join(outcomes.filter("outcome = 'kept'"), "id", "left_anti"))
    return outcomes


def refresh_members(index: KeyedTable, persons: DataFrame, genres: DataFrame) -> None:
    """Update member names in the indexed documents and drop deleted members, without reading the link tables."""
    index.replace(with_current_members(index.read(), persons, genres))
