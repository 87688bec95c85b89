"""The delete run: remove orphaned documents, whose source row no longer exists."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelsync.operators.bulk_actions import build_delete_actions
from reelsync.operators.orphans import orphans
from reelsync.operators.search_log import hits, last_seen
from reelsync.schemas import FILM, Entity
from reelsync.sources.commits import retry_on_conflict
from reelsync.sources.files import unique_name
from reelsync.sources.indexes import open_index
from reelsync.sources.quarantine import write_with_quarantine
from reelsync.sources.request_files import FileLimits, write_requests
from reelsync.sources.tables import open_tables, write_table


class ReconcileResult(NamedTuple):
    removed_ids: DataFrame
    remaining: DataFrame


def remove_orphans(
    spark: SparkSession,
    source: str,
    index_dir: str,
    entity: Entity = FILM,
    *,
    allow_empty_source: bool = False,
) -> ReconcileResult:
    """Remove the orphans from one stored index, after writing their ids to a new folder in `index_dir/removed`.

    The index version is pinned before the source is opened, so a row inserted and indexed concurrently is never
    mistaken for an orphan. If a concurrent sync commits to the index first, the orphans already found are rechecked
    against the latest source. An empty source removes nothing unless `allow_empty_source` is set.
    """
    removed_ids = None

    def attempt_removal() -> ReconcileResult:
        nonlocal removed_ids
        index = open_index(spark, index_dir, entity)
        (source_rows,) = open_tables(spark, source, [entity.source])
        candidate_ids = (
            index.read().select("id") if removed_ids is None else removed_ids
        )
        audit_path = f"{index_dir}/removed/{unique_name(f'{entity.index_name}-{index.version + 1}')}"
        removed_ids = write_table(
            orphans(candidate_ids, source_rows, allow_empty_source=allow_empty_source),
            audit_path,
        )
        index.merge(deletes=removed_ids)
        return ReconcileResult(removed_ids, index.read())

    return retry_on_conflict(attempt_removal)


def request_deletes_from_search(
    pages: DataFrame,
    source: str,
    target: str,
    *,
    allow_empty_source: bool = False,
    limits: FileLimits = FileLimits(),
) -> DataFrame:
    """Write delete requests for films that appear in the fetched search pages but not in the source.

    Writes `hits` (including the quarantined malformed pages), `orphans` and `requests` under `target`. Returns the
    orphans as (id, last_seen).
    """
    indexed_films = last_seen(
        write_with_quarantine(hits(pages), f"{target}/hits").parsed
    )
    (films,) = open_tables(pages.sparkSession, source, [FILM.source])
    orphaned_films = write_table(
        orphans(indexed_films, films, allow_empty_source=allow_empty_source),
        f"{target}/orphans",
    )
    write_requests(
        build_delete_actions(orphaned_films, FILM.index_name),
        f"{target}/requests",
        limits,
    )
    return orphaned_films
