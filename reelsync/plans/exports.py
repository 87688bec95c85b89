"""Export index writes as bulk request files, for a search service that Spark can't connect to."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelsync.catalogue import Catalogue
from reelsync.operators.bulk_actions import (
    build_catalogue_upserts,
    build_delete_actions,
)
from reelsync.operators.bulk_log import get_actions_to_retry, get_indexed_document_keys
from reelsync.operators.combine import union_with_label, union_all
from reelsync.operators.orphans import orphans
from reelsync.operators.search_log import hits, last_seen
from reelsync.schemas import BULK_CALLS, ENTITIES, FILM, SEARCH_PAGES, Entity
from reelsync.sources.request_files import FileLimits, publish_requests, write_requests
from reelsync.sources.scratch import Scratch
from reelsync.sources.tables import checked_table, open_tables, write_table


def export_upserts(
    catalogue: Catalogue, target: str, limits: FileLimits = FileLimits()
) -> None:
    """Write upsert requests for every film, person and genre document."""
    write_requests(build_catalogue_upserts(catalogue), target, limits)


def export_deletes(
    indexes: Mapping[Entity, DataFrame],
    catalogue: Catalogue,
    target: str,
    limits: FileLimits = FileLimits(),
    *,
    allow_empty_source: bool = False,
) -> None:
    """Write delete requests for each index's orphans, without modifying the indexes."""
    sources = {entity: catalogue.rows(entity) for entity in indexes}
    write_requests(
        _build_orphan_deletes(indexes, sources, allow_empty_source), target, limits
    )


def request_deletes(
    spark: SparkSession,
    source: str,
    copy_dir: str,
    target: str,
    copied_at: datetime,
    *,
    write_log_dir: str | None = None,
    search_log_dir: str | None = None,
    allow_empty_source: bool = False,
    limits: FileLimits = FileLimits(),
) -> str:
    """Publish the daily delete run's outstanding deletes as request files in `target`, and return their folder.

    The current index contents are derived from the copies in `copy_dir` and the writes logged since `copied_at`.
    With `search_log_dir`, the hits from the fetched search pages replace the film index copy. The indexed ids are
    materialised before the source is opened, so a row inserted and indexed concurrently is never mistaken for an
    orphan. An empty source table produces no deletes unless `allow_empty_source` is set. A rerun replaces the
    previous run's requests.
    """

    def read_indexed_ids(entity: Entity) -> DataFrame:
        if entity == FILM and search_log_dir:
            return last_seen(
                hits(checked_table(spark, search_log_dir, SEARCH_PAGES))
            ).select("id")
        return checked_table(spark, copy_dir, entity.index_copy).select("id")

    indexed_keys = union_with_label(
        "index_name",
        {entity.index_name: read_indexed_ids(entity) for entity in ENTITIES},
    )
    if write_log_dir:
        indexed_keys = get_indexed_document_keys(
            indexed_keys, checked_table(spark, write_log_dir, BULK_CALLS), copied_at
        )
    with Scratch(spark) as scratch:
        indexed_keys = scratch.keep(indexed_keys)
        indexes = {
            entity: indexed_keys.filter(col("index_name") == entity.index_name)
            for entity in ENTITIES
        }
        sources = dict(
            zip(
                ENTITIES,
                open_tables(spark, source, [entity.source for entity in ENTITIES]),
                strict=True,
            )
        )
        return publish_requests(
            _build_orphan_deletes(indexes, sources, allow_empty_source), target, limits
        )


def export_retries(
    bulk_calls: DataFrame, target: str, limits: FileLimits = FileLimits()
) -> DataFrame:
    """Write the retryable logged actions to `target/actions` and their requests to `target/requests`.

    Returns the actions.
    """
    retries = write_table(get_actions_to_retry(bulk_calls), f"{target}/actions")
    write_requests(retries, f"{target}/requests", limits)
    return retries


def _build_orphan_deletes(
    indexes: Mapping[Entity, DataFrame],
    sources: Mapping[Entity, DataFrame],
    allow_empty_source: bool,
) -> DataFrame:
    return union_all(
        build_delete_actions(
            orphans(index, sources[entity], allow_empty_source=allow_empty_source),
            entity.index_name,
        )
        for entity, index in indexes.items()
    )
