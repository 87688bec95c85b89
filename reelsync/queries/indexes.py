"""Index maintenance queries: upserts, deletes, repairs and exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, lit, posexplode

from reelsync.operators import paging
from reelsync.operators.combine import union_with_label, with_exists_flag
from reelsync.operators.documents import film_documents, explode_links
from reelsync.operators.feed import get_deleted_film_ids, get_changed_ids
from reelsync.plans import maintenance
from reelsync.plans.reconcile import remove_orphans, request_deletes_from_search
from reelsync.plans.sync import rebuild_films
from reelsync.queries.workspace import Workspace, copied_at
from reelsync.schemas import (
    BULK_CALLS,
    CHANGE_FEED,
    DIMENSIONS,
    FILM,
    FILM_INDEX,
    GENRES,
    PERSONS,
    SEARCH_PAGES,
    Entity,
)
from reelsync.session import run_concurrently
from reelsync.sources.tables import open_catalogue, open_tables, read_table, write_table


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert full documents by id for the films in the change feed, and return the updated film index."""
    index = Workspace(spark).adopt(data_dir, FILM)
    rebuild_films(
        index,
        open_catalogue(spark, data_dir),
        get_changed_ids(read_table(spark, data_dir, CHANGE_FEED), FILM),
    )
    return index.read()


def index_upsert_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every film unless the indexed version is newer, and return the index with each document's outcome."""
    index = Workspace(spark).adopt(data_dir, FILM)
    outcomes_df = maintenance.upsert_if_newer(
        index, film_documents(open_catalogue(spark, data_dir))
    )
    return index.read().join(outcomes_df, "id")


def index_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove films whose latest change event is a delete, and return the index. Does not read the source tables."""
    index = Workspace(spark).adopt(data_dir, FILM)
    index.merge(deletes=get_deleted_film_ids(read_table(spark, data_dir, CHANGE_FEED)))
    return index.read()


def index_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and return the minimal set of writes that makes the film index match the source."""
    index = Workspace(spark).adopt(data_dir, FILM)
    return maintenance.repair(index, open_catalogue(spark, data_dir))


def index_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the film index from its snapshot by replaying the accepted writes logged since then."""
    index = Workspace(spark).adopt(data_dir, FILM)
    maintenance.restore(
        index, read_table(spark, data_dir, BULK_CALLS), copied_at(spark)
    )
    return index.read()


def index_refresh_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh person and genre names in the film index, drop deleted persons and genres, and return the index."""
    index = Workspace(spark).adopt(data_dir, FILM)
    maintenance.refresh_members(index, *open_tables(spark, data_dir, [PERSONS, GENRES]))
    return index.read()


def reconcile_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily reconciliation that removes films deleted from the source, and return the updated film index."""
    workspace = Workspace(spark)
    workspace.adopt(data_dir, FILM)
    return remove_orphans(spark, data_dir, workspace.index_dir).remaining


def reconcile_dimension_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove deleted persons and genres from their indexes, and return the original documents with a `removed` flag."""
    workspace = Workspace(spark)

    def reconcile_dimension(dimension: Entity) -> tuple[str, DataFrame]:
        original_df = workspace.adopt(data_dir, dimension).read()
        removed_ids_df = remove_orphans(
            spark, data_dir, workspace.index_dir, dimension
        ).removed_ids
        return dimension.index_name, with_exists_flag(
            original_df, "id", removed_ids_df, "removed"
        )

    reports = run_concurrently(
        spark, (partial(reconcile_dimension, dimension) for dimension in DIMENSIONS)
    )
    return union_with_label("index_name", dict(reports))


def reconcile_deletes_from_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write delete requests for films found in logged search pages but not in the source, and return those films."""
    orphans_df = request_deletes_from_search(
        read_table(spark, data_dir, SEARCH_PAGES), data_dir, Workspace(spark).output
    )
    return orphans_df.select(
        "id", lit(FILM.index_name).alias("index_name"), "last_seen"
    )


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of every document in the film index."""
    return read_table(spark, data_dir, FILM_INDEX).select("id")


def index_page(spark: SparkSession, data_dir: str, offset: int = 30) -> DataFrame:
    """Return one page of film documents in creation order. The default offset selects the third page."""
    return paging.page(read_table(spark, data_dir, FILM_INDEX), offset)


def index_paged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the film index ids as numbered pages in creation order, and return each document's page and position."""
    pages_df = write_table(
        paging.paginate_ids(read_table(spark, data_dir, FILM_INDEX)),
        Workspace(spark).output,
    )
    hits_df = pages_df.select(
        "page_from", posexplode(arrays_zip("ids", "created")).alias("position", "hit")
    )
    return hits_df.selectExpr(
        "hit.ids AS id", "hit.created", "page_from", "position + 1 AS hit_no"
    )


def index_to_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the film index into one row per genre, actor, writer and director of each film."""
    return explode_links(read_table(spark, data_dir, FILM_INDEX))
