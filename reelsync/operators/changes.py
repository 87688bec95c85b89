"""Detect changed source rows from their `modified` columns and find the affected films."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    unix_micros,
)

from reelsync.catalogue import Catalogue
from reelsync.marks import Cutoffs, Watermarks, instant_from_micros
from reelsync.operators.combine import union_with_label, union_all
from reelsync.operators.ordering import add_row_numbers
from reelsync.schemas import (
    DIMENSIONS,
    ENTITIES,
    FILM,
    GENRE,
    TIMESTAMP,
    PERSON,
    Entity,
)
from reelsync.sources.scratch import Scratch

# Number of changed rows per chunk.
DEFAULT_CHUNK_SIZE = 100

# Maps each entity to the (id, modified) of its changed rows.
Changes = Mapping[Entity, DataFrame]


def changed_rows(catalogue: Catalogue, cutoffs: Cutoffs, entity: Entity) -> DataFrame:
    """Return (id, modified) for rows modified strictly after the table's cutoff, using predicate pushdown."""
    return (
        catalogue.rows(entity)
        .filter(is_changed(cutoffs, entity))
        .select("id", "modified")
    )


def is_changed(cutoffs: Cutoffs, entity: Entity) -> Column:
    cutoff = cutoffs.get(entity)
    modified = col("modified")
    return modified.isNotNull() if cutoff is None else modified > lit(cutoff)


def get_all_changed_rows(catalogue: Catalogue, cutoffs: Cutoffs) -> DataFrame:
    """Return (entity, id, modified) for all changed films, persons and genres."""
    return union_with_label(
        "entity",
        {entity.name: changed_rows(catalogue, cutoffs, entity) for entity in ENTITIES},
    )


def get_changes_since(
    catalogue: Catalogue,
    cutoffs: Cutoffs,
    entities: Sequence[Entity] = ENTITIES,
    *,
    scratch: Scratch | None = None,
) -> Changes:
    """Return the changed rows for each of the given entities.

    Spark can't estimate how many rows of a large table have changed, so they are materialized in `scratch`. If the
    result is small, it is then broadcast, which avoids shuffling the link tables.
    """
    scratch = scratch or Scratch(catalogue.films.sparkSession)
    return {
        entity: scratch.keep_if_large(changed_rows(catalogue, cutoffs, entity))
        for entity in entities
    }


def map_changes_to_films(
    catalogue: Catalogue, changes: Changes, scratch: Scratch | None = None
) -> DataFrame:
    """Return (entity, id, changed_id, modified) per link from a changed row to film `id`, which may no longer exist."""

    def map_to_films(entity: Entity, changed: DataFrame) -> DataFrame:
        if entity == FILM:
            return changed.selectExpr("id", "id AS changed_id", "modified")
        linked = catalogue.links_to(entity, changed, scratch)
        return linked.rows.selectExpr(
            "root_id AS id", "member_id AS changed_id", "modified"
        )

    return union_with_label(
        "entity",
        {
            entity.name: map_to_films(entity, changed)
            for entity, changed in changes.items()
        },
    )


def dirty_film_ids(catalogue: Catalogue, changes: Changes) -> DataFrame:
    """Return the `id` of each existing film that changed or is linked, in any role, to a changed person or genre."""
    affected_ids = map_changes_to_films(catalogue, changes).select("id").distinct()
    return catalogue.films.select("id").join(affected_ids, "id")


def summarize_film_changes(catalogue: Catalogue, changes: Changes) -> DataFrame:
    """Return, per affected film, whether it changed, its changed person and genre counts and the latest change time."""
    entity = col("entity")
    summary = (
        map_changes_to_films(catalogue, changes)
        .distinct()
        .groupBy("id")
        .agg(
            bool_or(entity == FILM.name).alias("film_changed"),
            count_if(entity == PERSON.name).alias("changed_persons"),
            count_if(entity == GENRE.name).alias("changed_genres"),
            F.max("modified").alias("latest_change"),
        )
    )
    return summary.join(catalogue.films.select("id"), "id")


def get_oldest_changes(
    catalogue: Catalogue, cutoffs: Cutoffs, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return the next chunk of changed persons and the next chunk of changed genres, each ranked oldest first."""
    chunks = {
        dimension.name: _get_next_chunk(catalogue, cutoffs, dimension, chunk_size)
        for dimension in DIMENSIONS
    }
    row_number = F.row_number().over(
        Window.partitionBy("entity").orderBy("modified", "id")
    )
    return union_with_label("entity", chunks).select(
        "entity", row_number.alias("place"), "id", "modified"
    )


def get_oldest_affected_films(
    catalogue: Catalogue, cutoffs: Cutoffs, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Return the first `chunk_size` link rows for each dimension's next chunk, least recently modified films first."""
    order_by = [asc_nulls_last("film_modified"), "film_id"]

    def get_oldest_links(dimension: Entity) -> DataFrame:
        chunk = _get_next_chunk(catalogue, cutoffs, dimension, chunk_size)
        links = (
            catalogue.links(dimension)
            .of_members(chunk)
            .join_roots(catalogue.films.select("id", "modified"))
        )
        return (
            links.rows.selectExpr("root_id AS film_id", "modified AS film_modified")
            .orderBy(*order_by)
            .limit(chunk_size)
        )

    links = union_with_label(
        "entity",
        {dimension.name: get_oldest_links(dimension) for dimension in DIMENSIONS},
    )
    row_number = F.row_number().over(Window.partitionBy("entity").orderBy(*order_by))
    return links.select("entity", row_number.alias("place"), "film_id", "film_modified")


def _get_next_chunk(
    catalogue: Catalogue, cutoffs: Cutoffs, entity: Entity, chunk_size: int
) -> DataFrame:
    return (
        changed_rows(catalogue, cutoffs, entity)
        .orderBy("modified", "id")
        .limit(chunk_size)
    )


def chunk_changes(
    changes: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Split (entity, id, modified) rows into chunks. The cursor is (modified, id), so ties never skip a row."""
    numbered = add_row_numbers(changes, ["entity"], ["modified", "id"], "position")
    cursor = struct("modified", "id")
    chunks = numbered.groupBy(
        "entity", expr(f"position DIV {chunk_size:d} + 1").alias("chunk_no")
    ).agg(
        count("*").cast("int").alias("row_count"),
        F.min(cursor).alias("head"),
        F.max(cursor).alias("tail"),
    )
    return chunks.selectExpr(
        "entity",
        "chunk_no",
        "row_count",
        "head.modified AS first_modified",
        "head.id AS first_id",
        "tail.modified AS last_modified",
        "tail.id AS last_id",
    )


def compute_high_water_marks(
    catalogue: Catalogue, previous: Watermarks, cutoffs: Cutoffs
) -> DataFrame:
    """Return (source, mark, rows_read) per table. Watermarks come from the data, not the clock, and never decrease."""

    def compute_watermark(entity: Entity) -> DataFrame:
        watermark = greatest(
            F.max("modified"), lit(previous.get(entity)).cast(TIMESTAMP)
        )
        return changed_rows(catalogue, cutoffs, entity).agg(
            lit(entity.source.name).alias("source"),
            watermark.alias("mark"),
            count("*").alias("rows_read"),
        )

    return union_all(map(compute_watermark, ENTITIES))


class SyncProgress(NamedTuple):
    marks: Watermarks
    rows_read: Mapping[Entity, int]


def collect_progress(progress: DataFrame) -> SyncProgress:
    """Collect the three rows of `compute_high_water_marks` to the driver as Python values."""
    rows_by_source = {
        row.source: row
        for row in progress.withColumn("mark", unix_micros("mark")).collect()
    }
    watermarks = {
        entity: instant_from_micros(rows_by_source[entity.source.name].mark)
        for entity in ENTITIES
    }
    return SyncProgress(
        watermarks,
        {entity: rows_by_source[entity.source.name].rows_read for entity in ENTITIES},
    )


def compute_change_fanout(catalogue: Catalogue, cutoffs: Cutoffs) -> DataFrame:
    """For every person and genre, count the link rows and films a change would affect, and flag whether it changed."""

    def compute_fanout(dimension: Entity) -> DataFrame:
        pairs = (
            catalogue.links(dimension)
            .pairs(count("*").alias("rows"))
            .join_roots(catalogue.films.select("id"))
        )
        counts = pairs.rows.groupBy(col("member_id").alias("id")).agg(
            F.sum("rows").alias("link_rows"), count("*").alias("films")
        )
        members = catalogue.rows(dimension).select(
            "id", is_changed(cutoffs, dimension).alias("changed")
        )
        joined = members.join(counts, "id", "left").select(
            "id", "link_rows", "films", "changed"
        )
        return joined.fillna({"link_rows": 0, "films": 0, "changed": False})

    return union_with_label(
        "entity",
        {dimension.name: compute_fanout(dimension) for dimension in DIMENSIONS},
    )
