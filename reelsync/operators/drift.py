"""Detect drift between indexed documents and freshly built ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from reelsync.operators.combine import with_exists_flag
from reelsync.schemas import (
    FILM_DOCUMENT_SCHEMA,
    FILM_LISTS_SCHEMA,
    FILMS,
    MEMBER_LISTS,
)

_COMPARED_FIELDS = [name for name in FILM_DOCUMENT_SCHEMA.names if name != "id"]


def detect_drift(fresh: DataFrame, index: DataFrame) -> DataFrame:
    """Return (id, status, differing) for ids on either side. `status` is 'missing', 'orphan', 'stale' or 'current'."""
    return _compare_documents(fresh, index).select("id", "status", "differing")


def plan_repairs(fresh: DataFrame, index: DataFrame) -> DataFrame:
    """Return the minimal writes to reconcile the index: an `action` ('insert', 'replace' or 'delete') and document."""
    action = expr(
        "CASE status WHEN 'missing' THEN 'insert' WHEN 'stale' THEN 'replace' ELSE 'delete' END"
    )
    return (
        _compare_documents(fresh, index)
        .filter("status != 'current'")
        .select(action.alias("action"), "id", "fresh.*")
    )


def classify_drift_causes(fresh: DataFrame, index: DataFrame) -> DataFrame:
    """Return (id, cause) per missing or stale document. Causes in priority order: 'missing', 'columns', 'lists'."""
    cause = (
        when(col("status") == "missing", "missing")
        .when(arrays_overlap("differing", lit(FILMS.schema.names)), "columns")
        .otherwise("lists")
    )
    return (
        _compare_documents(fresh, index, "left")
        .filter("status != 'current'")
        .select("id", cause.alias("cause"))
    )


def _compare_documents(
    fresh: DataFrame, index: DataFrame, how: str = "full"
) -> DataFrame:
    differing = array_compact(
        array(*(when(~_field_matches(name), name) for name in sorted(_COMPARED_FIELDS)))
    )
    on_both_sides = isnotnull("fresh") & isnotnull("indexed")
    status = (
        when(isnull("indexed"), "missing")
        .when(isnull("fresh"), "orphan")
        .when(size("differing") > 0, "stale")
        .otherwise("current")
    )
    joined = _join_documents(fresh, index, how).withColumn(
        "differing", when(on_both_sides, differing).otherwise(array())
    )
    return joined.withColumn("status", status)


def _join_documents(fresh: DataFrame, index: DataFrame, how: str) -> DataFrame:
    document = struct(*_COMPARED_FIELDS)
    return fresh.select("id", document.alias("fresh")).join(
        index.select("id", document.alias("indexed")), "id", how
    )


def _field_matches(name: str) -> Column:
    """Compare a field with null-safe equality. Lists ignore order, and a null indexed list is treated as empty."""
    if name not in FILM_LISTS_SCHEMA.names:
        return expr(f"fresh.{name} <=> indexed.{name}")
    return expr(
        f"fresh.{name} <=> indexed.{name} OR sort_array(fresh.{name}) <=> sort_array(coalesce(indexed.{name}, array()))"
    )


def diff_members(fresh: DataFrame, index: DataFrame) -> DataFrame:
    """For films on both sides, return each list member that a sync would have 'added', 'removed' or 'renamed'.

    Only lists that differ are exploded, and their entries stay in the same partition as their film.
    """
    list_structs = [
        when(
            ~_field_matches(name),
            struct(
                lit(name).alias("list_name"),
                lit(side).alias("side"),
                col(side)[name].alias("entries"),
            ),
        )
        for name in MEMBER_LISTS
        for side in ("fresh", "indexed")
    ]
    lists = _join_documents(fresh, index, "inner").select(
        col("id").alias("film_id"), inline(array(*list_structs))
    )
    entries = lists.select("film_id", "list_name", "side", inline("entries")).filter(
        "id IS NOT NULL"
    )
    is_fresh = col("side") == "fresh"
    members = entries.groupBy("film_id", "list_name", col("id").alias("member_id")).agg(
        bool_or(~is_fresh).alias("was_listed"),
        bool_or(is_fresh).alias("is_listed"),
        F.min(when(~is_fresh, col("name"))).alias("old_name"),
        F.min(when(is_fresh, col("name"))).alias("new_name"),
    )
    change_type = (
        when(~col("was_listed"), "added")
        .when(~col("is_listed"), "removed")
        .when(~equal_null("old_name", "new_name"), "renamed")
    )
    changes = members.select(
        "film_id",
        "list_name",
        "member_id",
        change_type.alias("change"),
        "old_name",
        "new_name",
    )
    return changes.filter("change IS NOT NULL")


def find_unindexed_members(
    films: DataFrame, list_names: list[str], member_index: DataFrame, source: DataFrame
) -> DataFrame:
    """Return (id, films, in_source) for each id in the given film document lists that is not in `member_index`."""
    member_ids = array_distinct(
        concat(*(coalesce(f"{name}.id", array()) for name in list_names))
    )
    referenced_ids = films.select(explode(member_ids).alias("id")).filter(
        "id IS NOT NULL"
    )
    unindexed = referenced_ids.groupBy("id").agg(count("*").alias("films"))
    unindexed = (
        with_exists_flag(unindexed, "id", member_index, "indexed")
        .filter("NOT indexed")
        .drop("indexed")
    )
    return with_exists_flag(unindexed, "id", source, "in_source")
