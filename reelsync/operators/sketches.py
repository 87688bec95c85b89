"""Approximate queries using small, mergeable sketches, for cases where an exact result would need a large shuffle."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from reelsync.catalogue import Catalogue
from reelsync.functions.timestamps import utc_date
from reelsync.operators.combine import union_all
from reelsync.operators.feed import FILM_EVENT_ENTITIES
from reelsync.operators.links import Links
from reelsync.operators.orphans import should_allow_deletes
from reelsync.schemas import DIMENSIONS, Entity
from reelsync.sources.scratch import Scratch

SIZE_PERMILLES = (500, 900, 990, 1000)

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a key's count is below 0.1% of all rows.
_TRACKED_KEYS = 3_000
_PARTITIONS_PER_MERGE = 256
# Midpoint between the share at which a key must be reported (1%) and the share below which it must not be (0.5%).
_FREQUENT_SHARE = 0.0075
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14


def estimate_document_sizes(
    actions: DataFrame, permilles: Sequence[int] = SIZE_PERMILLES
) -> DataFrame:
    """Estimate per-index size quantiles, in UTF-8 bytes, of the complete documents from `explode_request_actions`.

    The count and the maximum (1000 permille) are exact.
    """
    documents = actions.filter(
        "action = 'index' AND index_name IS NOT NULL AND is_whole"
    )
    size = octet_length("document_line").cast("long")
    size_stats = documents.groupBy("index_name").agg(
        count("*").alias("documents"),
        percentile_approx(
            size, [permille / 1000 for permille in permilles], _QUANTILE_ACCURACY
        ).alias("size"),
        F.max(size).alias("greatest"),
    )
    quantiles = size_stats.select(
        "index_name",
        "documents",
        "greatest",
        inline(arrays_zip(lit(list(permilles)).alias("permille"), "size")),
    )
    return quantiles.selectExpr(
        "index_name",
        "permille",
        "documents",
        "if(permille = 1000, greatest, size) AS size_bytes",
    )


def find_frequent_members(links: Links) -> DataFrame:
    """Return (id, link_rows, total_rows) for the members that account for about 1% or more of the link rows.

    Every member with at least 1% is reported, and none with under 0.5%. Runs in one pass with a fixed-size
    frequent-items sketch per partition, merged in two levels, so there is no shuffle by member key.
    """
    member_rows = links.rows.filter("member_id IS NOT NULL").withColumn(
        "partition", spark_partition_id()
    )
    sketches = member_rows.groupBy(expr(f"partition DIV {_PARTITIONS_PER_MERGE}")).agg(
        expr(f"approx_top_k_accumulate(member_id, {_TRACKED_KEYS})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail when combining zero sketches.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_KEYS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = merged.selectExpr(
        "total_rows",
        f"inline(approx_top_k_estimate(sketch, {ceil(2 / _FREQUENT_SHARE)}))",
    )
    frequent = top_k.filter(col("count") >= _FREQUENT_SHARE * col("total_rows"))
    return frequent.selectExpr("item AS id", "count AS link_rows", "total_rows")


def estimate_rebuild_load(notices: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return (period, films): the approximate distinct count of films affected by `notices`, per UTC day and for 'all'.

    The films of each changed person or genre are sketched once, and the sketch is merged into each day it changed.
    This avoids fanning out the link rows by day.
    """
    day = utc_date("changed_at").cast("string").alias("day")
    changes = Scratch(notices.sparkSession).keep_if_large(
        notices.select("entity", "row_id", day).dropna().distinct()
    )
    direct = changes.filter(col("entity").isin(*FILM_EVENT_ENTITIES))
    direct = direct.groupBy("day").agg(_film_sketch("row_id"))

    def sketch_linked_films(dimension: Entity) -> DataFrame:
        member_changes = changes.filter(col("entity") == dimension.name).selectExpr(
            "row_id AS id", "day"
        )
        links = (
            catalogue.links(dimension)
            .of_members(member_changes)
            .rows.filter("root_id IS NOT NULL")
        )
        member_sketches = links.groupBy(col("member_id").alias("id")).agg(
            _film_sketch("root_id")
        )
        return member_changes.join(member_sketches, "id").select("day", "films")

    # Include an empty sketch so that the 'all' row exists even when no films are affected.
    empty_sketch = changes.filter(lit(False)).agg(
        lit("all").alias("day"), _film_sketch("row_id")
    )
    sketches = union_all([direct, *map(sketch_linked_films, DIMENSIONS), empty_sketch])
    periods = sketches.selectExpr("explode(array(day, 'all')) AS period", "films")
    return periods.groupBy("period").agg(
        hll_sketch_estimate(hll_union_agg("films")).alias("films")
    )


def _film_sketch(film_id: str) -> Column:
    return hll_sketch_agg(film_id, _HLL_BITS).alias("films")


def find_approx_orphans(index: DataFrame, source: DataFrame) -> DataFrame:
    """Return the `id` of nearly every document missing from the source, or no rows if the source is empty.

    Ids are compared by 64-bit hash. At eight bytes per row, Spark can broadcast a source several times larger, and
    otherwise sorts integers instead of strings. A hash collision can cause a false negative but never a false positive.
    """
    if not should_allow_deletes(source):
        return index.select("id").filter(lit(False))
    id_hash = xxhash64("id").alias("id_hash")
    return (
        index.select("id", id_hash)
        .join(source.select(id_hash), "id_hash", "left_anti")
        .select("id")
    )
