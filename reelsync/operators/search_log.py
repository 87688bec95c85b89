"""Parsing and auditing of pages logged during film index scans. A page is readable if it is complete JSON with hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from reelsync.functions.wire import get_hit_ids, get_total_hits, parse_search_response


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each response body into `total` and `ids`. `ids` is null if the page is unreadable."""
    results = pages.withColumn("result", parse_search_response(col("response_body")))
    return results.withColumns(
        {"total": get_total_hits(col("result")), "ids": get_hit_ids(col("result"))}
    ).drop("result")


def hits(pages: DataFrame) -> DataFrame:
    """Return one row per hit, with a 1-based `hit_no`, plus one row with `problem` and `evidence` per unreadable page."""
    validated = _parse_pages(pages).withColumns(
        {
            "problem": when(isnull("ids"), "unreadable_page"),
            "evidence": when(isnull("ids"), col("response_body")),
        }
    )
    exploded = validated.select("*", posexplode_outer("ids").alias("position", "id"))
    return exploded.filter("position IS NOT NULL OR problem IS NOT NULL").selectExpr(
        "fetch_id",
        "position + 1 AS hit_no",
        "scan_id",
        "id",
        "total",
        "fetched_at",
        "problem",
        "evidence",
    )


def last_seen(hits_df: DataFrame) -> DataFrame:
    """Return (id, last_seen) with the latest fetch time of each id in the output of `hits`."""
    return (
        hits_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("fetched_at").alias("last_seen"))
    )


def audit_scans(pages: DataFrame) -> DataFrame:
    """Check whether each scan returned at least as many distinct ids as the index reported.

    Only the latest readable fetch of each page is used. Totals are rolled up from page to id to scan, so the log is
    parsed once and a large scan stays distributed across tasks until the small final aggregation.
    """
    readable_fetch = when(
        isnotnull("ids"), struct("fetched_at", "fetch_id", "total", "ids")
    )
    per_page = (
        _parse_pages(pages)
        .groupBy("scan_id", "page_from")
        .agg(
            count("*").alias("fetches"),
            count_if(isnull("ids")).alias("unreadable"),
            F.max(readable_fetch).alias("used"),
        )
    )
    per_hit = per_page.selectExpr(
        "scan_id",
        "fetches",
        "unreadable",
        "used IS NOT NULL AS is_used",
        "used.total",
        "posexplode_outer(used.ids) AS (position, id)",
    )
    is_first_in_page = coalesce("position", lit(0)) == 0
    per_id = per_hit.groupBy("scan_id", "id").agg(
        F.sum(when(is_first_in_page, col("fetches"))).alias("fetches"),
        F.sum(when(is_first_in_page, col("unreadable"))).alias("unreadable"),
        count_if(is_first_in_page & col("is_used")).alias("pages"),
        F.max("total").alias("total"),
        count("id").alias("times_seen"),
    )
    per_scan = per_id.groupBy("scan_id").agg(
        *(F.sum(name).alias(name) for name in ("fetches", "unreadable", "pages")),
        F.max("total").alias("reported_total"),
        count("id").alias("distinct_ids"),
        count_if(col("times_seen") > 1).alias("repeated_ids"),
    )
    return per_scan.withColumn(
        "complete", expr("coalesce(distinct_ids >= reported_total, false)")
    )
