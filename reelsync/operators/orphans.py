"""Reconciliation of the ids in an index against its source table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull, lit

log = logging.getLogger(__name__)


def should_allow_deletes(source: DataFrame, allow_empty_source: bool = False) -> bool:
    """Return whether it is safe to delete based on `source`. An empty source is more likely a failed extract than a purge."""
    if allow_empty_source or not source.isEmpty():
        return True
    log.warning("A source table is empty, so nothing is deleted from its index.")
    return False


def orphans(
    index: DataFrame, source: DataFrame, *, allow_empty_source: bool = False
) -> DataFrame:
    """Return the rows of `index` whose id is not in `source`. An empty source yields none unless `allow_empty_source`."""
    if not should_allow_deletes(source, allow_empty_source):
        return index.filter(lit(False))
    return index.join(source.select("id"), "id", "left_anti")


def compare_id_counts(index: DataFrame, source: DataFrame) -> DataFrame:
    """Return one row of exact counts: documents, source_rows, missing (source only) and orphans (index only)."""
    joined = index.selectExpr("id", "true AS indexed").join(
        source.selectExpr("id", "true AS in_source"), "id", "full"
    )
    return joined.agg(
        count("indexed").alias("documents"),
        count("in_source").alias("source_rows"),
        count_if(isnull("indexed")).alias("missing"),
        count_if(isnull("in_source")).alias("orphans"),
    )
