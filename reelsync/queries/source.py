"""Queries that read, snapshot and validate the source tables."""

from pyspark.sql import DataFrame, SparkSession

from reelsync.operators import link_checks
from reelsync.operators.combine import union_with_label
from reelsync.operators.profile import profile_columns
from reelsync.plans.snapshot import take_snapshot, validate_links
from reelsync.queries.workspace import Workspace
from reelsync.schemas import CREDITS, FILMS, Table
from reelsync.sources.tables import (
    checked_table,
    open_catalogue,
    read_catalogue,
    read_table,
)


def table_scan(spark: SparkSession, data_dir: str, table: Table = CREDITS) -> DataFrame:
    """Read a source table (credits by default) after validating its stored schema against the declared schema."""
    return checked_table(spark, data_dir, table)


def source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of every film in the source."""
    return read_table(spark, data_dir, FILMS).select("id")


def source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the five source tables, and return row, null and distinct counts for each column."""
    snapshot = take_snapshot(open_catalogue(spark, data_dir), Workspace(spark).output)
    return union_with_label(
        "table_name",
        {table.name: profile_columns(df) for table, df in snapshot.tables().items()},
    )


def link_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned link tables, and return the links that are duplicated, dangling or missing a key."""
    return validate_links(open_catalogue(spark, data_dir), Workspace(spark).output)


def dropped_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit excluded from its film's document, with the reason."""
    return link_checks.find_dropped_credits(read_catalogue(spark, data_dir))
