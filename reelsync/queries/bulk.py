"""Queries that export bulk request files and analyze the bulk write and search logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_tuple

from reelsync.operators import bulk_log, search_log
from reelsync.plans.exports import (
    export_deletes,
    export_retries,
    export_upserts,
    request_deletes,
)
from reelsync.queries.workspace import Workspace, copied_at
from reelsync.schemas import BULK_CALLS, ENTITIES, SEARCH_PAGES
from reelsync.sources.quarantine import write_with_quarantine
from reelsync.sources.request_files import read_requests
from reelsync.sources.tables import open_catalogue, read_table


def bulk_upsert_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all film, genre and person documents as bulk request files, and read the files back."""
    output_dir = Workspace(spark).output
    export_upserts(open_catalogue(spark, data_dir), output_dir)
    label_columns = json_tuple("document_line", "title", "name").alias("title", "name")
    requests_df = read_requests(spark, output_dir).select("*", label_columns)
    return requests_df.selectExpr(
        "index_name",
        "id",
        "coalesce(title, name) AS label",
        "action_line",
        "document_line",
    )


def bulk_delete_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export delete requests for orphaned documents in all three indexes, and read the files back."""
    output_dir = Workspace(spark).output
    indexes = {
        entity: read_table(spark, data_dir, entity.index_copy) for entity in ENTITIES
    }
    export_deletes(indexes, open_catalogue(spark, data_dir), output_dir)
    return read_requests(spark, output_dir).select("index_name", "id", "action_line")


def delete_request_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back the delete requests still needed after the writes logged since the index snapshot."""
    output_dir = Workspace(spark).output
    request_deletes(
        spark, data_dir, data_dir, output_dir, copied_at(spark), write_log_dir=data_dir
    )
    return read_requests(spark, output_dir).select("index_name", "id", "action_line")


def bulk_retry_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the logged actions that failed with a transient error and were not superseded."""
    return export_retries(
        read_table(spark, data_dir, BULK_CALLS), Workspace(spark).output
    )


def bulk_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bulk items rejected by the index to a table, quarantining failed and unparseable calls."""
    return write_with_quarantine(
        bulk_log.get_failures(read_table(spark, data_dir, BULK_CALLS)),
        Workspace(spark).output,
    ).parsed


def bulk_document_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the film documents in the logged requests into a typed table, quarantining malformed lines."""
    documents_df = bulk_log.parse_sent_film_documents(
        read_table(spark, data_dir, BULK_CALLS)
    )
    return write_with_quarantine(documents_df, Workspace(spark).output).parsed


def bulk_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and unanswered index writes per day."""
    return bulk_log.summarize_outcomes(read_table(spark, data_dir, BULK_CALLS))


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's version history, with write counts that reveal no-op writes."""
    return bulk_log.build_document_history(read_table(spark, data_dir, BULK_CALLS))


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hits from the logged search responses to a table, quarantining unparseable pages."""
    hits_df = search_log.hits(read_table(spark, data_dir, SEARCH_PAGES))
    return write_with_quarantine(hits_df, Workspace(spark).output).parsed.drop(
        "fetched_at"
    )


def search_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each paginated index scan returned every document."""
    return search_log.audit_scans(read_table(spark, data_dir, SEARCH_PAGES))
