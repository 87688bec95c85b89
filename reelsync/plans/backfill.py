"""Backfill the film index into a new location, month by month, while the existing index stays in use."""

from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, substring_index

from reelsync.catalogue import Catalogue
from reelsync.functions.timestamps import utc_date
from reelsync.operators.changes import collect_progress, compute_high_water_marks
from reelsync.operators.documents import build_documents_from_wide_rows, count_entries
from reelsync.operators.wide import build_stacked_rows
from reelsync.schemas import FILM, ROLE_LISTS, WIDE_ROW_SCHEMA
from reelsync.session import run_concurrently
from reelsync.sources.commits import CommitLog
from reelsync.sources.files import Folder, unique_name
from reelsync.sources.indexes import open_index
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.tables import open_catalogue

UNKNOWN_MONTH = "unknown"
DEFAULT_CONCURRENT_MONTHS = 8


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    index_dir: str,
    state_dir: str,
    max_concurrent_months: int = DEFAULT_CONCURRENT_MONTHS,
) -> DataFrame:
    """Write all film documents under `target`, one folder per `created` month, then switch the index to them.

    The source is read once into a staging table partitioned by month. Each month is then aggregated from its own
    partition, written, and checkpointed in `target`. A rerun after an interruption processes only the remaining
    months. The switch sets the watermarks in `state_dir` to those of the staged snapshot, so the next sync picks up
    any edits made during the backfill. Returns one manifest row per month.
    """
    commit_log = CommitLog(spark, target)
    commit_lock = Lock()
    source_info = commit_log.head or {
        "source": source,
        "snapshot": CommitLog(spark, source).head,
    }
    catalogue = open_catalogue(
        spark, source_info["source"], source_info.get("snapshot")
    )
    if not commit_log.head:
        commit_log.commit(
            source_info
            | {
                "staged": _write_staging_table(catalogue, target),
                "months": {},
                "published": False,
            }
        )
    staging_dir = Folder(spark, f"{target}/{commit_log.head['staged']}")
    partitions = {
        name.partition("=")[2]: f"{staging_dir.path}/{name}"
        for name in staging_dir.names()
        if "=" in name
    }

    def backfill_month(month: str) -> None:
        folder = f"months/{unique_name(month)}"
        _write_month(
            spark.read.schema(WIDE_ROW_SCHEMA).parquet(partitions[month]),
            f"{target}/{folder}",
        )
        with commit_lock:
            commit_log.commit(
                commit_log.head
                | {"months": commit_log.head["months"] | {month: folder}}
            )

    pending_tasks = [
        partial(backfill_month, month)
        for month in partitions
        if month not in commit_log.head["months"]
    ]
    run_concurrently(spark, pending_tasks, max_concurrent_months)
    folders = [f"{target}/{folder}" for folder in commit_log.head["months"].values()]
    if not commit_log.head["published"]:
        _publish_index_and_watermarks(catalogue, folders, index_dir, state_dir)
        commit_log.commit(commit_log.head | {"published": True})
    return _build_manifest(spark.read.schema(FILM.index_copy.schema).parquet(*folders))


def _created_month() -> Column:
    month = substring_index(utc_date("created").cast("string"), "-", 2)
    return coalesce(month, lit(UNKNOWN_MONTH)).alias("created_month")


def _write_staging_table(catalogue: Catalogue, target: str) -> str:
    name = unique_name("staged")
    # Rebalance so that a small month is written as one file and a large month is split across many tasks.
    rows_by_month = build_stacked_rows(catalogue, _created_month()).hint(
        "rebalance", "created_month"
    )
    rows_by_month.write.partitionBy("created_month").parquet(f"{target}/{name}")
    return name


def _write_month(staged_rows: DataFrame, folder: str) -> None:
    build_documents_from_wide_rows(staged_rows).write.parquet(folder)


def _publish_index_and_watermarks(
    catalogue: Catalogue, folders: list[str], index_dir: str, state_dir: str
) -> None:
    """Switch the index to `folders` and save the snapshot's watermarks.

    The two can't be updated atomically, so the watermarks are first rewound to be ahead of neither index version.
    """
    spark = catalogue.films.sparkSession
    snapshot_watermarks = collect_progress(
        compute_high_water_marks(catalogue, previous={}, cutoffs={})
    ).marks
    index = open_index(spark, index_dir, FILM)
    watermark_store = MarkStore(spark, state_dir)
    watermark_store.save(
        {
            entity: _min_watermark(saved, snapshot_watermarks[entity])
            for entity, saved in watermark_store.load().items()
        }
    )
    index.switch_to(folders)
    watermark_store.save(snapshot_watermarks)


def _min_watermark(left: datetime | None, right: datetime | None) -> datetime | None:
    """Return the earlier watermark, treating None as earlier than any timestamp."""
    return left and right and min(left, right)


def _build_manifest(documents: DataFrame) -> DataFrame:
    return documents.groupBy(_created_month()).agg(
        count("*").alias("documents"),
        F.sum(count_entries("genre")).alias("genre_entries"),
        F.sum(count_entries(*ROLE_LISTS)).alias("person_entries"),
        F.max("modified").alias("max_modified"),
    )
