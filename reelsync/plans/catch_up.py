"""Process a backlog of changes in daily batches, so that each batch is of normal size and is checkpointed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros, when

from reelsync.functions.timestamps import utc_date
from reelsync.marks import (
    DEFAULT_LOOKBACK,
    Watermarks,
    has_all_watermarks,
    compute_cutoffs,
    instant_from_micros,
)
from reelsync.operators.changes import (
    get_all_changed_rows,
    get_changes_since,
    map_changes_to_films,
)
from reelsync.operators.documents import film_documents
from reelsync.schemas import ENTITIES, FILM
from reelsync.sources.indexes import open_index
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.scratch import Scratch, materialise
from reelsync.sources.tables import open_catalogue


def catch_up(
    spark: SparkSession,
    source: str,
    index_dir: str,
    state_dir: str,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """For each UTC day with changes, oldest first, upsert the affected films and then save the watermarks.

    Documents for all queued films are built once and partitioned by day, so the number of link table scans does not
    grow with the number of days, and each run reads only its own partition. The resulting film index is the same as
    after a single incremental run. An interrupted job resumes from the last saved watermarks.
    Returns one (run_day, changed_rows, rebuilt, inserted, index_size) row per run.
    """
    watermark_store = MarkStore(spark, state_dir)
    watermarks = watermark_store.load()
    if not has_all_watermarks(watermarks):
        raise ValueError(
            f"There are no marks to catch up from in {state_dir}. Run a first sync."
        )
    index = open_index(spark, index_dir, FILM)
    catalogue = open_catalogue(spark, source)
    cutoffs = compute_cutoffs(watermarks, lookback)
    run_day = utc_date("modified").alias("run_day")

    with Scratch(spark) as scratch:
        changes = get_changes_since(catalogue, cutoffs, scratch=scratch)
        affected_films = (
            map_changes_to_films(catalogue, changes, scratch)
            .select("id", run_day)
            .distinct()
        )
        queue = scratch.keep(affected_films.join(catalogue.films.select("id"), "id"))
        runs = materialise(
            _summarise_daily_runs(
                get_all_changed_rows(catalogue, cutoffs).select("*", run_day),
                queue,
                index.read(),
            )
        )
        documents = film_documents(
            catalogue.for_films(queue.select("id").distinct(), scratch)
        )
        documents_by_day = scratch.keep(
            documents.join(queue, "id"), partition_by="run_day"
        )
        for run in sorted(runs.select("run_day", "reached").collect()):
            index.merge(documents_by_day.filter(col("run_day") == run.run_day))
            watermarks = _advance_watermarks(watermarks, run.reached.asDict())
            watermark_store.save(watermarks)
    return runs.drop("reached")


def _summarise_daily_runs(
    backlog: DataFrame, queue: DataFrame, index: DataFrame
) -> DataFrame:
    """Return one row of counts per day, with each entity's maximum `modified` in `reached` as epoch microseconds."""
    modified_micros = unix_micros("modified")
    max_modified = [
        F.max(when(col("entity") == entity.name, modified_micros)).alias(entity.name)
        for entity in ENTITIES
    ]
    daily_stats = backlog.groupBy("run_day").agg(
        count("*").alias("changed_rows"), struct(*max_modified).alias("reached")
    )
    rebuilt_counts = queue.groupBy("run_day").agg(count("*").alias("rebuilt"))
    new_films = (
        queue.groupBy("id")
        .agg(F.min("run_day").alias("run_day"))
        .join(index, "id", "left_anti")
    )
    inserted_counts = new_films.groupBy("run_day").agg(count("*").alias("inserted"))
    runs = (
        daily_stats.join(rebuilt_counts, "run_day", "left")
        .join(inserted_counts, "run_day", "left")
        .fillna(0, ["rebuilt", "inserted"])
    )
    return runs.withColumn(
        "index_size", index.count() + F.sum("inserted").over(Window.orderBy("run_day"))
    )


def _advance_watermarks(
    watermarks: Watermarks, max_modified_micros: dict[str, int | None]
) -> Watermarks:
    return {
        entity: max(
            filter(
                None, (watermark, instant_from_micros(max_modified_micros[entity.name]))
            ),
            default=None,
        )
        for entity, watermark in watermarks.items()
    }
