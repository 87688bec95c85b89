"""Track which edits have been synced, to avoid reprocessing the overlap between consecutive runs.

With a three-hour lookback and a run every minute, each edit is read by 180 runs, and the last edit of an idle table is
read by every run until that table changes again. With the ledger, an edit is synced only twice: when it is first seen,
and again when its lookback window expires, to pick up links that became visible after the row they were saved with.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from reelsync.catalogue import Catalogue
from reelsync.marks import Watermarks, compute_cutoffs
from reelsync.operators.changes import changed_rows, is_changed
from reelsync.operators.combine import union_with_label
from reelsync.schemas import ENTITIES, Entity
from reelsync.sources.files import UniqueFolder
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.tables import write_table

# `recheck_at` is null once an edit has had its final sync.
LEDGER_SCHEMA = (
    "entity string, id string, modified timestamp_ltz, recheck_at timestamp_ltz"
)

_EDIT_KEY_COLUMNS = ["entity", "id", "modified"]


def build_next_ledger(
    edits: DataFrame, ledger: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Build the next ledger, with an `is_due` flag, from a run's `edits` (entity, id, modified, is_leaving).

    `is_leaving` flags an edit that no later run will read. An edit's lookback window expires when that flag is set, or
    when `lookback` has elapsed since the run that first saw it. `as_of` is only compared with the `as_of` of other
    runs, never with `modified`.
    """
    if as_of.tzinfo is None:
        raise ValueError("`as_of` needs a time zone.")
    as_of_utc = as_of.astimezone(UTC)
    known_edits = ledger.select(
        *_EDIT_KEY_COLUMNS, "recheck_at", lit(True).alias("is_known")
    )
    is_new = isnull("is_known")
    recheck_at = when(is_new, lit(as_of_utc + lookback)).otherwise(col("recheck_at"))
    is_final_sync = recheck_at.isNotNull() & (
        col("is_leaving") | (recheck_at <= lit(as_of_utc))
    )
    return edits.join(known_edits, _EDIT_KEY_COLUMNS, "left").select(
        *_EDIT_KEY_COLUMNS,
        when(~is_final_sync, recheck_at).alias("recheck_at"),
        (is_new | is_final_sync).alias("is_due"),
    )


class PendingEdits:
    """The edits to sync in a run that advances the watermarks to `marks`, from a source current up to `as_of`.

    The next ledger is written immediately, but is committed only when its name, `ledger`, is saved with the watermarks,
    so the edits of an interrupted run remain pending. The ledger holds only the edits within one lookback window, so it
    does not grow with the number of runs.
    """

    def __init__(
        self,
        catalogue: Catalogue,
        watermark_store: MarkStore,
        marks: Watermarks,
        lookback: timedelta,
        as_of: datetime,
    ):
        spark = catalogue.films.sparkSession
        cutoffs = compute_cutoffs(watermark_store.load(), lookback)
        next_cutoffs = compute_cutoffs(marks, lookback)

        def get_edits(entity: Entity) -> DataFrame:
            return changed_rows(catalogue, cutoffs, entity).withColumn(
                "is_leaving", ~is_changed(next_cutoffs, entity)
            )

        edits = union_with_label(
            "entity", {entity.name: get_edits(entity) for entity in ENTITIES}
        )
        ledger_paths = (
            [f"{watermark_store.location}/{watermark_store.ledger}"]
            if watermark_store.ledger
            else []
        )
        next_ledger = build_next_ledger(
            edits,
            spark.read.schema(LEDGER_SCHEMA).parquet(*ledger_paths),
            as_of,
            lookback,
        )
        folder = UniqueFolder(spark, watermark_store.location, "ledger")
        self._due = write_table(next_ledger, folder.path).filter("is_due")
        self.ledger = folder.name
        pending_entity_names = {
            name for (name,) in self._due.select("entity").distinct().collect()
        }
        self.entities = [
            entity for entity in ENTITIES if entity.name in pending_entity_names
        ]
        if not self.entities:
            self._due = spark.read.schema(LEDGER_SCHEMA).parquet()
            self.ledger = watermark_store.ledger
            folder.remove()

    def of(self, entity: Entity) -> DataFrame:
        """Return the (id, modified) rows of the pending edits for `entity`."""
        return self._due.filter(col("entity") == entity.name).select("id", "modified")
