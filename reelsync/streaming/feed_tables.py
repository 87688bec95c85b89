"""Streaming aggregations of the change feed. Each deduplicates notices, no matter how late a duplicate arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from reelsync.functions.timestamps import floor_timestamp, add_seconds
from reelsync.operators.feed import EVENT_ORDER, fan_out_to_films
from reelsync.operators.ordering import RunningAggregate, add_running_aggregates
from reelsync.schemas import CHANGE_FEED, ENTITIES, TIMESTAMP, LONG, TEXT, struct_of
from reelsync.sources.scratch import Scratch
from reelsync.sources.tables import open_catalogue
from reelsync.streaming.live_table import LiveTable


def _deduplicate_notices(notices: DataFrame) -> DataFrame:
    return notices.select(
        "change_id", "entity", "row_id", "op", "changed_at"
    ).dropDuplicates(["change_id"])


class LatestChanges(LiveTable):
    """The latest notice and the notice count for each changed film, person and genre."""

    logs = (CHANGE_FEED,)
    schema = struct_of(
        entity=TEXT,
        row_id=TEXT,
        change_id=LONG,
        op=TEXT,
        changed_at=TIMESTAMP,
        notices=LONG,
    )
    keys = ("entity", "row_id")

    def _updates(self, notices: DataFrame) -> DataFrame:
        valid_df = notices.filter(
            col("entity").isin([entity.name for entity in ENTITIES])
            & isnotnull("row_id")
        )
        latest = F.max(struct(*EVENT_ORDER, "op")).alias("latest")
        compacted_df = (
            _deduplicate_notices(valid_df)
            .groupBy(*self.keys)
            .agg(latest, count("*").alias("notices"))
        )
        return compacted_df.select(*self.keys, "latest.*", "notices")


class ChangeCounts(LiveTable):
    """Counts of notices, distinct changed rows and deletes per entity and UTC minute of event time."""

    logs = (CHANGE_FEED,)
    schema = struct_of(
        minute_start=TIMESTAMP,
        entity=TEXT,
        notices=LONG,
        changed_rows=LONG,
        deletes=LONG,
    )
    keys = ("minute_start", "entity")

    def _updates(self, notices: DataFrame) -> DataFrame:
        # Structured Streaming does not support distinct aggregations. Instead, unpivot each notice into two records,
        # one for the notice and one for the row it changed in that minute, then deduplicate before counting.
        unpivot_expr = expr(
            "stack(2, change_id, op, NULL, NULL, NULL, row_id) AS (change_id, op, row_id)"
        )
        timestamped_df = notices.filter("changed_at IS NOT NULL")
        distinct_df = timestamped_df.select(
            floor_timestamp("changed_at", 60).alias("minute_start"),
            "entity",
            unpivot_expr,
        ).distinct()
        return distinct_df.groupBy(*self.keys).agg(
            count("change_id").alias("notices"),
            count("row_id").alias("changed_rows"),
            count_if(col("op") == "delete").alias("deletes"),
        )


class EditBursts(LiveTable):
    """Sessionizes each row's edits into bursts, in which consecutive edits are at most `GAP_SECONDS` apart.

    The stream tracks each row's time span and notice count per tumbling window (`period`) of that length. No gap within
    a window can end a burst, so bursts are derived from the windows alone, regardless of notice volume or arrival time.
    """

    GAP_SECONDS = 60

    logs = (CHANGE_FEED,)
    schema = struct_of(
        entity=TEXT,
        row_id=TEXT,
        period=TIMESTAMP,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        notices=LONG,
    )
    keys = ("entity", "row_id", "period")

    def _updates(self, notices: DataFrame) -> DataFrame:
        edits_df = _deduplicate_notices(notices.dropna(subset=["row_id", "changed_at"]))
        return edits_df.groupBy(
            "entity",
            "row_id",
            floor_timestamp("changed_at", self.GAP_SECONDS).alias("period"),
        ).agg(
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
            count("*").alias("notices"),
        )

    def read(self) -> DataFrame:
        """Return one (entity, row_id, burst_start, burst_end, notices) row per burst, including open bursts.

        The periods of a row with a very long history are processed in slices, and a burst may span several slices.
        """
        partition_cols = ["entity", "row_id"]
        order_cols = ["period"]
        periods_df = add_running_aggregates(
            super().read(),
            partition_cols,
            order_cols,
            previous=RunningAggregate(F.max, col("last_at")),
        )
        is_burst_start = isnull("previous") | (
            col("first_at") > add_seconds(col("previous"), self.GAP_SECONDS)
        )
        flagged_df = periods_df.withColumn(
            "start", when(is_burst_start, col("first_at"))
        )
        filled_df = add_running_aggregates(
            flagged_df,
            partition_cols,
            order_cols,
            last_start=RunningAggregate(F.max, col("start")),
        )
        by_burst = filled_df.groupBy(
            *partition_cols, coalesce("start", "last_start").alias("burst_start")
        )
        return by_burst.agg(
            F.max("last_at").alias("burst_end"), F.sum("notices").alias("notices")
        )


class RebuildQueue(LiveTable):
    """Existing films affected by notices, each with its notice count and first and last change times."""

    logs = (CHANGE_FEED,)
    schema = struct_of(
        id=TEXT, notices=LONG, first_change=TIMESTAMP, last_change=TIMESTAMP
    )
    keys = ("id",)

    def __init__(self, spark: SparkSession, location: str, source: str):
        super().__init__(spark, location)
        self.source = source

    def _updates(self, notices: DataFrame) -> DataFrame:
        return _deduplicate_notices(notices.filter("row_id IS NOT NULL")).selectExpr(
            "entity",
            "row_id",
            "1L AS notices",
            "changed_at AS first_change",
            "changed_at AS last_change",
        )

    def _store(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        # Even a replayed batch must be evaluated, or Spark would not commit its deduplication state.
        row_totals_df = scratch.keep(self._totals(batch_df, "entity", "row_id"))
        queue = self._open()
        if queue.batch_id == batch_id:
            return
        catalogue = open_catalogue(self.spark, self.source)
        film_totals_df = self._totals(
            fan_out_to_films(row_totals_df, catalogue, scratch).distinct(), "id"
        )
        incoming_df = scratch.keep(
            film_totals_df.join(catalogue.films.select("id"), "id")
        )
        queued_df = queue.read().join(incoming_df, "id", "left_semi")
        queue.merge(
            self._totals(queued_df.unionByName(incoming_df), "id"), batch_id=batch_id
        )

    @staticmethod
    def _totals(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("notices").alias("notices"),
            F.min("first_change").alias("first_change"),
            F.max("last_change").alias("last_change"),
        )
