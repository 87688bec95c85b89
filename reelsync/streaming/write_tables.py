"""Streaming alerts from the bulk write log. Late data can retract either alert, so both are materialised tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from reelsync.functions.timestamps import floor_timestamp, add_seconds
from reelsync.functions.wire import get_error_field
from reelsync.operators.bulk_log import (
    DOCUMENT_KEY,
    get_accepted_writes,
    explode_response_items,
)
from reelsync.operators.skew import last_per_group, salted_join
from reelsync.schemas import (
    BOOLEAN,
    BULK_CALLS,
    CHANGE_FEED,
    FILM,
    TIMESTAMP,
    INT,
    LONG,
    TEXT,
    struct_of,
)
from reelsync.session import run_concurrently
from reelsync.sources.keyed_table import KeyedTable
from reelsync.sources.scratch import Scratch
from reelsync.streaming.live_table import LiveTable


class DeadLetters(LiveTable):
    """Documents whose latest write failed, with the number of consecutive failures and the time of the first.

    A separate state table retains the response items that can still affect the result: each document's latest success
    and the failures after it. A late-arriving success therefore clears exactly the failures sent before it.
    """

    logs = (BULK_CALLS,)
    schema = struct_of(
        index_name=TEXT,
        id=TEXT,
        failures=LONG,
        failing_since=TIMESTAMP,
        status=INT,
        error_type=TEXT,
    )
    keys = tuple(DOCUMENT_KEY)

    _ITEM_KEY = ("call_id", "item_no")
    _ITEM_ORDER = ("sent_at", *_ITEM_KEY)
    _ITEMS = struct_of(
        call_id=LONG,
        item_no=INT,
        sent_at=TIMESTAMP,
        index_name=TEXT,
        id=TEXT,
        failed=BOOLEAN,
        status=INT,
        error_type=TEXT,
    )

    def _updates(self, bulk_calls: DataFrame) -> DataFrame:
        items = explode_response_items(bulk_calls).dropna(subset=DOCUMENT_KEY)
        flagged_items = items.withColumns(
            {
                "failed": isnotnull("error"),
                "error_type": get_error_field("error", "type"),
            }
        )
        return flagged_items.select(self._ITEMS.names)

    def _store(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        items_table = KeyedTable(
            self.spark, f"{self.location}/items", self._ITEMS, self._ITEM_KEY
        )
        new_items = scratch.keep(batch_df)
        affected_keys = scratch.keep(new_items.select(DOCUMENT_KEY).distinct())
        existing_items = salted_join(
            items_table.read(), affected_keys, DOCUMENT_KEY, "left_semi"
        )
        history = existing_items.unionByName(new_items)
        latest_successes = scratch.keep(
            last_per_group(history.filter("NOT failed"), DOCUMENT_KEY, self._ITEM_ORDER)
        )
        failures = self._failures_after(latest_successes, history)

        merge_tasks = [
            lambda: self._open().merge(self._letters(failures), deletes=affected_keys),
            lambda: items_table.merge(
                latest_successes.unionByName(failures), deletes=existing_items
            ),
        ]
        run_concurrently(self.spark, merge_tasks)

    def _failures_after(
        self, latest_successes: DataFrame, history: DataFrame
    ) -> DataFrame:
        """Return the failed items after each document's latest success, deduplicated in case a batch was replayed."""
        sort_key = struct(*self._ITEM_ORDER)
        success_cutoffs = latest_successes.select(
            *DOCUMENT_KEY, sort_key.alias("cleared")
        )
        failures = salted_join(
            history.filter("failed").distinct(), success_cutoffs, DOCUMENT_KEY, "left"
        )
        return failures.filter(isnull("cleared") | (sort_key > col("cleared"))).drop(
            "cleared"
        )

    def _letters(self, failures: DataFrame) -> DataFrame:
        latest_error = max_by(struct("status", "error_type"), struct(*self._ITEM_ORDER))
        dead_letters = failures.groupBy(DOCUMENT_KEY).agg(
            count("*").alias("failures"),
            F.min("sent_at").alias("failing_since"),
            latest_error.alias("last"),
        )
        return dead_letters.select("*", "last.*")


class OverdueChanges(LiveTable):
    """Film change events not followed by a successful write of that film within `DEADLINE_SECONDS`.

    An event is inserted as soon as it arrives and deleted once an on-time write is seen. For alerting, filter to the
    rows older than the deadline.

    Writes are aggregated to the first and last write per film and tumbling window, with windows as long as the
    deadline. An event's allowed time spans two windows, so two lookups suffice however often the film is written.
    """

    DEADLINE_SECONDS = 300

    logs = (CHANGE_FEED, BULK_CALLS)
    schema = struct_of(change_id=LONG, film_id=TEXT, changed_at=TIMESTAMP)
    keys = ("change_id",)

    _PERIOD_KEY = ["film_id", "period"]
    _PERIODS = struct_of(
        film_id=TEXT, period=TIMESTAMP, first_write=TIMESTAMP, last_write=TIMESTAMP
    )

    def _updates(self, change_events: DataFrame, bulk_calls: DataFrame) -> DataFrame:
        changes = change_events.filter(col("entity") == FILM.name).selectExpr(
            "change_id", "row_id AS film_id", "changed_at"
        )
        writes = get_accepted_writes(bulk_calls).filter(
            col("index_name") == FILM.index_name
        )
        writes = writes.select(
            col("id").alias("film_id"),
            floor_timestamp("sent_at", self.DEADLINE_SECONDS).alias("period"),
            col("sent_at").alias("first_write"),
            col("sent_at").alias("last_write"),
        )
        return changes.dropna().unionByName(writes.dropna(), allowMissingColumns=True)

    def _store(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        deduplicated_df = scratch.keep(batch_df.distinct())
        film_ids = scratch.keep_if_large(deduplicated_df.select("film_id").distinct())
        periods = self._record_writes(
            deduplicated_df.filter("change_id IS NULL").select(self._PERIODS.names)
        )
        periods = periods.join(film_ids, "film_id", "left_semi")
        overdue_table = self._open()
        existing_df = salted_join(
            overdue_table.read(), film_ids, "film_id", "left_semi"
        ).withColumn("listed", lit(True))
        new_df = deduplicated_df.filter("change_id IS NOT NULL").select(
            *self.schema.names, lit(False).alias("listed")
        )
        # Only two cases modify the table: an existing event that now has an on-time write, and a new one without one.
        changed_df = scratch.keep(
            self._with_served(existing_df.unionByName(new_df), periods).filter(
                "listed = served"
            )
        )
        overdue_table.merge(
            upserts=changed_df.filter("NOT served"), deletes=changed_df.filter("served")
        )

    def _record_writes(self, writes: DataFrame) -> DataFrame:
        periods_table = KeyedTable(
            self.spark, f"{self.location}/writes", self._PERIODS, self._PERIOD_KEY
        )
        existing_df = periods_table.read().join(
            writes.select(self._PERIOD_KEY).distinct(), self._PERIOD_KEY, "left_semi"
        )
        agg_exprs = [
            F.min("first_write").alias("first_write"),
            F.max("last_write").alias("last_write"),
        ]
        periods_table.merge(
            existing_df.unionByName(writes).groupBy(self._PERIOD_KEY).agg(*agg_exprs)
        )
        return periods_table.read()

    def _with_served(self, change_events: DataFrame, periods: DataFrame) -> DataFrame:
        due_at = add_seconds("changed_at", self.DEADLINE_SECONDS)
        for timestamp_col, write_col in (
            ("changed_at", "last_write"),
            (due_at, "first_write"),
        ):
            with_period = change_events.withColumn(
                "period", floor_timestamp(timestamp_col, self.DEADLINE_SECONDS)
            )
            change_events = with_period.join(
                periods.select(*self._PERIOD_KEY, write_col), self._PERIOD_KEY, "left"
            )
        has_on_time_write = (col("last_write") >= col("changed_at")) | (
            col("first_write") <= due_at
        )
        return change_events.withColumn(
            "served", coalesce(has_on_time_write, lit(False))
        )
