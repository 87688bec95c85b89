"""Streaming job that syncs a source snapshot from the change feed, for jobs that read a snapshot every minute."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelsync.plans.snapshot import apply_notices
from reelsync.sources.commits import retry_on_conflict
from reelsync.sources.database import Database
from reelsync.sources.scratch import Scratch
from reelsync.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_stream


def start_snapshot_sync(
    change_events: DataFrame,
    source: str | Database,
    snapshot_dir: str,
    checkpoint_dir: str,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Refresh the snapshot in `snapshot_dir` on each batch, so `source` is queried only once per change event.

    Replays are idempotent: a replayed batch just fetches the same keys again. If another job publishes a snapshot
    concurrently, the batch is applied to the new snapshot.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int, scratch: Scratch) -> None:
        changed_keys = scratch.keep(batch_df.select("entity", "row_id").distinct())
        retry_on_conflict(partial(apply_notices, changed_keys, source, snapshot_dir))

    return start_stream(change_events, process_batch, checkpoint_dir, every)
