"""Shared setup for starting Structured Streaming queries.

No stream uses a watermark, because a change that arrives days late must still be applied. Spark replays a batch if
the query stopped before committing it, so every sink is either idempotent or tracks the last batch it processed.
"""

from collections.abc import Callable
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelsync.session import temporary_settings
from reelsync.sources.scratch import Scratch

DEFAULT_TRIGGER_INTERVAL = timedelta(minutes=1)

# State is unbounded without a watermark, so store it on disk with RocksDB unless the session overrides this.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = Lock()


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int, Scratch], None],
    checkpoint_dir: str,
    every: timedelta | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch of new or updated rows, its batch ID and its own scratch directory.

    `every` is the trigger interval. If it is None, the query processes all available input and stops. Restarting with
    the same `checkpoint_dir` resumes from the checkpoint. The number of state partitions is fixed on the first start
    and defaults to the session's number of shuffle partitions.
    """
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            process_batch(batch_df, batch_id, scratch)

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    with _stream_start_lock:
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        # The query copies the session config on start, so the overrides can be reverted afterwards.
        with temporary_settings(spark, settings):
            return writer.trigger(**trigger).start()
