"""Base class for tables maintained incrementally by a streaming query."""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelsync.schemas import Table
from reelsync.sources.keyed_table import KeyedTable
from reelsync.sources.scratch import Scratch
from reelsync.sources.tables import stream_table
from reelsync.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_stream


class LiveTable(ABC):
    """A materialised table and the stream that updates it. Its data and checkpoint are stored under `location`."""

    logs: ClassVar[tuple[Table, ...]]
    schema: ClassVar[StructType]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""
        return self._open().read()

    def start(
        self,
        *streams: DataFrame,
        every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with one stream, from any source, per table in `logs`. Options: see `start_stream`."""
        return start_stream(
            self._updates(*streams),
            self._store,
            f"{self.location}/progress",
            every,
            state_partitions,
        )

    def follow(
        self,
        log_dir: str,
        every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Call `start` with streams that read the log tables in `log_dir`."""
        streams = [
            stream_table(self.spark, log_dir, log_table) for log_table in self.logs
        ]
        return self.start(*streams, every=every, state_partitions=state_partitions)

    @abstractmethod
    def _updates(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `_store`."""

    def _store(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Upsert the batch. By default it holds the new values of the changed groups, so replays are idempotent."""
        self._open().merge(batch_df)

    def _open(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.location}/rows", self.schema, self.keys)
