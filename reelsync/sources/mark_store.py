"""Persistent watermarks that track progress across load runs."""

from pyspark.sql import SparkSession

from reelsync.marks import Watermarks, parse_instant
from reelsync.schemas import ENTITIES
from reelsync.sources.commits import CommitLog


class MarkStore:
    """Stores the watermarks of all tables in a single commit so that they advance atomically."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.location = f"{state_dir}/marks"
        self._commits = CommitLog(spark, self.location)

    @property
    def ledger(self) -> str | None:
        """The subfolder of `location` that lists already synced edits, if one was saved with the watermarks."""
        return self._commits.head.get("ledger")

    def load(self) -> Watermarks:
        """Return the saved watermarks, or an empty mapping if the state is missing or empty."""
        saved = {
            name: value and parse_instant(value)
            for name, value in self._commits.head.get("marks", {}).items()
        }
        return {
            entity: saved[entity.source.name]
            for entity in ENTITIES
            if entity.source.name in saved
        }

    def save(self, watermarks: Watermarks, ledger: str | None = None) -> None:
        """Commit the watermarks. Omitting `ledger` invalidates the previous one, as its index may have been replaced."""
        serialized = {
            entity.source.name: watermark and watermark.isoformat()
            for entity, watermark in watermarks.items()
        }
        self._commits.commit(
            {"marks": serialized} | ({"ledger": ledger} if ledger else {})
        )
