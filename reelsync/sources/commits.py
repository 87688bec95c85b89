"""Atomic commits with optimistic concurrency control.

A job writes its data to a new folder, then creates a small versioned JSON commit file that points to it. Readers use
the latest version, so they never see partial writes, and an interrupted job leaves the last committed state intact.
"""

import json
from bisect import bisect_left
from collections.abc import Callable
from contextlib import suppress
from typing import TypeVar

from pyspark.sql import SparkSession

from reelsync.sources.files import Folder

COMMITS_FOLDER = "_commits"

Result = TypeVar("Result")


class ConcurrentWriteError(RuntimeError):
    """Another job committed after this one read the state. This job's commit was not applied and it can be retried."""


def retry_on_conflict(step: Callable[[], Result], attempts: int = 5) -> Result:
    """Run a read-modify-write step, retrying on write conflicts for up to `attempts` attempts in total."""
    for _ in range(attempts - 1):
        with suppress(ConcurrentWriteError):
            return step()
    return step()


class CommitLog:
    """The commit log at a location. `version` and `head` are read on open and only change when this instance commits."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, f"{location}/{COMMITS_FOLDER}")
        self.version = self._newest_version()
        self.head: dict = (
            json.loads(self._folder.read_text(_commit_file_name(self.version)) or "{}")
            if self.version
            else {}
        )

    def commit(self, record: dict) -> None:
        try:
            self._folder.create_text(
                _commit_file_name(self.version + 1), json.dumps(record, indent=2)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"{exc} was written by another job.") from exc
        self.version += 1
        self.head = record

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, listing the folder only if version 1 is missing or pruned.

        Versions are contiguous, so a few dozen existence checks cover millions of commits.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(_commit_file_name(version))

        if is_missing(1):
            return int((self._folder.last_name("*.json") or "0").removesuffix(".json"))
        lower_bound = 1
        while not is_missing(2 * lower_bound):
            lower_bound *= 2
        return (
            bisect_left(
                range(2 * lower_bound), True, lo=lower_bound + 1, key=is_missing
            )
            - 1
        )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
