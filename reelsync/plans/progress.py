"""Determine a load run's work from the saved watermarks, and compute its new watermarks."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from reelsync.catalogue import Catalogue
from reelsync.marks import Watermarks, has_all_watermarks, compute_cutoffs
from reelsync.operators.changes import (
    SyncProgress,
    collect_progress,
    get_changes_since,
    map_changes_to_films,
    compute_high_water_marks,
)
from reelsync.plans.ledger import PendingEdits
from reelsync.schemas import ENTITIES, FILM, Entity
from reelsync.session import run_concurrently
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.scratch import Scratch


class SyncRun:
    """A single load run. It is `full` if `incremental` is false or if any table has no watermark yet.

    Every run syncs an edit again while it is within the lookback window of its table's watermark. Links have no
    timestamp, so this is how late-arriving links are picked up after the edit they were saved with. Given `as_of`,
    the time up to which the source is current, an incremental run syncs only the pending edits in `due`.
    """

    def __init__(
        self,
        catalogue: Catalogue,
        watermark_store: MarkStore,
        lookback: timedelta,
        incremental: bool,
        as_of: datetime | None = None,
    ):
        self._catalogue = catalogue
        self._mark_store = watermark_store
        self._previous = watermark_store.load()
        self._cutoffs = compute_cutoffs(self._previous, lookback)
        self.full = not incremental or not has_all_watermarks(self._previous)
        self.due = (
            PendingEdits(catalogue, watermark_store, self.marks, lookback, as_of)
            if as_of and not self.full
            else None
        )

    @property
    def marks(self) -> Watermarks:
        """The watermarks to save when this run succeeds."""
        return self._progress.marks

    @property
    def edited(self) -> list[Entity]:
        """The entities that have changed rows to sync."""
        return (
            self.due.entities
            if self.due
            else [entity for entity in ENTITIES if self._progress.rows_read[entity]]
        )

    def dirty_film_ids(self, scratch: Scratch) -> DataFrame:
        """Return the `id` of each film that an incremental run must rebuild, if that film exists.

        The link tables of unchanged dimensions are not scanned.
        """
        entities = self.edited or [FILM]
        if self.due:
            changes = {
                entity: scratch.keep_if_large(self.due.of(entity))
                for entity in entities
            }
        else:
            changes = get_changes_since(
                self._catalogue, self._cutoffs, entities, scratch=scratch
            )
        return (
            map_changes_to_films(self._catalogue, changes, scratch)
            .select("id")
            .distinct()
        )

    def write_then_save_marks(self, *writes: Callable[[], None]) -> None:
        """Run the writes concurrently, and save the watermarks only if all of them succeed."""
        # An incremental run computes the watermarks as part of its writes, so only a full run needs the extra task.
        run_concurrently(
            self._catalogue.films.sparkSession,
            [lambda: self.marks, *writes] if self.full else writes,
        )
        self._mark_store.save(self.marks, self.due and self.due.ledger)

    @cached_property
    def _progress(self) -> SyncProgress:
        return collect_progress(
            compute_high_water_marks(self._catalogue, self._previous, self._cutoffs)
        )
