"""Keyed upserts and deletes on plain Parquet, which does not support MERGE."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from reelsync.schemas import BOOLEAN, LONG, struct_of
from reelsync.sources.commits import COMMITS_FOLDER, CommitLog
from reelsync.sources.files import Folder, UniqueFolder
from reelsync.sources.scratch import Scratch

# Above MAX_PATCHES, merge the newest patches, or compact all into the base once they reach COMPACTION_RATIO of its size.
MAX_PATCHES = 8
COMPACTION_RATIO = 0.5

_PATCH_COLUMNS = struct_of(_version=LONG, _deleted=BOOLEAN)


@dataclass(frozen=True)
class _TableState:
    """Table metadata stored in a commit.

    The base data is in either `base`, a subfolder of the table, or `linked`, a list of absolute external paths.
    `patches` maps each patch subfolder to its size in bytes, oldest first.
    """

    base: str | None = None
    linked: list[str] = field(default_factory=list)
    borrowed: bool = False
    base_bytes: int = 0
    patches: dict[str, int] = field(default_factory=dict)
    batch_id: int | None = None


class KeyedTable:
    """A merge-on-read table with one row per key, stored as base data plus a few patches of changed rows.

    A small change writes only the changed rows, regardless of table size. Files are immutable, and each write is
    published atomically in a single commit. An instance stays pinned to the version it opened or last wrote; if
    another job commits in the meantime, the instance's next write raises `ConcurrentWriteError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str] = ("id",),
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.keys = list(keys)
        self._commits = CommitLog(spark, location)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commits.version

    @property
    def has_own_rows(self) -> bool:
        """Whether the table has been written to, rather than only referencing external data via `start_from`."""
        return self.version > 0 and not self._state.borrowed

    @property
    def batch_id(self) -> int | None:
        """The last micro-batch ID recorded by a merge."""
        return self._state.batch_id

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty for an unwritten table and unaffected by later writes."""
        return self._rows(self._state)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._commit(self._write_base(rows))

    def merge(
        self,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        *,
        batch_id: int | None = None,
    ) -> None:
        """Delete the keys in `deletes`, then upsert the full rows in `upserts`, in a single commit.

        `upserts` must have unique, non-null keys. `batch_id` is saved in the same commit so that a stream can
        detect replayed batches. An empty change without a `batch_id` does not create a new version.
        """
        upserts = (
            self._scan([], self.schema)
            if upserts is None
            else upserts.select(self.schema.names)
        )
        deletes = None if deletes is None else deletes.select(self.keys).distinct()
        state = self._state
        if self.version == 0:
            state = self._write_base(upserts)
        elif state.borrowed:
            state = self._write_merged(upserts, deletes)
        else:
            state = self._tidied(
                self._write_patch(state, self._as_patch(upserts, deletes))
            )
        if state != self._state or batch_id is not None:
            self._commit(state, batch_id)

    def start_from(self, path: str) -> None:
        """Initialize from an external Parquet table, which is read in place until the first write copies it."""
        self._commit(
            _TableState(linked=[Folder(self.spark, path).uri()], borrowed=True)
        )

    def switch_to(self, paths: Sequence[str]) -> None:
        """Replace the table's contents with fully written Parquet folders, without copying them."""
        folders = [Folder(self.spark, path) for path in paths]
        total_bytes = sum(folder.size() for folder in folders)
        self._commit(
            _TableState(
                linked=[folder.uri() for folder in folders], base_bytes=total_bytes
            )
        )

    def unused_folders(self) -> list[str]:
        """List folders from old versions and aborted writes. They can be expired once no running job uses them."""
        used = {COMMITS_FOLDER, self._state.base, *self._state.patches}
        return [
            f"{self.location}/{name}"
            for name in Folder(self.spark, self.location).names()
            if name not in used
        ]

    @property
    def _state(self) -> _TableState:
        return _TableState(**self._commits.head)

    def _commit(self, state: _TableState, batch_id: int | None = None) -> None:
        self._commits.commit(
            asdict(
                replace(state, batch_id=self.batch_id if batch_id is None else batch_id)
            )
        )

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _rows(self, state: _TableState) -> DataFrame:
        base_df = self._scan(
            [f"{self.location}/{state.base}"] if state.base else state.linked,
            self.schema,
        )
        if not state.patches:
            return base_df
        patches_df = self._patches(state.patches)
        upserted_df = (
            self._newest(patches_df).filter("NOT _deleted").select(self.schema.names)
        )
        return upserted_df.unionByName(
            base_df.join(patches_df.select(self.keys), self.keys, "left_anti")
        )

    def _patches(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self.location}/{name}" for name in names]
        return self._scan(paths, StructType([*self.schema, *_PATCH_COLUMNS]))

    def _as_patch(self, upserts: DataFrame, deletes: DataFrame | None) -> DataFrame:
        patch_df = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            patch_df = patch_df.unionByName(
                deletes.withColumn("_deleted", lit(True)), allowMissingColumns=True
            )
        return patch_df.withColumn("_version", lit(self.version + 1).cast(LONG))

    def _newest(self, patches_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(self.keys).orderBy(
            desc("_version"), "_deleted"
        )
        return (
            patches_df.withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _tidied(self, state: _TableState) -> _TableState:
        """Compact the patches when needed to keep reads cheap. The table's contents do not change."""
        if len(state.patches) <= MAX_PATCHES:
            return state
        if sum(state.patches.values()) >= COMPACTION_RATIO * state.base_bytes:
            return self._write_base(self._rows(state))
        # Skip a large patch until the newer ones add up to its size, to limit write amplification.
        older = dict(state.patches)
        newer = dict([older.popitem(), older.popitem()])
        while older and next(reversed(older.values())) <= sum(newer.values()):
            newer.update([older.popitem()])
        return self._write_patch(
            replace(state, patches=older), self._newest(self._patches(newer))
        )

    def _write_merged(
        self, upserts: DataFrame, deletes: DataFrame | None
    ) -> _TableState:
        """Rewrite the table with the changes applied. Existing rows are not shuffled if the change set is small."""
        with Scratch(self.spark) as scratch:
            changed_keys = scratch.keep_if_large(
                self._as_patch(upserts, deletes).select(self.keys)
            )
            return self._write_base(
                upserts.unionByName(
                    self.read().join(changed_keys, self.keys, "left_anti")
                )
            )

    def _write_base(self, rows: DataFrame) -> _TableState:
        folder = self._write(rows.select(self.schema.names), "base")
        return _TableState(base=folder.name, base_bytes=folder.size())

    def _write_patch(self, state: _TableState, patch_df: DataFrame) -> _TableState:
        folder = self._write(patch_df, "patch")
        if self._patches([folder.name]).isEmpty():
            folder.remove()
            return state
        return replace(state, patches=state.patches | {folder.name: folder.size()})

    def _write(self, rows: DataFrame, prefix: str) -> UniqueFolder:
        folder = UniqueFolder(self.spark, self.location, f"{prefix}-{self.version + 1}")
        rows.write.parquet(folder.path)
        return folder
