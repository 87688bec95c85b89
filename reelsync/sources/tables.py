"""Read and write folders of Parquet tables, each named `<table>.parquet` and read with its declared schema."""

from collections.abc import Collection, Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelsync.catalogue import Catalogue
from reelsync.schemas import CATALOGUE_TABLES, ENTITIES, KEY_COLUMNS, Entity, Table
from reelsync.session import run_concurrently
from reelsync.sources.amendments import CatalogueDelta
from reelsync.sources.clustered import ClusteredTable, write_clustered
from reelsync.sources.commits import CommitLog
from reelsync.sources.lookup import Lookup, UnsortedTable
from reelsync.sources.scratch import Scratch

# By default, a file stream silently skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "365000d"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def read_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    return Catalogue.of(
        *(read_table(spark, folder, table) for table in CATALOGUE_TABLES)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a Parquet folder, which must not already exist, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_catalogue(
    catalogue: Catalogue, folder: str, written: Collection[Table] = ()
) -> Catalogue:
    """Write the five tables concurrently, skipping those already `written` there, and return the stored catalogue."""

    def write(table: Table, rows: DataFrame) -> DataFrame:
        return (
            rows if table in written else write_table(rows, table_path(folder, table))
        )

    write_tasks = [
        partial(write, table, rows) for table, rows in catalogue.tables().items()
    ]
    return Catalogue.of(*run_concurrently(catalogue.films.sparkSession, write_tasks))


def write_clustered_catalogue(catalogue: Catalogue, folder: str) -> Catalogue:
    """Write each table clustered by ID or film ID for lookups, plus a copy of each link table clustered by member ID."""
    spark = catalogue.films.sparkSession

    def write(table: Table, rows: DataFrame) -> DataFrame:
        keys = KEY_COLUMNS[table]
        with Scratch(spark) as scratch:
            snapshot_df = scratch.keep(rows) if catalogue.live else rows
            clustered_df = write_clustered(
                snapshot_df, table_path(folder, table), *keys
            )
        for member_key in keys[1:]:
            write_clustered(
                clustered_df,
                _clustered_path(folder, table, member_key),
                member_key,
                keys[0],
            )
        return clustered_df

    write_tasks = [
        partial(write, table, rows) for table, rows in catalogue.tables().items()
    ]
    return _attach_lookups(Catalogue.of(*run_concurrently(spark, write_tasks)), folder)


def write_delta(delta: CatalogueDelta, folder: str) -> CatalogueDelta:
    """Write the delta's rows, clustered for lookups, along with its changed IDs, and return the stored delta."""
    write_tasks = [partial(write_clustered_catalogue, delta.rows, folder)]
    write_tasks += [
        partial(write_table, delta.named[entity], _changed_ids_path(folder, entity))
        for entity in ENTITIES
    ]
    rows, *changed_ids = run_concurrently(delta.rows.films.sparkSession, write_tasks)
    return CatalogueDelta(dict(zip(ENTITIES, changed_ids, strict=True)), rows)


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a log table as a file stream. The table may be a single file or a folder that receives new files.

    Files are read regardless of age. The trade-off is that the stream tracks the name of every file it has read.
    """
    reader = spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{folder}/{{{table.name}.parquet}}")


def check_schema(actual_schema: StructType, table: Table) -> None:
    """Raise `SchemaMismatchError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in table.schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")


def checked_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Validate the stored schema, then read the table. Without validation, a missing column would be read as nulls."""
    check_schema(spark.read.parquet(table_path(folder, table)).schema, table)
    return read_table(spark, folder, table)


def open_tables(
    spark: SparkSession, source: str, tables: Iterable[Table]
) -> list[DataFrame]:
    """Return the current, schema-validated tables of `source`. Jobs that modify an index read their source this way."""
    commit = CommitLog(spark, source).head
    if "amendment" in commit:
        merged_tables = open_catalogue(spark, source, commit).tables()
        return [merged_tables[table] for table in tables]
    return _read_validated_tables(spark, _base_snapshot_folder(source, commit), tables)


def open_catalogue(
    spark: SparkSession, source: str, commit: dict | None = None
) -> Catalogue:
    """Return the schema-validated catalogue. If `source` has snapshots, read it as of `commit` (default: the latest)."""
    commit = CommitLog(spark, source).head if commit is None else commit
    base_snapshot = open_base_snapshot(spark, source, commit)
    delta = open_delta(spark, source, commit)
    return delta.applied_to(base_snapshot) if delta else base_snapshot


def open_base_snapshot(spark: SparkSession, source: str, commit: dict) -> Catalogue:
    """Return the schema-validated tables of the commit's base snapshot, without applying its delta."""
    folder = _base_snapshot_folder(source, commit)
    catalogue = Catalogue.of(*_read_validated_tables(spark, folder, CATALOGUE_TABLES))
    if "hot_keys" in commit:
        catalogue = catalogue.with_hot_keys(commit["hot_keys"])
    return _attach_lookups(catalogue, folder) if commit.get("clustered") else catalogue


def open_delta(spark: SparkSession, source: str, commit: dict) -> CatalogueDelta | None:
    """Return all changes since the commit's base snapshot, or None if there are none."""
    if "amendment" not in commit:
        return None
    folder = f"{source}/{commit['amendment']}"
    changed_ids = {
        entity: spark.read.schema("id string").parquet(
            _changed_ids_path(folder, entity)
        )
        for entity in ENTITIES
    }
    rows = read_catalogue(spark, folder).with_hot_keys(commit["amendment_hot_keys"])
    return CatalogueDelta(changed_ids, _attach_lookups(rows, folder))


def open_id_lookup(spark: SparkSession, source: str, table: Table) -> Lookup:
    """Return an ID lookup on the current films, persons or genres of `source`, for jobs that need only that table."""
    commit = CommitLog(spark, source).head
    if "amendment" in commit:
        return open_catalogue(spark, source, commit).lookups[table, "id"]
    if commit.get("clustered"):
        return ClusteredTable(
            spark,
            table_path(_base_snapshot_folder(source, commit), table),
            table.schema,
            "id",
        )
    return UnsortedTable(*open_tables(spark, source, [table]), "id")


def _read_validated_tables(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> list[DataFrame]:
    return run_concurrently(
        spark, (partial(checked_table, spark, folder, table) for table in tables)
    )


def _base_snapshot_folder(source: str, commit: dict) -> str:
    return f"{source}/{commit['snapshot']}" if "snapshot" in commit else source


def _changed_ids_path(folder: str, entity: Entity) -> str:
    return f"{folder}/named/{entity.name}"


def _clustered_path(folder: str, table: Table, column: str) -> str:
    return table_path(
        folder if column == KEY_COLUMNS[table][0] else f"{folder}/by_member", table
    )


def _attach_lookups(catalogue: Catalogue, folder: str) -> Catalogue:
    spark = catalogue.films.sparkSession
    lookups = {
        (table, column): ClusteredTable(
            spark, _clustered_path(folder, table, column), table.schema, column
        )
        for table, columns in KEY_COLUMNS.items()
        for column in columns
    }
    return replace(catalogue, lookups=lookups)
