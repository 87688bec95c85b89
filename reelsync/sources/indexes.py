"""Search index storage: one keyed table per index under an index directory."""

from pyspark.sql import SparkSession

from reelsync.schemas import Entity
from reelsync.sources.keyed_table import KeyedTable
from reelsync.sources.tables import table_path


def open_index(spark: SparkSession, index_dir: str, entity: Entity) -> KeyedTable:
    """Open the current version of an entity's index. An index that was never written is empty."""
    return KeyedTable(
        spark, f"{index_dir}/{entity.index_name}", entity.index_copy.schema
    )


def init_index_from_copy(
    spark: SparkSession, copy_dir: str, index_dir: str, entity: Entity
) -> KeyedTable:
    """Initialise a stored index from a previous loader's copy in `copy_dir`. The copy is never modified."""
    index = open_index(spark, index_dir, entity)
    if index.has_own_rows:
        raise FileExistsError(f"There is an index at {index.location} already.")
    index.start_from(table_path(copy_dir, entity.index_copy))
    return index
