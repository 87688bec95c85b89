"""Initial state and working directories for the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelsync.marks import Cutoffs, compute_cutoffs, parse_instant
from reelsync.plans.sync import take_over
from reelsync.schemas import ENTITIES, Entity
from reelsync.sources.files import unique_name
from reelsync.sources.indexes import init_index_from_copy, open_index
from reelsync.sources.keyed_table import KeyedTable
from reelsync.sources.scratch import get_shared_folder

# Session config key for the time the index copies were taken. Queries use that time as their initial watermark.
COPIED_AT_SETTING = "spark.reelsync.copiedAt"
DEFAULT_COPIED_AT = "2024-06-01 06:00:00+03:00"


def copied_at(spark: SparkSession) -> datetime:
    return parse_instant(spark.conf.get(COPIED_AT_SETTING, DEFAULT_COPIED_AT))


def get_default_cutoffs(spark: SparkSession) -> Cutoffs:
    """Return the cutoffs for a run starting from the index copies: the copy time minus the default lookback."""
    return compute_cutoffs(dict.fromkeys(ENTITIES, copied_at(spark)))


class Workspace:
    """A unique directory under the cluster's shared folder for one query's indexes, state and output."""

    def __init__(self, spark: SparkSession):
        root = f"{get_shared_folder(spark)}/{unique_name('reelsync-query')}"
        self.spark = spark
        self.index_dir = f"{root}/indexes"
        self.state_dir = f"{root}/state"
        self.output = f"{root}/output"

    def take_over(self, data_dir: str) -> None:
        """Initialise all three indexes from their copies and set the watermarks to the copy time."""
        take_over(
            self.spark, data_dir, self.index_dir, self.state_dir, copied_at(self.spark)
        )

    def adopt(self, data_dir: str, entity: Entity) -> KeyedTable:
        """Initialise one index from its copy."""
        return init_index_from_copy(self.spark, data_dir, self.index_dir, entity)

    def read_index(self, entity: Entity) -> DataFrame:
        return open_index(self.spark, self.index_dir, entity).read()
