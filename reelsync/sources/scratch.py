"""Intermediate tables on the cluster's shared storage. Unlike cached data, they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterable
from contextlib import suppress
from functools import cache, partial
from itertools import islice
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from reelsync.session import run_concurrently
from reelsync.sources.files import UniqueFolder, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="reelsync-")


@cache
def _get_scratch_root(spark: SparkSession) -> str:
    """Return the root folder for a session's intermediate tables. It is removed at exit if Spark is still running."""
    root = UniqueFolder(spark, get_shared_folder(spark), "reelsync-scratch")

    @atexit.register
    def remove_scratch_root() -> None:
        with suppress(Py4JError, ConnectionError):
            root.remove()

    return root.path


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is based on file sizes and does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class Scratch:
    """A temporary folder for intermediate tables. When used as a context manager, it is removed on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = UniqueFolder(spark, _get_scratch_root(spark), "scratch")

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `df` to Parquet and read it back, truncating its lineage and giving it a known size.

        Filters on the `partition_by` column then benefit from partition pruning.
        """
        path = f"{self._folder.path}/{unique_name('table')}"
        df.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_all(self, dfs: Iterable[DataFrame], max_concurrency: int = 4) -> DataFrame:
        """Materialize the union of one or more DataFrames, consuming, planning and writing `max_concurrency` at a time."""
        path = f"{self._folder.path}/{unique_name('table')}"
        dfs = iter(dfs)
        while batch := list(islice(dfs, max_concurrency)):
            run_concurrently(
                self._spark,
                (
                    partial(df.write.parquet, f"{path}/{unique_name('part')}")
                    for df in batch
                ),
            )
            schema = batch[0].schema
        return self._spark.read.schema(schema).parquet(path, recursiveFileLookup=True)

    def keep_if_large(self, df: DataFrame) -> DataFrame:
        """Materialize `df` unless it is small enough to broadcast, in which case the write is not worth its cost."""
        return df if is_broadcastable(df) else self.keep(df)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


def materialise(df: DataFrame) -> DataFrame:
    """Like `Scratch.keep`, but retain the files until program exit, for data that a returned DataFrame depends on."""
    return Scratch(df.sparkSession).keep(df)
