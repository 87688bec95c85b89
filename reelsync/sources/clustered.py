"""Parquet tables clustered by key, so that a lookup reads little more data than it returns.

Files are range-partitioned by key, and a sidecar file records each file's range so that lookups can prune files.
Within a file, Parquet statistics prune row groups and then pages. The folder remains a standard Parquet table for
any other reader.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, spark_partition_id
from pyspark.sql.types import StructType

from reelsync.session import run_concurrently
from reelsync.sources.files import Folder, open_parquet
from reelsync.sources.lookup import Lookup, iter_batches, is_in_lists, is_between

RANGES_FILE = "_key_ranges.json"
# A page is the smallest readable unit, so its size sets the read overhead per key.
PAGE_ROWS = 100
ROW_GROUP_ROWS = 50_000
# Above this many keys, batched IN-list lookups are slower than a full table scan on a cluster.
MAX_LISTED_KEYS = 4_000_000

# Spark pushes down each value of an IN list up to this threshold, but only the min and max of a longer list.
_LIST_LENGTH_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_KEYS_PER_LIST = 256
_FOOTERS_AT_ONCE = 8


class FileRange(NamedTuple):
    """A file's min and max key, hex-encoded to preserve sort order."""

    name: str
    low: str
    high: str
    rows: int


def write_clustered(rows: DataFrame, path: str, *order: str) -> DataFrame:
    """Write `rows` to a new folder for lookup by the first column of `order`, and return the written table.

    `rows` is evaluated twice because range partitioning samples the keys first. Hot keys are salted with the input
    partition id, so they spread across files even if their rows are identical.
    """
    partitioned_df = rows.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(*order, "_origin")
    options = {
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        # With dictionary encoding, reading one page also requires reading the dictionary for its whole row group.
        "parquet.enable.dictionary": False,
    }
    partitioned_df.drop("_origin").sortWithinPartitions(*order).write.options(
        **options
    ).parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    Folder(rows.sparkSession, path).create_text(
        RANGES_FILE, json.dumps(sorted(_collect_file_ranges(written, order[0])))
    )
    return written


def _collect_file_ranges(written: DataFrame, column: str) -> list[FileRange]:
    """Return the key range of each file with a non-null key, scanning only files without usable footer statistics."""
    spark = written.sparkSession
    files = written.inputFiles()
    footer_ranges = run_concurrently(
        spark,
        (partial(_read_footer_range, spark, file, column) for file in files),
        _FOOTERS_AT_ONCE,
    )
    ranges = [key_range for key_range in footer_ranges if key_range]
    if files_to_scan := [
        basename(file)
        for file, key_range in zip(files, footer_ranges, strict=True)
        if not key_range
    ]:
        by_file = written.filter(
            col("_metadata.file_name").isin(files_to_scan)
        ).groupBy("_metadata.file_name")
        bounds = (lower(F.hex(agg_func(column))) for agg_func in (F.min, F.max))
        ranges += map(
            FileRange._make,
            by_file.agg(*bounds, count("*"))
            .toDF(*FileRange._fields)
            .dropna()
            .collect(),
        )
    return ranges


def _read_footer_range(spark: SparkSession, uri: str, column: str) -> FileRange | None:
    """Read a sorted file's key range from the statistics of its first non-null row group and its last row group.

    Return None if the bounds are missing: Parquet writes no min/max statistics for nulls or for very long keys.
    """

    def get_stats(group):
        return next(
            chunk.getStatistics()
            for chunk in group.getColumns()
            if chunk.getPath().toDotString() == column
        )

    with open_parquet(spark, uri) as reader:
        row_groups = reader.getRowGroups()
        row_count = reader.getRecordCount()
    first_group = next(
        (
            group
            for group in row_groups
            if get_stats(group).getNumNulls() != group.getRowCount()
        ),
        None,
    )
    if first_group is None:
        return None
    first_stats = get_stats(first_group)
    last_stats = get_stats(row_groups[-1])
    if not (first_stats.hasNonNullValue() and last_stats.hasNonNullValue()):
        return None
    return FileRange(
        basename(uri),
        first_stats.getMinBytes().hex(),
        last_stats.getMaxBytes().hex(),
        row_count,
    )


@dataclass(frozen=True)
class ClusteredTable(Lookup):
    """A Parquet table written by `write_clustered` and clustered by `column`."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    @cached_property
    def files(self) -> list[FileRange]:
        return [
            FileRange(*file)
            for file in json.loads(Folder(self.spark, self.path).read_text(RANGES_FILE))
        ]

    def pays_for(self, key_count: int) -> bool:
        return super().pays_for(key_count) or _are_sparse(key_count, self.files)

    def _listed(self, keys: Sequence[bytes]) -> DataFrame:
        if int(self.spark.conf.get(_LIST_LENGTH_SETTING)) < _KEYS_PER_LIST:
            self.spark.conf.set(_LIST_LENGTH_SETTING, _KEYS_PER_LIST)
        hex_keys = [key.hex() for key in keys]
        candidates = (
            file
            for file in self.files
            if bisect_left(hex_keys, file.low) < bisect_right(hex_keys, file.high)
        )
        return self._read(candidates).filter(
            is_in_lists(self.column, iter_batches(keys, _KEYS_PER_LIST))
        )

    def _in_one_pass(self, key_count: int, low: bytes, high: bytes) -> DataFrame | None:
        overlapping_files = [
            file
            for file in self.files
            if file.low <= high.hex() and low.hex() <= file.high
        ]
        if _are_sparse(key_count, overlapping_files):
            return None
        return self._read(overlapping_files).filter(is_between(self.column, low, high))

    def _read(self, files: Iterable[FileRange]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{file.name}" for file in files)
        )


def _are_sparse(keys: int, files: Iterable[FileRange]) -> bool:
    """Check whether there are few enough keys for IN-list filters, which skip little once keys match the page count."""
    return keys <= MAX_LISTED_KEYS and keys * PAGE_ROWS < sum(
        file.rows for file in files
    )
