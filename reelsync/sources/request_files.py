"""Bulk request files: UTF-8 NDJSON, partitioned by index, with one ready-to-send request body per file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    floor,
    inline,
    octet_length,
    row_number,
    spark_partition_id,
)

from reelsync.functions.wire import (
    parse_request_actions,
    parse_request_lines,
    serialize_bulk_action,
)
from reelsync.sources.commits import CommitLog
from reelsync.sources.files import unique_name


@dataclass(frozen=True)
class FileLimits:
    """Maximum action count and size of a request file. An action larger than `bytes` gets its own file."""

    actions: int = 5_000
    bytes: int = 8 * 1024 * 1024

    def __post_init__(self):
        if min(self.actions, self.bytes) < 1:
            raise ValueError("The limits of a request file must be at least 1.")


def write_requests(
    actions: DataFrame, output_path: str, limits: FileLimits = FileLimits()
) -> None:
    """Write (action, index_name, id, document_line) rows under `output_path`, which must not already exist.

    An action and its document are never split across files. Every file ends with a newline, and no file is written
    for an index without actions.
    """
    records_df = actions.select(
        "index_name",
        "id",
        serialize_bulk_action().alias("text"),
        spark_partition_id().alias("part"),
    )
    window = (
        Window.partitionBy("index_name", "part")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size = octet_length("text") + 1
    end_offset = F.sum(size).over(window)
    # Records share a file when their row number, start offset and end offset fall into the same limit-sized buckets.
    buckets = (
        (row_number().over(window) - 1) / limits.actions,
        (end_offset - size) / limits.bytes,
        (end_offset - 1) / limits.bytes,
    )
    by_file = records_df.withColumn("file", array(*map(floor, buckets))).groupBy(
        "index_name", "part", "file"
    )
    bodies_df = by_file.agg(
        array_join(collect_list("text"), "\n").alias("body")
    ).select("index_name", "body")
    bodies_df.write.option("maxRecordsPerFile", 1).partitionBy("index_name").text(
        output_path, lineSep="\n"
    )


def publish_requests(
    actions: DataFrame, base_path: str, limits: FileLimits = FileLimits()
) -> str:
    """Write the actions to a new subfolder of `base_path`, commit it as the current version and return its path."""
    commits = CommitLog(actions.sparkSession, base_path)
    folder_name = unique_name(f"requests-{commits.version + 1}")
    write_requests(actions, f"{base_path}/{folder_name}", limits)
    commits.commit({"requests": folder_name})
    return f"{base_path}/{folder_name}"


def resolve_requests_folder(spark: SparkSession, base_path: str) -> str:
    """Return the latest requests folder published under `base_path`, or `base_path` itself if there is none."""
    folder_name = CommitLog(spark, base_path).head.get("requests")
    return f"{base_path}/{folder_name}" if folder_name else base_path


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current request files in `folder` as (action, index_name, id, action_line, document_line) rows."""
    bodies_df = spark.read.text(
        resolve_requests_folder(spark, folder), wholetext=True, recursiveFileLookup=True
    )
    lines_df = bodies_df.select(parse_request_lines(col("value")).alias("lines"))
    return lines_df.select(
        inline(parse_request_actions(col("lines"), check_documents=False))
    ).drop("action_no")
