"""Row numbering and running aggregates for groups too large for one task.

A plain window function sends each group to a single task. Here large groups are range-partitioned into partitions of
similar size. Each partition is processed independently, with one summary row carrying over state from the others.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelsync.operators.skew import HotKeys
from reelsync.sources.scratch import Scratch, materialise


def _range_partition(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition by `order`, adding `_slice` (partition id) and `_serial` (increasing, consecutive per partition).

    Partition boundaries come from a sample, so the result is materialised to keep them stable for downstream use.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialise(sorted_df.withColumns(id_columns))


def coded_ids(rows: DataFrame, code: str) -> DataFrame:
    """Return (id, `code`), mapping each id to a distinct, order-preserving integer. `id` must be unique."""
    return _range_partition(rows.select("id"), "id").select(
        "id", col("_serial").alias(code)
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add each row's 0-based position within its group as `output_col`. Intended for a few groups of any size.

    `keys` must not be null, and `order` must have no ties.
    """
    partitioned = _range_partition(rows, *keys, *order)
    sizes = partitioned.groupBy(*keys, "_slice").agg(
        count("*").alias("rows"), F.min("_serial").alias("first_serial")
    )
    rows_before = F.sum("rows").over(Window.partitionBy(*keys).orderBy("_slice")) - col(
        "rows"
    )
    offsets = sizes.select(
        *keys, "_slice", (rows_before - col("first_serial")).alias("_shift")
    )
    # Safe to broadcast: the row count is at most the number of partitions plus the number of groups.
    with_offsets = partitioned.join(broadcast(offsets), [*keys, "_slice"])
    return with_offsets.select(
        *rows.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running sum, min or max of `value` over all preceding (or following) rows in the group; null if there are none."""

    aggregate: Callable[[str], Column]
    value: Column
    over_later_rows: bool = False

    def over(self, column: str, keys: Sequence[str], order: Sequence[str]) -> Column:
        direction = desc if self.over_later_rows else asc
        window = Window.partitionBy(*keys).orderBy(
            desc("_is_summary"), *map(direction, order)
        )
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def add_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates within any number of groups of any size. `order` must have no ties within a group."""
    rows = Scratch(rows.sparkSession).keep_if_large(rows)
    hot_keys = HotKeys(rows, *keys)
    input_columns = {name: agg.value for name, agg in aggs.items()} | {
        "_is_summary": lit(False)
    }
    partitioned = rows.withColumns({"_slice": lit(0), **input_columns})
    if hot_keys:
        is_hot = hot_keys.include(*keys)
        hot_groups = (
            _range_partition(rows.filter(is_hot), *keys, *order)
            .drop("_serial")
            .withColumns(input_columns)
        )
        summaries = _compute_partition_carryover(hot_groups, keys, aggs)
        partitioned = (
            partitioned.filter(~is_hot)
            .unionByName(hot_groups)
            .unionByName(summaries, allowMissingColumns=True)
        )
    output_columns = {
        name: agg.over(name, [*keys, "_slice"], order) for name, agg in aggs.items()
    }
    return (
        partitioned.withColumns(output_columns)
        .filter("NOT _is_summary")
        .drop("_slice", "_is_summary")
    )


def _compute_partition_carryover(
    partitioned: DataFrame, keys: Sequence[str], aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """Return a summary row per group and partition that sorts first and aggregates the preceding (or following) partitions."""
    totals = partitioned.groupBy(*keys, "_slice").agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggs.items()),
        lit(True).alias("_is_summary")
    )
    return totals.withColumns(
        {name: agg.over(name, keys, ["_slice"]) for name, agg in aggs.items()}
    )
