"""Union and join helpers shared by the operators."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a column with the label of each row's source DataFrame."""
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def with_exists_flag(
    df: DataFrame, join_key: str, lookup: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true if `join_key` matches an `id` in `lookup`. Ids must be unique; null keys never match."""
    ids = lookup.select(col("id").alias(join_key), lit(True).alias(flag_column))
    return df.join(ids, join_key, "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )
