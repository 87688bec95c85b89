"""Exact column statistics for verifying that a copy of a table is complete."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one (column_name, row_count, null_count, distinct_count) row per column, computed in a single scan."""
    statistics = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*statistics).alias("statistics")).select(inline("statistics"))
