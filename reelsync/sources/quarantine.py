"""Write a parsed log and quarantine its malformed records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when


class QuarantineResult(NamedTuple):
    parsed: DataFrame
    set_aside: DataFrame


def write_with_quarantine(df: DataFrame, output_path: str) -> QuarantineResult:
    """Write rows with a non-null `problem` to the `part=set_aside` partition and the rest to `part=parsed`.

    Both partitions come from a single write, so the log is parsed once and they are always consistent. Returns both,
    read back from storage. `output_path` must not already exist.
    """
    labeled_df = df.withColumn(
        "part", when(col("problem").isNull(), "parsed").otherwise("set_aside")
    )
    labeled_df.write.partitionBy("part").parquet(output_path)
    written_df = df.sparkSession.read.schema(labeled_df.schema).parquet(output_path)
    return QuarantineResult(
        parsed=written_df.filter("part = 'parsed'").drop("part", "problem", "evidence"),
        set_aside=written_df.filter("part = 'set_aside'").drop("part"),
    )
