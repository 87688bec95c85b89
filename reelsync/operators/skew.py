"""Utilities for data skew caused by hot keys, such as a placeholder person or the most common genre.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, the skewed side is not
the null-supplying side of an outer join, and the partition is already very large. `salted_join` has no such restrictions.
"""

import re
from collections.abc import Callable, Sequence
from functools import cache, cached_property, reduce
from math import ceil
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelsync.sources.scratch import is_broadcastable

# Spark config key for the row count above which a key is considered hot and spread across several tasks.
HOT_ROWS_SETTING = "spark.reelsync.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000
# Any key outside this many most frequent keys holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 8_192

_SAMPLED_ROWS_PER_HOT_KEY = 100
# `xxhash64` skips nulls, so a null key hashes to the seed.
_HASH_OF_NULL = 42

# Maps each hot key's hash to its number of salt buckets.
SaltCounts = dict[int, int]


class HotKeys:
    """The keys of a table that have too many rows for one task.

    Unless an `estimate` is given, they are estimated lazily in one job over the key columns; a small table has no hot
    keys and triggers no job. The estimate only affects partitioning, never results. It is `stale` if it was computed
    before rows were removed, so some of its keys may no longer be present.
    """

    def __init__(
        self,
        rows: DataFrame,
        *columns: str,
        estimate: Callable[[], SaltCounts] | None = None,
        stale: bool = False,
    ):
        self.stale = stale
        self._estimate = estimate or (lambda: _estimate(rows, [columns])[0])

    @classmethod
    def of_each(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        precomputed: Sequence[SaltCounts] | None = None,
    ) -> list[Self]:
        """Return one `HotKeys` per column, all sharing a single table scan. The scan is skipped if `precomputed` is given."""
        get_estimates = cache(
            lambda: precomputed or _estimate(rows, [[column] for column in columns])
        )
        return [
            cls(rows, estimate=lambda i=i: get_estimates()[i])
            for i in range(len(columns))
        ]

    @cached_property
    def pieces(self) -> SaltCounts:
        return self._estimate()

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_estimated(self) -> bool:
        """Whether `pieces` is already cached, so reading it will not trigger a Spark job."""
        return "pieces" in vars(self)

    @property
    def any_but_null(self) -> bool:
        return any(key_hash != _HASH_OF_NULL for key_hash in self.pieces)

    def include(self, *columns: str) -> Column:
        """Return a boolean column that is true where the key in `columns` is hot."""
        return xxhash64(*columns).isin(*self.pieces)

    def salts(self, *columns: str) -> Column:
        """Return the number of salt buckets for the key in `columns`, or 1 if it is not hot."""
        salts_by_hash = expr(
            f"map({', '.join(f'{key_hash}L, {num_salts}' for key_hash, num_salts in self.pieces.items())})"
        )
        return when(
            self.include(*columns), salts_by_hash[xxhash64(*columns)]
        ).otherwise(1)


def _estimate(rows: DataFrame, keys: Sequence[Sequence[str]]) -> list[SaltCounts]:
    estimates = [{} for _ in keys]
    if is_broadcastable(rows):
        return estimates
    hot_threshold = int(
        rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    sample_threshold = min(hot_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    sample = rows.select(*(column for key in keys for column in key)).sample(
        sample_threshold / hot_threshold, seed=1
    )
    hashes = sample.select(
        posexplode(array(*(xxhash64(*key) for key in keys))).alias("place", "hash")
    )
    counts = (
        hashes.groupBy("place", "hash").count().filter(col("count") > sample_threshold)
    )
    for key_index, key_hash, sample_count in counts.orderBy(desc("count")).take(
        MAX_HOT_KEYS * len(keys)
    ):
        estimates[key_index][key_hash] = min(
            ceil(sample_count / sample_threshold), MAX_SALTS
        )
    return estimates


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return `left.join(right, on, how)`, salting the hot keys of `left` to spread their rows across several tasks.

    Pass `hot` to reuse an estimate, or to take it from a table that is cheaper to read than `left`. For a right join,
    every hot key present in `right` must also be in `left`, unless `hot` is marked stale and is therefore recomputed.
    Salting is skipped when Spark will broadcast `right`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "right"):
        raise ValueError(f"A {how} join can't be salted.")
    keys = [on] if isinstance(on, str) else list(on)
    if hot is None or (how == "right" and hot.stale and hot.any_but_null):
        hot = HotKeys(left, *keys)
    # Equal keys of different types hash differently, so the two sides would disagree on which keys are hot.
    # Compare types by name, since the nullability of struct fields does not affect the hash.
    key_types_match = all(
        dict(left.dtypes)[key] == dict(right.dtypes)[key] for key in keys
    )
    if not key_types_match or (how != "right" and is_broadcastable(right)):
        return left.join(right, keys, how)
    # A hot null key only matters for left and left anti joins; other join types drop null keys before the shuffle.
    if not (hot if how in ("left", "left_anti") else hot.any_but_null):
        return left.join(right, keys, how)

    is_hot = hot.include(*keys)
    num_salts = hot.salts(*keys)
    # Hash the partition id too, to spread exact duplicate rows. Unlike a random salt, it is stable across task retries.
    hashable_columns = [
        name
        for name, data_type in left.dtypes
        if not re.search(r"\bmap<|\bvariant\b", data_type)
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable_columns), num_salts)
    salted = left.withColumns(
        {"_salt": when(is_hot, salt).otherwise(0), "_matched": lit(True)}
    )
    # Null keys never match, so don't replicate them even if they are hot.
    is_replicated = reduce(and_, map(isnotnull, keys), is_hot)
    replicated = right.withColumn(
        "_salt",
        explode(sequence(lit(0), when(is_replicated, num_salts - 1).otherwise(0))),
    )
    joined = salted.join(replicated, [*keys, "_salt"], how)
    if how == "right":
        # A replicated row always matches in at least one salt bucket, so drop its unmatched replicas.
        joined = joined.filter(col("_matched") | ~is_replicated)
    return joined.drop("_salt", "_matched")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    For `n` up to 1,000, Spark applies the group limit within each input partition before the shuffle, so no task
    receives an entire large group.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` values in each group, treating nulls as lowest."""
    return top_n_per_group(
        rows, keys, [desc_nulls_last(column) for column in order], 1, "_place"
    ).drop("_place")
