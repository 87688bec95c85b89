"""Key lookups that use predicate pushdown and scale to any number of keys.

A join would make Spark scan the whole table. Instead, the keys become predicates, which a database serves from an
index and sorted Parquet from its statistics. Keys are sorted and batched, so each batch covers a separate key range
and the driver holds only a few batches at a time.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import ceil
from operator import or_
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reelsync.operators.skew import HotKeys, salted_join
from reelsync.sources.scratch import Scratch, is_broadcastable

KEYS_PER_BATCH = 8_192

_NEEDS_NO_QUOTING = re.compile(rb"[\w-]*")

Item = TypeVar("Item")


@dataclass(frozen=True)
class KeySet:
    """Distinct, non-null keys in an `id` column, computed once and reusable across lookups.

    If the keys fit in one batch, `listed` holds them in ascending order. Otherwise, `extent` is their (count, min, max).
    """

    ids: DataFrame
    listed: Sequence[bytes] | None = None
    extent: tuple[int, bytes, bytes] | None = None

    @classmethod
    def of(cls, keys: DataFrame, scratch: Scratch) -> Self:
        """Build a key set from a single-column DataFrame, dropping duplicates and nulls. Large input is read once."""
        ids = keys.toDF("id").dropna().distinct()
        if (
            is_broadcastable(ids)
            and (collected_keys := _collect_single_batch(ids)) is not None
        ):
            return cls(ids, collected_keys)
        return cls.of_stored(scratch.keep(ids))

    @classmethod
    def of_stored(cls, ids: DataFrame) -> Self:
        """Build a key set from a materialized table of distinct, non-null `id` values."""
        if (collected_keys := _collect_single_batch(ids)) is not None:
            return cls(ids, collected_keys)
        return cls(
            ids,
            extent=tuple(
                _to_binary_keys(ids)
                .agg(F.count("*"), F.min("key"), F.max("key"))
                .first()
            ),
        )

    def may_hold(self, column: str) -> Column:
        """Return a predicate on a string column: exact membership if the keys are `listed`, otherwise a range check."""
        if self.listed is not None:
            return is_in_lists(column, [self.listed] if self.listed else [])
        _, low, high = self.extent
        return is_between(column, low, high)


class Lookup(ABC):
    """A table that supports lookups on a string key column."""

    column: str

    def rows_of(
        self,
        keys: DataFrame | KeySet,
        scratch: Scratch,
        hot: HotKeys | None = None,
        *,
        keep: bool = True,
    ) -> DataFrame:
        """Return the rows matching the single column of `keys`, ignoring duplicate and null keys.

        The result is materialized in `scratch`, so the table is queried once and Spark knows the result's size. Pass
        `keep=False` if the result is read only once. If the key column is not unique, pass its `hot` keys.
        """
        keys = keys if isinstance(keys, KeySet) else KeySet.of(keys, scratch)
        if keys.listed is not None:
            matched_df = self._listed(keys.listed)
        elif (range_df := self._in_one_pass(*keys.extent)) is not None:
            hot = HotKeys(range_df, estimate=dict) if hot is None else hot
            keys_df = keys.ids.toDF(self.column)
            matched_df = salted_join(
                range_df, keys_df, self.column, "left_semi", hot
            ).select(range_df.columns)
        else:
            count, _, _ = keys.extent
            partitioned_df = _to_binary_keys(keys.ids).repartitionByRange(
                ceil(count / KEYS_PER_BATCH), "key"
            )
            sorted_keys = (
                key
                for (key,) in partitioned_df.sortWithinPartitions(
                    "key"
                ).toLocalIterator()
            )
            return scratch.keep_all(
                map(self._listed, iter_batches(sorted_keys, KEYS_PER_BATCH))
            )
        return scratch.keep(matched_df) if keep else matched_df

    def pays_for(self, count: int) -> bool:
        """Return whether looking up `count` scattered keys is cheaper than joining against the full table."""
        return count <= KEYS_PER_BATCH

    @abstractmethod
    def _listed(self, keys: Sequence[bytes]) -> DataFrame:
        """Return the rows matching one batch of keys, given in ascending order."""

    @abstractmethod
    def _in_one_pass(self, count: int, low: bytes, high: bytes) -> DataFrame | None:
        """Return a superset of the rows for `count` keys in [`low`, `high`], or None if batched lookups are cheaper."""


@dataclass(frozen=True)
class UnsortedTable(Lookup):
    """A table with no known sort order. Each batch could need a full scan, so multiple batches share one range scan."""

    rows: DataFrame
    column: str

    def _listed(self, keys: Sequence[bytes]) -> DataFrame:
        return self.rows.filter(is_in_lists(self.column, [keys] if keys else []))

    def _in_one_pass(self, count: int, low: bytes, high: bytes) -> DataFrame:
        return self.rows.filter(is_between(self.column, low, high))


@dataclass(frozen=True)
class MergeOnReadTable(Lookup):
    """The union of the `new` table and the rows of the `old` table that pass the `kept` filter.

    Each batch of keys is looked up in both tables. Matches from `old` are filtered once, after the last batch.
    """

    old: Lookup
    kept: Callable[[DataFrame], DataFrame]
    new: Lookup

    @property
    def column(self) -> str:
        return self.old.column

    def rows_of(
        self,
        keys: DataFrame | KeySet,
        scratch: Scratch,
        hot: HotKeys | None = None,
        *,
        keep: bool = True,
    ) -> DataFrame:
        matched_df = super().rows_of(keys, scratch, hot)
        old_df, new_df = (
            matched_df.filter(col("_is_new") == is_new).drop("_is_new")
            for is_new in (False, True)
        )
        merged_df = new_df.unionByName(self.kept(old_df))
        return scratch.keep_if_large(merged_df) if keep else merged_df

    def pays_for(self, count: int) -> bool:
        return self.old.pays_for(count)

    def _listed(self, keys: Sequence[bytes]) -> DataFrame:
        return self._marked(self.old._listed(keys), self.new._listed(keys))

    def _in_one_pass(self, count: int, low: bytes, high: bytes) -> DataFrame | None:
        old_df, new_df = (
            table._in_one_pass(count, low, high) for table in (self.old, self.new)
        )
        return (
            None if old_df is None or new_df is None else self._marked(old_df, new_df)
        )

    @staticmethod
    def _marked(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return old_df.withColumn("_is_new", lit(False)).unionByName(
            new_df.withColumn("_is_new", lit(True))
        )


def filter_by_any_key(
    rows: DataFrame, keys_by_column: Mapping[str, tuple[KeySet, HotKeys]]
) -> DataFrame:
    """Return each row that matches a key in any of the given columns exactly once, in a single scan of `rows`.

    `keys_by_column` maps each column to its key set and hot keys. Only key sets too large to collect need a join.
    """
    predicates = {
        column: keys.may_hold(column) for column, (keys, _) in keys_by_column.items()
    }
    matched_df = rows.filter(reduce(or_, predicates.values()))
    for column, (keys, hot) in keys_by_column.items():
        if keys.listed is None:
            flag_col = f"_has_{column}"
            keys_df, predicates[column] = keys.ids.toDF(column).withColumn(
                flag_col, lit(True)
            ), col(flag_col)
            matched_df = salted_join(matched_df, keys_df, column, "left", hot).filter(
                reduce(or_, predicates.values())
            )
    return matched_df.select(rows.columns)


def is_in_lists(column: str, lists: Iterable[Sequence[bytes]]) -> Column:
    """Return a predicate for membership in any of `lists`. Built as SQL because `isin` makes a JVM call per value."""
    return expr(
        " OR ".join(
            f"`{column}` IN ({', '.join(map(_to_sql_literal, keys))})" for keys in lists
        )
        or "false"
    )


def is_between(column: str, low: bytes, high: bytes) -> Column:
    return col(column).between(expr(_to_sql_literal(low)), expr(_to_sql_literal(high)))


def iter_batches(items: Iterable[Item], size: int) -> Iterator[list[Item]]:
    items = iter(items)
    return iter(lambda: list(islice(items, size)), [])


def _to_binary_keys(ids: DataFrame) -> DataFrame:
    return ids.select(col("id").cast("binary").alias("key"))


def _collect_single_batch(ids: DataFrame) -> list[bytes] | None:
    head_rows = _to_binary_keys(ids).take(KEYS_PER_BATCH + 1)
    return (
        sorted(key for (key,) in head_rows)
        if len(head_rows) <= KEYS_PER_BATCH
        else None
    )


def _to_sql_literal(key: bytes) -> str:
    """Render a key as a SQL literal, hex-encoding keys with special characters to prevent SQL injection."""
    return (
        f"'{key.decode()}'"
        if _NEEDS_NO_QUOTING.fullmatch(key)
        else f"CAST(X'{key.hex()}' AS STRING)"
    )
