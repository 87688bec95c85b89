"""Many-to-many link tables, the largest and most skewed tables of a catalogue."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reelsync.operators.skew import HotKeys, SaltCounts, salted_join

_KEYS = ["root_id", "member_id"]


@dataclass(frozen=True)
class Links:
    """Link rows as (root_id, member_id, role), or rows derived from them. In the film catalogue a root is a film.

    Derived links inherit the hot keys of their source table. Hot keys for both key columns are estimated in at most
    one pass, however many transformations follow, and joins on either key are salted when needed.
    """

    rows: DataFrame
    hot_roots: HotKeys
    hot_members: HotKeys

    @classmethod
    def of(
        cls, table: DataFrame, root_key: str, member_key: str, role: str | None = None
    ) -> Self:
        """Create links from a table. If no `role` column is given, every role is null."""
        role_value = col(role) if role else lit(None).cast("string")
        rows = table.select(root_key, member_key, role_value).toDF(
            "root_id", "member_id", "role"
        )
        return cls(rows, *HotKeys.of_each(rows, _KEYS))

    def as_table(self, *columns: str) -> DataFrame:
        """Return the links with the given root key, member key and optional role column names. Inverse of `of`."""
        return self.rows.select([*_KEYS, "role"][: len(columns)]).toDF(*columns)

    def hot_keys(self) -> list[SaltCounts]:
        """Return the hot key estimates for both key columns, for saving alongside an immutable table."""
        return [self.hot_roots.pieces, self.hot_members.pieces]

    def with_hot_keys(self, estimates: Sequence[SaltCounts]) -> Self:
        return type(self)(self.rows, *HotKeys.of_each(self.rows, _KEYS, estimates))

    def as_part_of(self, superset: Self) -> Self:
        """Reuse the hot key estimates already computed for `superset`, since a subset cannot have additional hot keys.

        A hot root adds a shuffle to document aggregation, so if `superset` has one, the subset uses its own estimate.
        """
        if not superset.hot_roots.is_estimated or superset.hot_roots.any_but_null:
            return self
        hot_roots, hot_members = (
            HotKeys(self.rows, estimate=counts.copy, stale=True)
            for counts in superset.hot_keys()
        )
        return type(self)(self.rows, hot_roots, hot_members)

    def with_rows(self, rows: DataFrame) -> Self:
        return replace(self, rows=rows)

    def union(self, other: Self) -> Self:
        """Union with `other`, keeping duplicates. A key is hot if it was hot in either source table."""
        rows = self.rows.unionByName(other.rows)

        def merge_hot(left: HotKeys, right: HotKeys) -> HotKeys:
            return HotKeys(
                rows,
                estimate=lambda: dict(Counter(left.pieces) | Counter(right.pieces)),
                stale=True,
            )

        return type(self)(
            rows,
            merge_hot(self.hot_roots, other.hot_roots),
            merge_hot(self.hot_members, other.hot_members),
        )

    def member_ids(self) -> DataFrame:
        """Return each link's member as `id`, including duplicates and nulls."""
        return self.rows.selectExpr("member_id AS id")

    def in_roles(self, *roles: str) -> Self:
        return self.with_rows(self.rows.filter(col("role").isin(*roles)))

    def pairs(self, *aggregates: Column) -> Self:
        """Return one row per distinct (root_id, member_id) pair, with optional aggregates over its links."""
        if aggregates:
            return self.with_rows(self.rows.groupBy(_KEYS).agg(*aggregates))
        return self.with_rows(self.rows.select(_KEYS).distinct())

    def join_roots(self, roots: DataFrame, how: str = "inner") -> Self:
        """Join with `roots`, matching `root_id` to its `id` column."""
        roots = roots.withColumnRenamed("id", "root_id")
        return self.with_rows(
            salted_join(self.rows, roots, "root_id", how, self.hot_roots)
        )

    def join_members(self, members: DataFrame, how: str = "inner") -> Self:
        """Join with `members`, matching `member_id` to its `id` column."""
        members = members.withColumnRenamed("id", "member_id")
        return self.with_rows(
            salted_join(self.rows, members, "member_id", how, self.hot_members)
        )

    def of_roots(self, roots: DataFrame) -> Self:
        """Filter to the links whose root is in `roots`."""
        return self.join_roots(roots.select("id"), "left_semi")

    def of_members(self, members: DataFrame) -> Self:
        """Filter to the links whose member is in `members`."""
        return self.join_members(members.select("id"), "left_semi")
