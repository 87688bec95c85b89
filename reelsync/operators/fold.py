"""Denormalize many-to-many relations into sorted (id, name) lists on their root rows. Works with any schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from reelsync.operators.links import Links

_ANY_ROLE = ""


@dataclass(frozen=True)
class Relation:
    """A link table and the (id, name) member table it references.

    `lists` maps each output list column to the role of its links. A single string defines one list containing every
    link. With `merge_namesakes`, each list is deduplicated by name, keeping the smallest id.
    """

    links: Links
    members: DataFrame
    lists: Mapping[str, str] | str
    merge_namesakes: bool = False

    @property
    def roles(self) -> Mapping[str, str]:
        """Mapping from each list name to the role of its entries."""
        return {self.lists: _ANY_ROLE} if isinstance(self.lists, str) else self.lists

    def entries(self) -> DataFrame:
        """Return (root_id, role, id, name) per link with a requested role and a non-null root key and member name."""
        if isinstance(self.lists, str):
            links = self.links.with_rows(
                self.links.rows.withColumn("role", lit(_ANY_ROLE))
            )
        else:
            links = self.links.in_roles(*self.lists.values())
        joined = links.join_members(
            self.members.select("id", "name").filter("name IS NOT NULL")
        )
        return joined.rows.filter("root_id IS NOT NULL").selectExpr(
            "root_id", "role", "member_id AS id", "name"
        )


def denormalize(
    roots: DataFrame, relations: Sequence[Relation], join_key: str = "id"
) -> DataFrame:
    """Add one array column per list to `roots`. Lists are deduplicated, sorted by name and then id, and never null.

    Each relation is aggregated to one row per root before it is joined to the roots or another relation. This avoids
    the row explosion of a flat join, and the wide root columns are shuffled only once.
    """
    documents = roots
    for relation in relations:
        entries = _prune_skewed_entries(
            relation, roots.select(col(join_key).alias("root_id"))
        )
        documents = documents.join(
            _aggregate_member_lists(entries, relation).withColumnRenamed(
                "root_id", join_key
            ),
            join_key,
            "left",
        )
    list_columns = [
        coalesce(name, array()).alias(name)
        for relation in relations
        for name in relation.roles
    ]
    return documents.select(*roots.columns, *list_columns)


def collect_entries(
    roles: Mapping[str, str], role: Column, member_id: Column, name: Column
) -> Column:
    """Aggregate a root's distinct entries in the given roles into a sorted array for `build_member_lists`.

    Null names are skipped. The set is built map-side, so duplicate links are not shuffled.
    """
    role_no = array_position(lit(list(roles.values())), role)
    entry = struct(role_no.alias("role_no"), name.alias("name"), member_id.alias("id"))
    return sort_array(collect_set(when((role_no > 0) & name.isNotNull(), entry)))


def deduplicate_by_name(entries_column: str) -> Column:
    """Deduplicate a `collect_entries` array by role and name, keeping the smallest id."""
    is_first_occurrence = f"at = 0 OR {entries_column}[at - 1].name != entry.name OR {entries_column}[at - 1].role_no != entry.role_no"
    return expr(f"filter({entries_column}, (entry, at) -> {is_first_occurrence})")


def build_member_lists(entries_column: str, roles: Mapping[str, str]) -> list[Column]:
    """Split a `collect_entries` array into one (id, name) list column per role."""

    def build_role_list(role: str) -> Column:
        role_entries = f"filter({entries_column}, entry -> entry.role_no = {list(roles.values()).index(role) + 1})"
        return expr(
            f"transform({role_entries}, entry -> struct(entry.id AS id, entry.name AS name))"
        )

    return [build_role_list(role).alias(name) for name, role in roles.items()]


def _prune_skewed_entries(relation: Relation, root_ids: DataFrame) -> DataFrame:
    """Return the relation's entries, pruned to those the documents need if any root is a hot key.

    All of a root's entries are aggregated in one task, so dropping nonexistent hot roots and duplicates first reduces
    skew. Hot and non-hot roots share one plan, so the links are read and joined only once.
    """
    entries = relation.entries()
    hot_keys = relation.links.hot_roots
    if not hot_keys.any_but_null:
        return entries
    is_hot = hot_keys.include("root_id")
    existing_hot_roots = [
        root_id for (root_id,) in root_ids.filter(is_hot).distinct().collect()
    ]
    pruned = entries.filter(~is_hot | col("root_id").isin(existing_hot_roots))
    if relation.merge_namesakes:
        return pruned.groupBy("root_id", "role", "name").agg(F.min("id").alias("id"))
    return pruned.distinct()


def _aggregate_member_lists(entries: DataFrame, relation: Relation) -> DataFrame:
    """Aggregate entries into one row of member lists per root. Each group holds a single document's members."""
    members = collect_entries(relation.roles, col("role"), col("id"), col("name"))
    aggregated = entries.groupBy("root_id").agg(members.alias("entries"))
    if relation.merge_namesakes:
        aggregated = aggregated.withColumn("entries", deduplicate_by_name("entries"))
    return aggregated.select("root_id", *build_member_lists("entries", relation.roles))
