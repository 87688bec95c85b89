"""Merge-on-read catalogue deltas, stored separately so that a small change does not rewrite large tables.

Applying a delta anti-joins the base table on the changed ids, then unions in the delta's rows. Filters and lookups are
pushed down to both sides of the union.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from reelsync.catalogue import Catalogue
from reelsync.operators.links import Links
from reelsync.schemas import DIMENSIONS, ENTITIES, FILM, LINK_TABLES, Entity
from reelsync.session import run_concurrently
from reelsync.sources.lookup import MergeOnReadTable, KeySet
from reelsync.sources.scratch import Scratch


@dataclass(frozen=True)
class CatalogueDelta:
    """The distinct `id`s of changed films, persons and genres (`named`) and their replacement rows (`rows`).

    `rows` holds the changed records that still exist, plus every link that references a changed id on either side.
    An id in `named` with no record in `rows` is therefore a delete, and links need no primary key.
    """

    named: Mapping[Entity, DataFrame]
    rows: Catalogue

    @classmethod
    def fetched(
        cls,
        source: Catalogue,
        changed_ids: Mapping[Entity, DataFrame],
        scratch: Scratch,
    ) -> Self:
        """Build a delta from the current rows for `changed_ids`. Only those keys are looked up in `source`, once.

        The ids are read more than once, so pass materialised DataFrames.
        """
        spark = source.films.sparkSession
        key_tasks = (
            partial(KeySet.of_stored, changed_ids[entity].dropna())
            for entity in ENTITIES
        )
        keys = dict(zip(ENTITIES, run_concurrently(spark, key_tasks), strict=True))

        def fetch_links(dimension: Entity) -> Links:
            return source.links_of(
                dimension, FILM, keys[FILM], scratch, other_ids=keys[dimension]
            )

        fetch_tasks = [
            partial(source.rows_of, entity, keys[entity], scratch)
            for entity in ENTITIES
        ]
        fetch_tasks += [partial(fetch_links, dimension) for dimension in DIMENSIONS]
        return cls(changed_ids, Catalogue(*run_concurrently(spark, fetch_tasks)))

    def after(self, previous: Self) -> Self:
        """Return a single delta equivalent to applying `previous` and then this one."""
        changed_ids = {
            entity: ids.unionByName(previous.named[entity]).distinct()
            for entity, ids in self.named.items()
        }
        return type(self)(changed_ids, self.applied_to(previous.rows))

    def applied_to(self, base: Catalogue) -> Catalogue:
        """Lazily merge this delta into `base`. The result supports the lookups common to `base` and `self.rows`."""
        rows = (
            self._kept_rows(entity, base.rows(entity)).unionByName(
                self.rows.rows(entity)
            )
            for entity in ENTITIES
        )
        links = (
            self._kept_links(dim, base.links(dim)).union(self.rows.links(dim))
            for dim in DIMENSIONS
        )
        filters = {
            entity.source: partial(self._kept_rows, entity) for entity in ENTITIES
        }
        filters |= {
            table: partial(self._kept_link_rows, dimension)
            for dimension, table in LINK_TABLES.items()
        }
        lookups = {
            (table, column): MergeOnReadTable(
                base.lookups[table, column],
                filters[table],
                self.rows.lookups[table, column],
            )
            for table, column in base.lookups.keys() & self.rows.lookups.keys()
        }
        return Catalogue(*rows, *links, lookups)

    def _kept_rows(self, entity: Entity, df: DataFrame) -> DataFrame:
        return df.join(self.named[entity], "id", "left_anti")

    def _kept_links(self, dimension: Entity, links: Links) -> Links:
        return links.join_members(self.named[dimension], "left_anti").join_roots(
            self.named[FILM], "left_anti"
        )

    def _kept_link_rows(self, dimension: Entity, df: DataFrame) -> DataFrame:
        columns = LINK_TABLES[dimension].schema.names
        return self._kept_links(dimension, Links.of(df, *columns)).as_table(*columns)
