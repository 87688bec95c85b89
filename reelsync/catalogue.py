"""An immutable container for the five source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from reelsync.operators.links import Links
from reelsync.schemas import (
    CREDITS,
    DIMENSIONS,
    FILM,
    FILMS,
    GENRE,
    GENRE_LINKS,
    GENRES,
    KEY_COLUMNS,
    LINK_TABLES,
    PERSON,
    PERSONS,
    Entity,
    Table,
)
from reelsync.session import run_concurrently
from reelsync.sources.lookup import KeySet, Lookup, UnsortedTable, filter_by_any_key
from reelsync.sources.scratch import Scratch, is_broadcastable


@dataclass(frozen=True)
class Catalogue:
    """The source tables. Entity ids are unique and non-null. Links may contain duplicates, dangling keys or nulls.

    A catalogue backed by a snapshot or a database has `lookups`, keyed by table and key column, which fetch rows by id
    without a full scan. A database-backed catalogue is also `live`: repeated reads may return different results.
    """

    films: DataFrame
    persons: DataFrame
    genres: DataFrame
    credits: Links
    genre_links: Links
    lookups: Mapping[tuple[Table, str], Lookup] = field(default_factory=dict)
    live: bool = False

    @classmethod
    def of(
        cls,
        films: DataFrame,
        persons: DataFrame,
        genres: DataFrame,
        credits: DataFrame,
        genre_links: DataFrame,
    ) -> Self:
        """Build a catalogue from five DataFrames that use the source column names."""
        links = Links.of(credits, *CREDITS.schema.names), Links.of(
            genre_links, *GENRE_LINKS.schema.names
        )
        return cls(films, persons, genres, *links)

    def tables(self) -> dict[Table, DataFrame]:
        """Return the five tables with their source column names."""
        return {
            FILMS: self.films,
            PERSONS: self.persons,
            GENRES: self.genres,
            CREDITS: self.credits.as_table(*CREDITS.schema.names),
            GENRE_LINKS: self.genre_links.as_table(*GENRE_LINKS.schema.names),
        }

    def rows(self, entity: Entity) -> DataFrame:
        return {FILM: self.films, PERSON: self.persons, GENRE: self.genres}[entity]

    def links(self, dimension: Entity) -> Links:
        return {PERSON: self.credits, GENRE: self.genre_links}[dimension]

    def with_rows(self, entity_dfs: Mapping[Entity, DataFrame]) -> Self:
        return replace(
            self,
            films=entity_dfs[FILM],
            persons=entity_dfs[PERSON],
            genres=entity_dfs[GENRE],
            lookups={},
        )

    def hot_keys(self) -> list:
        """Return the hot key estimates for both link tables in a JSON-serialisable form."""
        return [
            [list(buckets.items()) for buckets in links.hot_keys()]
            for links in (self.credits, self.genre_links)
        ]

    def with_hot_keys(self, saved_hot_keys: list) -> Self:
        """Return a copy that reuses the `hot_keys` of an earlier job, avoiding a scan to estimate them."""
        credit_keys, genre_keys = (
            [dict(buckets) for buckets in table_keys] for table_keys in saved_hot_keys
        )
        credits = self.credits.with_hot_keys(credit_keys)
        genre_links = self.genre_links.with_hot_keys(genre_keys)
        return replace(self, credits=credits, genre_links=genre_links)

    def with_hot_keys_of(self, parent: Self) -> Self:
        """Return a copy of this subset of `parent` that inherits its hot key estimates where that avoids a scan."""
        credits, genre_links = (
            self.links(dimension).as_part_of(parent.links(dimension))
            for dimension in DIMENSIONS
        )
        return replace(self, credits=credits, genre_links=genre_links)

    def rows_of(
        self,
        entity: Entity,
        ids: DataFrame | KeySet,
        scratch: Scratch,
        *,
        keep: bool = True,
    ) -> DataFrame:
        """Return the entity rows whose `id` is in `ids` (of any size), materialised in `scratch` if `keep` is set."""
        return self._lookup(entity.source, "id").rows_of(
            _as_key_set(ids, scratch), scratch, keep=keep
        )

    def links_of(
        self,
        dimension: Entity,
        side: Entity,
        ids: DataFrame | KeySet,
        scratch: Scratch,
        *,
        other_ids: DataFrame | KeySet | None = None,
        keep: bool = True,
    ) -> Links:
        """Return the credits or genre links whose foreign key to `side` (the film or the `dimension`) is in `ids`.

        Links whose other foreign key is in `other_ids`, if given, are included too. A link matching both appears once.
        """
        if other_ids is not None:
            film_ids, member_ids = (
                (ids, other_ids) if side == FILM else (other_ids, ids)
            )
            return self._links_of_either(
                dimension,
                _as_key_set(film_ids, scratch),
                _as_key_set(member_ids, scratch),
                scratch,
                keep,
            )
        table = LINK_TABLES[dimension]
        links = self.links(dimension)
        film_key, member_key = KEY_COLUMNS[table]
        key_column, hot_keys = (
            (film_key, links.hot_roots)
            if side == FILM
            else (member_key, links.hot_members)
        )
        matched_df = self._lookup(table, key_column).rows_of(
            _as_key_set(ids, scratch), scratch, hot_keys, keep=keep
        )
        return Links.of(matched_df, *table.schema.names)

    def links_to(
        self, dimension: Entity, members_df: DataFrame, scratch: Scratch | None = None
    ) -> Links:
        """Return the links to the persons or genres in `members_df`, joined with its columns on `id`."""
        if not self.lookups:
            return self.links(dimension).join_members(members_df)
        matched_links = self.links_of(
            dimension,
            dimension,
            members_df,
            scratch or Scratch(members_df.sparkSession),
        )
        return matched_links.join_members(members_df)

    def for_films(self, ids: DataFrame, scratch: Scratch | None = None) -> Self:
        """Filter to the films in `ids` (of any size), keeping all their links and the linked persons and genres.

        Uses key lookups when they are cheaper, in which case unrelated persons and genres are dropped. Otherwise the
        ids are joined from `scratch`, so that Spark has size statistics for them. A small id set is broadcast to avoid
        shuffling the link tables. Its links are then materialised too, which likewise avoids shuffling the person table.
        """
        scratch = scratch or Scratch(ids.sparkSession)
        ids = (scratch.keep if self.lookups else scratch.keep_if_large)(
            ids.select("id")
        )
        if self.lookups and self.lookups[CREDITS, KEY_COLUMNS[CREDITS][0]].pays_for(
            ids.count()
        ):
            return self._looked_up(ids, scratch)

        def filter_links(links: Links) -> Links:
            film_links = links.of_roots(ids)
            return (
                Links.of(
                    scratch.keep_if_large(film_links.rows),
                    "root_id",
                    "member_id",
                    "role",
                )
                if is_broadcastable(ids)
                else film_links
            )

        films = self.films.join(ids, "id", "left_semi")
        return type(self)(
            films,
            self.persons,
            self.genres,
            filter_links(self.credits),
            filter_links(self.genre_links),
        )

    def _links_of_either(
        self,
        dimension: Entity,
        film_ids: KeySet,
        member_ids: KeySet,
        scratch: Scratch,
        keep: bool,
    ) -> Links:
        if self.lookups:
            film_links = self.links_of(dimension, FILM, film_ids, scratch)
            member_links = self.links_of(dimension, dimension, member_ids, scratch)
            return film_links.union(member_links.join_roots(film_ids.ids, "left_anti"))
        # A plain directory would need a full scan per lookup, so filter on both keys in a single scan.
        table = LINK_TABLES[dimension]
        links = self.links(dimension)
        film_key, member_key = KEY_COLUMNS[table]
        key_filters = {
            member_key: (member_ids, links.hot_members),
            film_key: (film_ids, links.hot_roots),
        }
        matched_df = filter_by_any_key(links.as_table(*table.schema.names), key_filters)
        return Links.of(
            scratch.keep(matched_df) if keep else matched_df, *table.schema.names
        )

    def _looked_up(self, film_ids: DataFrame, scratch: Scratch) -> Self:
        def fetch_links_and_members(dimension: Entity) -> tuple[Links, DataFrame]:
            links = self.links_of(dimension, FILM, film_ids, scratch)
            return links, self.rows_of(dimension, links.member_ids(), scratch)

        tasks = [
            partial(fetch_links_and_members, dimension) for dimension in DIMENSIONS
        ]
        tasks.append(partial(self.rows_of, FILM, film_ids, scratch))
        (credits, persons), (genre_links, genres), films = run_concurrently(
            self.films.sparkSession, tasks
        )
        return type(self)(films, persons, genres, credits, genre_links)

    def _lookup(self, table: Table, key_column: str) -> Lookup:
        return self.lookups.get((table, key_column)) or UnsortedTable(
            self.tables()[table], key_column
        )


def _as_key_set(ids: DataFrame | KeySet, scratch: Scratch) -> KeySet:
    return ids if isinstance(ids, KeySet) else KeySet.of(ids.select("id"), scratch)
