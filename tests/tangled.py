"""Random tables with low-cardinality ids, names and timestamps, so ties, duplicates and orphaned links are common.

All data is synthetic, including the deliberately truncated request and response bodies.
"""

import random
from datetime import timedelta

from reelsync import schemas
from tests import awkward
from tests.support import to_ndjson

_IDS = [f"id{number}" for number in range(12)]
_NAMES = [None, "", " ", "a", "a ", "A", "b"]
_TIMESTAMPS = [
    start + timedelta(seconds=seconds)
    for start in (
        awkward.OLD_TIMESTAMP,
        awkward.CUTOFF,
        awkward.SNAPSHOT_AT,
        awkward.june_timestamp(2, "23:59"),
    )
    for seconds in (0, 0.000001, 60, 120.000001, 300, 360)
]


class RandomDataGenerator:
    def __init__(self, seed: int):
        self._chance = random.Random(seed)

    def catalogue(self) -> dict[schemas.Table, list[tuple]]:
        roles = [*schemas.ROLES, "producer", None]
        return {
            schemas.FILMS: [self._film(film_id) for film_id in self._some_ids()],
            schemas.PERSONS: [
                (key, self._name(), self._name(), self._instant_or_null())
                for key in self._some_ids()
            ],
            schemas.GENRES: [
                (key, self._name(), self._instant_or_null()) for key in self._some_ids()
            ],
            schemas.CREDITS: [
                (self._id_or_null(), self._id_or_null(), self._pick(*roles))
                for _ in range(70)
            ],
            schemas.GENRE_LINKS: [
                (self._id_or_null(), self._id_or_null()) for _ in range(30)
            ],
        }

    def tables(self) -> dict[schemas.Table, list[tuple]]:
        change_events = [self._notice(change_id) for change_id in range(150)]
        indexes_and_logs = {
            schemas.FILM_INDEX: [
                self._indexed_film(film_id) for film_id in self._some_ids()
            ],
            schemas.PERSON_INDEX: [(key, self._name()) for key in self._some_ids()],
            schemas.GENRE_INDEX: [(key, self._name()) for key in self._some_ids()],
            schemas.CHANGE_FEED: self._chance.choices(change_events, k=200),
            schemas.BULK_CALLS: [self._call(call_id) for call_id in range(80)],
            schemas.SEARCH_PAGES: [self._page(fetch_id) for fetch_id in range(40)],
        }
        return awkward.TABLES | self.catalogue() | indexes_and_logs

    def _pick(self, *values):
        return self._chance.choice(values)

    def _several(self, factory) -> list:
        return [factory() for _ in range(self._chance.randrange(6))]

    def _some_ids(self) -> list[str]:
        return self._chance.sample(_IDS, 9)

    def _id_or_null(self):
        return self._pick(None, _IDS[0], _IDS[0], *_IDS)

    def _name(self):
        return self._pick(*_NAMES)

    def _instant_or_null(self):
        return self._pick(None, *_TIMESTAMPS)

    def _at_times_cut(self, text: str) -> str:
        return (
            text[: self._chance.randrange(len(text) + 1)]
            if self._chance.random() < 0.15
            else text
        )

    def _film(self, film_id: str) -> tuple:
        rating = self._pick(None, -1.0, 5.0, 10.0)
        return (
            film_id,
            self._name(),
            None,
            rating,
            "movie",
            self._instant_or_null(),
            self._instant_or_null(),
        )

    def _indexed_film(self, film_id: str) -> tuple:
        def generate_members() -> list:
            return awkward.members(
                *self._several(lambda: (self._id_or_null(), self._name()))
            )

        member_lists = {
            name: self._pick(None, generate_members(), [None, *generate_members()])
            for name in schemas.MEMBER_LISTS
        }
        return awkward.indexed(self._film(film_id), **member_lists)

    def _notice(self, change_id: int) -> tuple:
        entity = self._pick(
            "film", "film", "person", "genre", "credit", "genre_link", "poster"
        )
        op = self._pick("update", "delete", None)
        return (
            change_id,
            entity,
            self._id_or_null(),
            op,
            self._instant_or_null(),
            self._pick(*_TIMESTAMPS),
            None,
        )

    def _call(self, call_id: int) -> tuple:
        request, items = "", []
        for document_id in self._several(self._id_or_null):
            action_type = self._pick("index", "index", "delete")
            index_name = self._pick("movie_test", "movie_test", "person")
            document = (
                [{"title": self._pick("x", "y")}] if action_type == "index" else []
            )
            request += to_ndjson(
                awkward.action(action_type, document_id, index_name), *document
            )
            success_item = awkward.action(
                action_type, document_id, index_name, status=200
            )
            error_item = awkward.make_error_item(
                action_type, document_id, self._pick(400, 429, 503), index_name
            )
            items.append(self._pick(success_item, success_item, error_item))
        status = self._pick(*[200] * 8, 502, None)
        response = self._at_times_cut(awkward.answer(*items[:4]))
        return (
            call_id,
            self._pick(*_TIMESTAMPS),
            self._at_times_cut(request),
            status,
            response,
        )

    def _page(self, fetch_id: int) -> tuple:
        body = self._at_times_cut(
            awkward.make_search_page(
                self._pick(None, 3, 9), *self._several(self._id_or_null)
            )
        )
        return (
            fetch_id,
            self._pick(1, 1, 2, 3),
            self._pick(0, 15, 30),
            self._pick(*_TIMESTAMPS[:3]),
            body,
        )
