"""A small test catalogue with indexes and logs, covering the edge cases the jobs must handle.

All data is synthetic, including the deliberately truncated and corrupted request and response bodies.
"""

import json
from datetime import timedelta

from reelsync import schemas
from reelsync.queries.documents import ORDER_LINES, ORDERS, PARTS, SUPPLIERS
from tests.support import to_ndjson, parse_utc

CUTOFF = parse_utc("2024-06-01 00:00")
SNAPSHOT_AT = parse_utc("2024-06-01 03:00")
OLD_TIMESTAMP = parse_utc("2020-01-10 00:00")
MICROSECOND = timedelta(microseconds=1)


def june_timestamp(day: int, time: str = "12:00"):
    return parse_utc(f"2024-06-{day:02d} {time}")


FILMS = [
    (
        "f1",
        "Alpha",
        'Says "hi"\\\n\r\u2028twice 😀',
        8.5,
        "movie",
        parse_utc("2021-01-01 00:00"),
        OLD_TIMESTAMP,
    ),
    ("f2", "Beta", None, None, "movie", parse_utc("2021-01-31 23:59:59.5"), None),
    (
        "f3",
        "Гамма",
        "no links",
        11.0,
        "tv_show",
        parse_utc("2023-03-12 02:30"),
        june_timestamp(2, "00:00"),
    ),
    ("f4", "Delta", "namesakes", 7.0, None, parse_utc("2023-03-12 02:30"), CUTOFF),
    ("f5", None, "", float("nan"), "Movie", None, CUTOFF + MICROSECOND),
    (
        "f6",
        "",
        "placeholder only",
        float("-inf"),
        "short",
        parse_utc("1969-12-31 23:59:59.25"),
        OLD_TIMESTAMP,
    ),
    (
        "f7",
        "Eta",
        "indexed as it is",
        10.0,
        "movie",
        parse_utc("2023-11-05 04:00:00.000001"),
        OLD_TIMESTAMP,
    ),
    ("F1 ", "Theta", "an id like another", 0.0, "movie", OLD_TIMESTAMP, OLD_TIMESTAMP),
]

PERSONS = [
    ("p1", "Ann", "Lee", june_timestamp(3)),
    ("p2", "\t\u00a0Bob", "Ray\u3000\x1f", OLD_TIMESTAMP),
    ("p3", "Bob", "Ray", CUTOFF),
    ("p4", "Solo", None, june_timestamp(3, "23:59:59.999999")),
    ("p5", "Иван", "Петров", CUTOFF + MICROSECOND),
    ("p6", None, None, None),
    ("p7", "", " ", OLD_TIMESTAMP),
    ("p8", "\u200bBob", "Ray", OLD_TIMESTAMP),
    ("p9", "\U0001d400", "Beyond", OLD_TIMESTAMP),
    ("p10", "Ａ", "Wide", OLD_TIMESTAMP),
    ("p11", "René", "Roy", OLD_TIMESTAMP),
    ("p12", "RENE\u0301 ", "roy", OLD_TIMESTAMP),
    ("p13", "rené", "ROY", OLD_TIMESTAMP),
    ("p14", "René", "Roy", june_timestamp(5)),
    ("p15", " ", "", OLD_TIMESTAMP),
]

GENRES = [
    ("g1", "Drama", OLD_TIMESTAMP),
    ("g2", "Comedy", june_timestamp(3)),
    ("g3", None, CUTOFF - MICROSECOND),
    ("g4", "Drama", None),
    ("g5", "", OLD_TIMESTAMP),
    ("g6", " Unused ", june_timestamp(7)),
]

CREDITS = [
    *[("f1", "p1", "actor")] * 3,
    ("f1", "p1", "director"),
    ("f1", "p2", "writer"),
    ("f1", "p3", "producer"),
    ("f1", "p11", None),
    ("f1", "p12", "actor "),
    ("f2", "p3", "actor"),
    ("f2", "p12", "Actor"),
    ("f2", "p13", "genre"),
    *[
        ("f4", person_id, "actor")
        for person_id in ("p3", "p2", "p7", "p8", "p9", "p10", "p15")
    ],
    ("f4", "p3", "writer"),
    ("f4", "p6", "writer"),
    ("f4", "gone", "director"),
    *[("f4", None, "actor")] * 2,
    ("f5", "gone", "actor"),
    ("f6", "p4", None),
    ("f7", "p9", "director"),
    ("f7", "p10", "director"),
    ("deleted", "p1", "actor"),
    ("deleted", "p13", "actor"),
    ("deleted", "p14", "actor"),
    (None, "p1", "actor"),
    (None, None, None),
]

GENRE_LINKS = [
    *[("f1", "g1")] * 2,
    ("f2", "g2"),
    *[("f4", genre_id) for genre_id in ("g4", "g1", "g3", "g5", "dropped", None)],
    ("f7", "g1"),
    ("f5", "g1"),
    ("deleted", "g2"),
    (None, "g2"),
]


def members(*pairs):
    return [pair and {"id": pair[0], "name": pair[1]} for pair in pairs]


def indexed(film, **lists):
    return (*film, *(lists.get(name) for name in schemas.FILM_LISTS_SCHEMA.names))


FILM_INDEX = [
    indexed(
        FILMS[0],
        genre=members(
            ("g1", "drama"), ("g1", "Drama"), ("g3", "Lost"), ("p1", "Wrong table")
        ),
        actors=members(
            ("p1", None), None, (None, "Nobody"), ("gone", "Gone Away"), ("p4", "Solo")
        ),
        actors_names=["Ann Lee", None],
        directors=members(("p1", "Ann Lee"), ("p1", "Ann Lee")),
        writers=members(("p3", "Bob Ray"), ("p2", "Robert Ray"), ("gone", "Gone Away")),
    ),
    indexed(
        FILMS[1][:6] + (OLD_TIMESTAMP,),
        genre=[],
        actors=members(("p3", "Bob Ray")),
        actors_names=["Bob Ray"],
    ),
    indexed(FILMS[3], genre=members(("g1", "Drama"), ("dropped", "Dropped"))),
    indexed(FILMS[4][:6] + (june_timestamp(8),)),
    indexed(
        FILMS[6],
        genre=members(("g1", "Drama")),
        directors=members(("p9", "\U0001d400 Beyond"), ("p10", "Ａ Wide")),
        directors_names=["\U0001d400 Beyond", "Ａ Wide"],
    ),
    indexed(("f6", "Old title", *FILMS[5][2:6], None)),
    indexed(
        ("deleted", "Gone", None, 1.0, "movie", None, OLD_TIMESTAMP),
        actors=members(("p1", "Ann Lee")),
    ),
    *[
        indexed((f"x{i}", "Filler", None, None, None, OLD_TIMESTAMP, OLD_TIMESTAMP))
        for i in range(33)
    ],
]
PERSON_INDEX = [
    ("p1", "Lee, Ann"),
    ("p3", "RayBob"),
    ("p6", None),
    ("gone", "Away, Gone"),
    ("P1", None),
]
GENRE_INDEX = [
    ("g1", "drama"),
    ("g2", "Comedy"),
    ("g3", None),
    ("dropped", "dropped"),
    ("retired", ""),
]


def make_notice(
    change_id, entity, row_id, op, changed_at, delay=timedelta(0), prior=None
):
    return (
        change_id,
        entity,
        row_id,
        op,
        changed_at,
        (changed_at or june_timestamp(8)) + delay,
        prior,
    )


CHANGE_FEED = [
    *[
        make_notice(
            1,
            "film",
            "f1",
            "update",
            june_timestamp(2, "10:00"),
            prior="2024-05-30 11:15:00.25+03:00",
        )
    ]
    * 2,
    make_notice(
        2,
        "film",
        "f1",
        "update",
        june_timestamp(2, "10:02"),
        timedelta(seconds=60),
        "2024-05-30T08:15:00Z",
    ),
    make_notice(
        3,
        "film",
        "f1",
        None,
        june_timestamp(2, "10:03:00.000001"),
        timedelta(seconds=-5),
        "2014-10-26 01:30:00",
    ),
    make_notice(
        4, "film", "f2", "delete", june_timestamp(2), prior="2011-03-27 02:30:00"
    ),
    make_notice(5, "film", "f2", "insert", june_timestamp(2), prior="None"),
    make_notice(
        6,
        "film",
        "deleted",
        "delete",
        june_timestamp(4),
        timedelta(hours=3) + MICROSECOND,
        "",
    ),
    make_notice(7, "film", "deleted", "insert", None, prior="2024-02-30 10:00:00"),
    make_notice(
        8,
        "film",
        None,
        "delete",
        june_timestamp(4),
        timedelta(hours=1),
        " 2024-05-30 08:15:00Z",
    ),
    make_notice(9, "film", "f7", "delete", None, prior="2024-05-30 08:15:00Z\n"),
    make_notice(
        10,
        "person",
        "p1",
        "update",
        june_timestamp(3),
        prior="2024-05-30 08:15:00.1234567Z",
    ),
    make_notice(
        11,
        "person",
        "p1",
        "update",
        june_timestamp(3, "12:00:30"),
        prior="2024-05-30 08:15:00+25:00",
    ),
    make_notice(
        12, "person", "gone", "delete", june_timestamp(6), prior="0000-00-00 00:00:00"
    ),
    make_notice(
        13,
        "person",
        "p4",
        "update",
        june_timestamp(3, "23:59:59.999998"),
        prior="2024-05-30 24:00:00",
    ),
    make_notice(
        14, "genre", "g2", "update", None, prior="2024-05-30 08:15:00.000000-05:30"
    ),
    make_notice(
        15, "genre", "dropped", "update", june_timestamp(6), prior="2024-03-10 02:30:00"
    ),
    make_notice(16, "credit", "f6", "insert", june_timestamp(6), prior="1717500310"),
    make_notice(
        17,
        "genre_link",
        "unknown",
        "delete",
        june_timestamp(6),
        prior="1969-12-31 23:59:59.5Z",
    ),
    make_notice(18, "poster", "f3", "update", june_timestamp(7), prior="2024-05-30"),
    make_notice(
        19, "Film", "f3", "update", june_timestamp(7), prior="٢٠٢٤-05-30 08:15:00"
    ),
    make_notice(
        20,
        "film",
        "f1",
        "update",
        june_timestamp(2, "10:01"),
        timedelta(days=3),
        "infinity",
    ),
    make_notice(21, "film", "f4", "update", june_timestamp(5, "11:55")),
    make_notice(22, "film", "f4", "update", june_timestamp(5, "11:54:59.999999")),
    make_notice(23, "film", "f4", "update", june_timestamp(5, "12:00:00.000001")),
    make_notice(
        10,
        "person",
        "p1",
        "update",
        june_timestamp(3),
        prior="2024-05-30 08:15:00.1234567Z",
    ),
]


def action(op_type, document_id, index_name="movie_test", **result):
    return {op_type: {"_index": index_name, "_id": document_id, **result}}


def make_error_item(op_type, document_id, status, index_name="movie_test"):
    error = {
        "type": f"error_{status}",
        "reason": "no",
        "caused_by": {"type": "inner", "reason": "inner"},
    }
    return action(op_type, document_id, index_name, status=status, error=error)


def answer(*items):
    return json.dumps({"took": 1, "errors": False, "items": items})


def make_success_item(document_id, index_name="movie_test"):
    return action("index", document_id, index_name, status=200)


def make_index_request(film_id, title):
    return action("index", film_id), {
        "id": film_id,
        "title": title,
        "modified": "2024-06-02 13:00:00.5+03:00",
    }


FULL_DOCUMENT = {
    "id": "not the action's id",
    "title": "Дельта \u2028😀",
    "rating": 7,
    "created": "None",
    "modified": "2024-06-05 12:00:00",
    "genre": members(("g4", "Drama"), None, ("g1", None)),
    "actors_names": ["B", "A"],
    "index": "an unknown field",
}

BULK_CALLS = [
    (
        1,
        SNAPSHOT_AT,
        to_ndjson(*make_index_request("f7", "At the copy")),
        200,
        answer(make_success_item("f7")),
    ),
    (
        2,
        june_timestamp(2, "10:02"),
        to_ndjson(
            *make_index_request("f1", "A"),
            *make_index_request("f1", "A"),
            *make_index_request("f1", "B"),
            action("delete", "f2"),
        ),
        200,
        answer(
            make_success_item("f1"),
            make_success_item("f1"),
            make_success_item("f1"),
            action("delete", "f2", status=404, error=None),
        ),
    ),
    (
        4,
        june_timestamp(3),
        to_ndjson(*make_index_request("f1", "A")),
        200,
        answer(make_success_item("f1"), make_error_item("update", "surplus", 400)),
    ),
    (
        3,
        june_timestamp(4),
        to_ndjson(*make_index_request("f1", "C")),
        200,
        answer(make_error_item("index", "f1", 429)),
    ),
    (
        5,
        june_timestamp(4),
        to_ndjson(*make_index_request("f1", "D")),
        200,
        answer(make_error_item("index", "f1", 503)),
    ),
    (
        6,
        june_timestamp(1),
        to_ndjson(*make_index_request("f1", "E")),
        200,
        answer(make_error_item("index", "f1", 400)),
    ),
    (
        7,
        june_timestamp(5),
        to_ndjson(
            action("index", "f4"),
            json.dumps(FULL_DOCUMENT, ensure_ascii=False),
            "",
            "stray text",
        )
        + to_ndjson(
            action("delete", "f2"),
            action("index", "p1", "person"),
            {"id": "p1", "name": None},
        ),
        200,
        answer(make_success_item("f4"), action("delete", "f2", status=404)),
    ),
    (
        8,
        june_timestamp(6),
        to_ndjson(*make_index_request("f3", "Whole"), *make_index_request("f5", "Cut"))[
            :-9
        ],
        200,
        answer(make_success_item("f3"), make_success_item("f5")),
    ),
    (
        9,
        june_timestamp(6),
        to_ndjson(action("delete", "deleted")),
        None,
        answer(action("delete", "deleted", status=200)),
    ),
    (
        10,
        june_timestamp(6),
        to_ndjson(*make_index_request("f6", "X")),
        200,
        answer(make_error_item("index", "f6", 400), make_success_item("f6"))[:-8],
    ),
    (
        11,
        june_timestamp(6),
        to_ndjson(action("delete", "gone", "person")),
        502,
        "<html>Bad gateway</html>",
    ),
    (
        12,
        june_timestamp(7, "00:00"),
        "\n",
        400,
        '{"error": {"type": "parse_exception"}}',
    ),
    (13, june_timestamp(7), "", 200, ""),
    (
        14,
        june_timestamp(7),
        to_ndjson({"delete": {"_id": "f1"}}, {"index": {"_index": "movie_test"}}, {}),
        200,
        None,
    ),
    (
        15,
        june_timestamp(7),
        to_ndjson(action("index", "g1", "genre")),
        200,
        answer({"index": {"status": 500, "error": "text"}}),
    ),
    (
        16,
        june_timestamp(7),
        to_ndjson(action("delete", "x1")),
        200,
        answer(action("delete", "x1", status=200)) + " and more",
    ),
    (
        17,
        june_timestamp(7),
        to_ndjson(action("delete", "x2"), action("index", "x3"), "[1]")[:-1],
        200,
        '{"took": 3}',
    ),
    (
        18,
        june_timestamp(7),
        to_ndjson(action("delete", "x4"))[:-3],
        200,
        answer(make_error_item("delete", "x4", 429)),
    ),
    (
        19,
        june_timestamp(8),
        to_ndjson(action("index", "p1", "person"), {"id": "p1"}),
        200,
        answer(make_success_item("p1", "person")),
    ),
]


def make_search_page(total, *ids):
    return json.dumps(
        {
            "hits": {
                "total": {"value": total},
                "hits": [{"_id": hit_id, "_score": 1} for hit_id in ids],
            }
        }
    )


SEARCH_PAGES = [
    (1, 1, 0, june_timestamp(1), make_search_page(9, "f1", "early")),
    (2, 1, 0, june_timestamp(1), make_search_page(3, "f1", "f2", "f2")),
    (3, 1, 0, june_timestamp(2), make_search_page(4, "f1", "cut off", "f3")[:-12]),
    (4, 1, 15, june_timestamp(1), make_search_page(3, "deleted", None, "f1")),
    (5, 1, 30, june_timestamp(1), make_search_page(3)),
    (
        6,
        2,
        0,
        june_timestamp(3),
        json.dumps({"hits": {"hits": [{"_id": "deleted"}, {}, None, {"_id": "F1"}]}}),
    ),
    (7, 3, 0, june_timestamp(3), None),
    (
        8,
        3,
        0,
        june_timestamp(3),
        '{"error": {"type": "search_phase_execution_exception"}, "status": 503}',
    ),
    (
        9,
        3,
        15,
        june_timestamp(3),
        '{"hits": {"total": {"value": 1}, "hits": {"_id": "not in an array"}}}',
    ),
    (10, 4, 0, june_timestamp(3), make_search_page(0)),
    (11, 5, 0, june_timestamp(3), '{"hits": {"total": 1, "hits": [{"_id": "f1"}]}}'),
]

CATALOGUE = {
    schemas.FILMS: FILMS,
    schemas.PERSONS: PERSONS,
    schemas.GENRES: GENRES,
    schemas.CREDITS: CREDITS,
    schemas.GENRE_LINKS: GENRE_LINKS,
}

TABLES = CATALOGUE | {
    schemas.FILM_INDEX: FILM_INDEX,
    schemas.PERSON_INDEX: PERSON_INDEX,
    schemas.GENRE_INDEX: GENRE_INDEX,
    schemas.CHANGE_FEED: CHANGE_FEED,
    schemas.BULK_CALLS: BULK_CALLS,
    schemas.SEARCH_PAGES: SEARCH_PAGES,
    ORDERS: [(1, "O"), (2, None), (3, "F")],
    ORDER_LINES: [
        (1, 10, 1, "A"),
        (1, 9, 1, "A"),
        (1, 10, 2, "R"),
        (1, 3, 3, "N"),
        (2, 9, None, "a"),
        (4, 9, 1, "A"),
    ],
    PARTS: [(9, " bolt\u00a0"), (10, "bolt"), (3, None)],
    SUPPLIERS: [(1, " Acme"), (2, " Acme"), (3, None)],
}
