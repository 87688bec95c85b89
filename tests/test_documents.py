"""Tests for film documents against hand-computed values, and for their JSON serialisation."""

import json

import pytest

from reelsync.operators.documents import build_documents_from_wide_rows
from reelsync.operators.fold import Relation, denormalize
from reelsync.operators.links import Links
from reelsync.queries import documents
from tests import awkward
from tests.awkward import members
from tests.support import as_sent, assert_rows_equal, collect_by_id, write_tables


@pytest.fixture(scope="module")
def films(spark, awkward_dir):
    return collect_by_id(documents.film_documents(spark, awkward_dir))


def test_matches_roles_exactly_and_deduplicates_links(films):
    assert (
        films["f1"]["actors"] == films["f1"]["directors"] == members(("p1", "Ann Lee"))
    )
    assert films["f1"]["writers"] == members(("p2", "Bob Ray"))
    assert films["f1"]["genre"] == members(("g1", "Drama"))


def test_deduplicates_names_keeping_smallest_id_and_sorts_by_code_point(films):
    assert films["f4"]["actors"] == members(
        ("p15", ""),
        ("p2", "Bob Ray"),
        ("p8", "\N{ZERO WIDTH SPACE}Bob Ray"),
        ("p10", "Ａ Wide"),
        ("p9", "𝐀 Beyond"),
    )
    assert films["f4"]["actors_names"] == [
        actor["name"] for actor in films["f4"]["actors"]
    ]


def test_names_are_not_deduplicated_across_roles(films):
    assert films["f4"]["writers"] == members(("p3", "Bob Ray"))


def test_genres_are_not_deduplicated_by_name(films):
    assert films["f4"]["genre"] == members(("g5", ""), ("g1", "Drama"), ("g4", "Drama"))


@pytest.mark.parametrize("film_id", ["f3", "f6"])
def test_lists_are_empty_not_null(films, film_id):
    assert [value for value in films[film_id].values() if isinstance(value, list)] == [
        []
    ] * 7


def test_row_order_does_not_matter(spark, awkward_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path, {table: rows[::-1] for table, rows in awkward.CATALOGUE.items()}
    )
    assert_rows_equal(
        documents.film_documents(spark, reversed_dir),
        documents.film_documents(spark, awkward_dir),
    )


def test_documents_built_from_wide_table_match_film_documents(spark, awkward_dir):
    documents_df = build_documents_from_wide_rows(
        documents.film_wide(spark, awkward_dir)
    )
    assert_rows_equal(documents_df, documents.film_documents(spark, awkward_dir))


def test_denormalize_supports_custom_key_and_mixed_id_types(spark):
    books = spark.createDataFrame([(1, "A"), (2, "B")], "isbn INT, title STRING")
    link_schema = "book INT, who INT, tag STRING, job STRING"
    links = spark.createDataFrame(
        [(1, 10, "x", "author"), (1, 9, "x", "author")], link_schema
    )
    people = spark.createDataFrame([(9, "Kim"), (10, "Kim")], "id INT, name STRING")
    tags = spark.createDataFrame([("x", "New")], "id STRING, name STRING")
    relations = [
        Relation(
            Links.of(links, "book", "who", "job"),
            people,
            {"authors": "author"},
            merge_namesakes=True,
        ),
        Relation(Links.of(links, "book", "tag"), tags, "tags"),
    ]
    actual = sorted(denormalize(books, relations, "isbn").collect())
    assert actual == [(1, "A", [(9, "Kim")], [("x", "New")]), (2, "B", [], [])]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_document_json_round_trip(request, spark, tables):
    folder = request.getfixturevalue(tables)
    expected = {
        key: as_sent(film)
        for key, film in collect_by_id(documents.film_documents(spark, folder)).items()
    }
    rows = collect_by_id(documents.document_json(spark, folder))
    assert {key: json.loads(row["document"]) for key, row in rows.items()} == expected
    for key, row in rows.items():
        assert "\n" not in row.pop("document")
        assert row.items() <= expected[key].items()
