"""Tests for the contents of exported request files and the records that the log parsers quarantine."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from reelsync import schemas
from reelsync.operators import bulk_log, search_log
from reelsync.plans import exports
from reelsync.plans.reconcile import request_deletes_from_search
from reelsync.queries import documents_sql
from reelsync.queries.bulk import bulk_upsert_export
from reelsync.sources.quarantine import write_with_quarantine
from reelsync.sources.request_files import FileLimits, read_requests, write_requests
from reelsync.sources.tables import read_catalogue, read_table
from tests import awkward
from tests.awkward import (
    SNAPSHOT_AT,
    action,
    answer,
    june_timestamp,
    make_error_item,
    make_success_item,
)
from tests.support import as_sent, collect_records, run_sql, write_tables


def read_request_files(directory: Path) -> dict[Path, list[dict]]:
    """Return the parsed JSON lines of each part file, asserting that every file ends with a newline."""
    bodies = {file: file.read_bytes() for file in directory.rglob("part-*")}
    assert all(body.endswith(b"\n") for body in bodies.values())
    return {
        file: [json.loads(line) for line in body.split(b"\n")[:-1]]
        for file, body in bodies.items()
    }


def build_expected_documents(source_dir: str) -> dict[tuple[str, str], dict]:
    films = map(as_sent, run_sql(documents_sql.FILM_DOCUMENTS, source_dir).to_pylist())
    persons = run_sql(documents_sql.PERSON_DOCUMENTS, source_dir).to_pylist()
    genres = run_sql(documents_sql.GENRE_DOCUMENTS, source_dir).to_pylist()
    indexes = {"movie_test": films, "person": persons, "genre": genres}
    return {
        (name, document["id"]): document
        for name, documents in indexes.items()
        for document in documents
    }


def test_upsert_files_respect_action_limit_and_pair_actions_with_documents(
    spark, awkward_dir, tmp_path
):
    exports.export_upserts(
        read_catalogue(spark, awkward_dir), str(tmp_path / "out"), FileLimits(actions=3)
    )
    exported = []
    for file, lines in read_request_files(tmp_path).items():
        assert len(lines) in (2, 4, 6)
        index_name = file.parent.name.removeprefix("index_name=")
        for action, document in zip(lines[::2], lines[1::2], strict=True):
            assert action == {"index": {"_index": index_name, "_id": document["id"]}}
            exported.append(((index_name, document["id"]), document))
    assert len(exported) == len(dict(exported))
    assert dict(exported) == build_expected_documents(awkward_dir)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_upsert_export_round_trips(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    expected = build_expected_documents(source_dir)
    for row in collect_records(bulk_upsert_export(spark, source_dir)):
        document = expected.pop((row["index_name"], row["id"]))
        assert json.loads(row["action_line"]) == {
            "index": {"_index": row["index_name"], "_id": row["id"]}
        }
        assert json.loads(row["document_line"]) == document
        assert row["label"] == document.get("title", document.get("name"))
    assert not expected


def test_empty_export_writes_no_files(spark, awkward_dir, empty_dir, tmp_path):
    catalogue = read_catalogue(spark, awkward_dir)
    exports.export_upserts(read_catalogue(spark, empty_dir), str(tmp_path / "upserts"))
    exports.export_deletes(
        {schemas.FILM: catalogue.films}, catalogue, str(tmp_path / "deletes")
    )
    assert read_request_files(tmp_path) == {}


def test_files_respect_byte_limit_and_oversized_action_gets_own_file(spark, tmp_path):
    sizes = [10, 300, 5, 2_000, 90, 90, 90, 0, 450, 30] * 3
    documents = [
        ("index", "genre", f"g{i}", '{"name": "' + "я" * size + '"}')
        for i, size in enumerate(sizes)
    ]
    actions_df = spark.createDataFrame(
        documents, ["action", "index_name", "id", "document_line"]
    ).coalesce(1)
    write_requests(actions_df, str(tmp_path / "out"), FileLimits(bytes=1_000))
    files = read_request_files(tmp_path)
    assert all(
        file.stat().st_size <= 1_000 or len(lines) == 2 for file, lines in files.items()
    )
    assert len(files) < len(sizes)
    assert sorted(
        len(line["name"]) for lines in files.values() for line in lines[1::2]
    ) == sorted(sizes)


def collect_delete_requests(
    spark, source_dir: str, output_dir: Path, **options
) -> list[tuple[str, str]]:
    published_dir = exports.request_deletes(
        spark, source_dir, source_dir, str(output_dir), SNAPSHOT_AT, **options
    )
    lines = [
        line
        for lines in read_request_files(Path(published_dir)).values()
        for line in lines
    ]
    assert read_requests(spark, str(output_dir)).count() == len(lines)
    return sorted((line["delete"]["_index"], line["delete"]["_id"]) for line in lines)


def test_delete_requests_use_latest_accepted_write_and_rerun_replaces_output(
    spark, tmp_path
):
    def make_delete_item(film_id: str) -> dict:
        return action("delete", film_id, status=404)

    calls = [
        (1, SNAPSHOT_AT, "", 200, answer(make_delete_item("at the copy"))),
        (
            2,
            june_timestamp(2),
            "",
            200,
            answer(
                make_delete_item("done"),
                make_error_item("delete", "refused", 429),
                make_success_item("new"),
                make_success_item("f1"),
            ),
        ),
        (
            3,
            june_timestamp(2),
            "",
            200,
            answer(
                make_delete_item("back"),
                make_success_item("back"),
                make_success_item("tie"),
                make_success_item("new", "other index"),
            ),
        ),
        (
            4,
            june_timestamp(2),
            "",
            200,
            answer(
                make_delete_item("tie"),
                action("update", "updated"),
                make_success_item("gone", "person"),
            ),
        ),
        (5, june_timestamp(3), "", 503, answer(make_delete_item("new"))),
    ]
    index_snapshot = [
        awkward.indexed((film_id, *[None] * 6))
        for film_id in ("at the copy", "done", "refused", "f2")
    ]
    overrides = {
        schemas.BULK_CALLS: calls,
        schemas.FILM_INDEX: index_snapshot,
        schemas.PERSON_INDEX: [],
        schemas.GENRES: [],
    }
    source_dir = write_tables(tmp_path, awkward.TABLES | overrides)
    output_dir = tmp_path / "requests"

    film_deletes = [
        ("movie_test", film_id) for film_id in ("at the copy", "back", "new", "refused")
    ]
    assert collect_delete_requests(
        spark, source_dir, output_dir, write_log_dir=source_dir
    ) == [*film_deletes, ("person", "gone")]
    genre_deletes = sorted(("genre", genre_id) for genre_id, _ in awkward.GENRE_INDEX)
    search_log_deletes = [
        ("movie_test", film_id) for film_id in ("F1", "deleted", "early")
    ]
    assert collect_delete_requests(
        spark,
        source_dir,
        output_dir,
        search_log_dir=source_dir,
        allow_empty_source=True,
    ) == [*genre_deletes, *search_log_deletes]
    write_tables(source_dir, {schemas.FILM_INDEX: []})
    assert collect_delete_requests(spark, source_dir, output_dir) == []


def test_delete_requests_exclude_concurrently_indexed_film(
    spark, tmp_path, monkeypatch
):
    empty_indexes = {entity.index_copy: [] for entity in schemas.ENTITIES}
    source_dir = write_tables(tmp_path, awkward.CATALOGUE | empty_indexes)
    original_open_tables = exports.open_tables

    def open_tables_then_index_new_film(*args):
        tables = original_open_tables(*args)
        write_tables(
            source_dir,
            {schemas.FILM_INDEX: [awkward.indexed(("just added", *[None] * 6))]},
        )
        return tables

    monkeypatch.setattr(exports, "open_tables", open_tables_then_index_new_film)
    assert collect_delete_requests(spark, source_dir, tmp_path / "requests") == []


def test_hits_and_failures_are_parsed_despite_non_object_elements(spark):
    # The non-object array elements are synthetic test data.
    non_objects = [7, "text", [1, {"_id": "nested"}], None]
    page = json.dumps(
        {"hits": {"hits": [*non_objects, {"_id": "f1"}], "total": {"value": 5}}}
    )
    pages_df = spark.createDataFrame(
        [(1, 1, 0, june_timestamp(1), page)], schemas.SEARCH_PAGES.schema
    )
    hits = search_log.hits(pages_df).select("hit_no", "id", "total").collect()
    assert hits == [
        (1, None, 5),
        (2, None, 5),
        (3, None, 5),
        (4, None, 5),
        (5, "f1", 5),
    ]
    response = answer(*non_objects, {"index": 3}, make_error_item("index", "f1", 400))
    calls_df = spark.createDataFrame(
        [(1, june_timestamp(1), "", 200, response)], schemas.BULK_CALLS.schema
    )
    assert bulk_log.get_failures(calls_df).select(
        "item_no", "id", "problem"
    ).collect() == [(6, "f1", None)]


def test_export_fails_if_output_path_exists(spark, awkward_dir, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_upserts(read_catalogue(spark, awkward_dir), str(tmp_path))


def test_deletes_from_search_pages_contain_only_action_lines(
    spark, awkward_dir, tmp_path
):
    pages_df = read_table(spark, awkward_dir, schemas.SEARCH_PAGES)
    request_deletes_from_search(
        pages_df, awkward_dir, str(tmp_path), limits=FileLimits(actions=2)
    )
    files = read_request_files(tmp_path / "requests").values()
    assert max(map(len, files)) <= 2
    assert sorted((line for lines in files for line in lines), key=str) == [
        {"delete": {"_index": "movie_test", "_id": orphan_id}}
        for orphan_id in ("F1", "deleted", "early")
    ]


def test_retry_files_contain_only_retryable_latest_actions(
    spark, awkward_dir, tmp_path
):
    exports.export_retries(
        read_table(spark, awkward_dir, schemas.BULK_CALLS),
        str(tmp_path),
        FileLimits(actions=1),
    )
    requests = {
        next(iter(lines[0].values()))["_id"]: lines
        for lines in read_request_files(tmp_path / "requests").values()
    }
    assert set(requests) == {"f1", "f6", "deleted", "gone", "x1", "x2"}
    assert requests["f1"][1]["title"] == "D"
    assert requests["gone"] == [{"delete": {"_index": "person", "_id": "gone"}}]


def test_failed_and_unparseable_calls_are_quarantined(spark, awkward_dir, tmp_path):
    failures_df = bulk_log.get_failures(
        read_table(spark, awkward_dir, schemas.BULK_CALLS)
    )
    problems = dict(
        write_with_quarantine(failures_df, str(tmp_path / "out"))
        .set_aside.select("call_id", "problem")
        .collect()
    )
    failed_ids = [9, 11, 12]
    unparseable_ids = [10, 13, 14, 16, 17]
    assert problems == dict.fromkeys(failed_ids, "failed_call") | dict.fromkeys(
        unparseable_ids, "unreadable_response"
    )


def test_malformed_lines_and_actions_without_document_are_quarantined(
    spark, awkward_dir, tmp_path
):
    documents_df = bulk_log.parse_sent_film_documents(
        read_table(spark, awkward_dir, schemas.BULK_CALLS)
    )
    quarantined = {
        row.call_id: row
        for row in write_with_quarantine(
            documents_df, str(tmp_path / "out")
        ).set_aside.collect()
    }
    problems = {call_id: row.problem for call_id, row in quarantined.items()}
    assert problems == dict.fromkeys([7, 18], "broken_line") | dict.fromkeys(
        [8, 15, 17], "no_document"
    )
    assert quarantined[7].evidence == "stray text"


def test_unparseable_pages_are_quarantined_but_empty_pages_are_not(
    spark, awkward_dir, tmp_path
):
    hits_df = search_log.hits(read_table(spark, awkward_dir, schemas.SEARCH_PAGES))
    assert sorted(
        row.fetch_id
        for row in write_with_quarantine(
            hits_df, str(tmp_path / "out")
        ).set_aside.collect()
    ) == [3, 7, 8, 9]
