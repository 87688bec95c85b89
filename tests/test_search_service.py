"""Tests for the search service jobs, using fake transports. No test opens a network connection."""

import json
from dataclasses import replace
from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from reelsync.plans import remote
from reelsync.queries.documents_sql import FILM_DOCUMENTS
from reelsync.sources import search_service
from reelsync.sources.keyed_table import KeyedTable
from reelsync.sources.mark_store import MarkStore
from reelsync.sources.search_service import (
    HttpTransport,
    SearchService,
    SearchServiceError,
)
from tests import awkward
from tests.fake_search import FakeSearch
from tests.support import Stop, as_sent, collect_by_id, run_sql, stopping


@pytest.fixture
def fake(tmp_path) -> FakeSearch:
    return FakeSearch(tmp_path / "service")


@pytest.fixture
def state(tmp_path) -> str:
    return str(tmp_path / "state")


def make_search_service(transport, **limits) -> SearchService:
    return SearchService(
        transport,
        connections=2,
        page_size=3,
        attempts=3,
        first_pause_seconds=0,
        **limits,
    )


def test_push_sends_all_documents_within_request_limits(
    spark, awkward_dir, fake, state
):
    remote.push_documents(
        spark,
        awkward_dir,
        make_search_service(fake, actions_per_request=4, bytes_per_request=600),
        state,
    )
    films = run_sql(FILM_DOCUMENTS, awkward_dir).to_pylist()
    assert fake.documents("movie_test") == {film["id"]: as_sent(film) for film in films}
    assert len(fake.documents("person")) == len(awkward.PERSONS)
    assert fake.documents("genre")["g3"] == {"id": "g3", "name": None}
    for request in fake.requests():
        num_actions = request.count(b"\n") // 2
        assert 1 <= num_actions <= 4 and (len(request) <= 600 or num_actions == 1)


def test_rejects_are_saved_before_watermarks_and_retried(
    spark, awkward_dir, fake, state
):
    rejecting_service = make_search_service(replace(fake, refused_ids=("f7", "p2")))
    with stopping(KeyedTable, "replace"), pytest.raises(Stop):
        remote.push_documents(spark, awkward_dir, rejecting_service, state)
    assert MarkStore(spark, state).load() == {}

    remote.push_documents(spark, awkward_dir, rejecting_service, state)
    assert collect_by_id(remote.open_rejects(spark, state).read(), "error_type") == {
        "f7": "busy",
        "p2": "busy",
    }

    sent = collect_by_id(
        remote.push_documents(
            spark, awkward_dir, make_search_service(fake), state, incremental=True
        )
    )
    assert {"f7", "p2"} <= set(sent) and "f1" not in sent
    assert remote.open_rejects(spark, state).read().isEmpty()


# The invalid responses are synthetic test data.
@pytest.mark.parametrize(
    "answer", [(503, "busy"), (400, "{}"), (200, "<html>"), (200, '{"items": []}')]
)
def test_bad_response_fails_run_without_advancing_watermarks(
    spark, awkward_dir, fake, state, answer
):
    with pytest.raises(Exception, match="failed with status|don't answer every action"):
        remote.push_documents(
            spark,
            awkward_dir,
            make_search_service(replace(fake, bulk_answer=answer)),
            state,
        )
    assert MarkStore(spark, state).load() == {}


def test_empty_catalogue_sends_no_upserts_or_deletes(spark, empty_dir, fake, state):
    fake.store("movie_test", "f1")
    remote.push_documents(spark, empty_dir, make_search_service(fake), state)
    remote.push_deletes(spark, empty_dir, make_search_service(fake), state)
    assert fake.requests() == []


def test_push_deletes_scans_all_pages_and_removes_only_orphans(
    spark, awkward_dir, fake, state
):
    for film_id in ["f1", "f2", *(f"orphan{i}" for i in range(20))]:
        fake.store("movie_test", film_id)
    fake.store("person", "gone")
    assert (
        remote.push_deletes(
            spark, awkward_dir, make_search_service(fake), state
        ).count()
        == 21
    )
    assert set(fake.documents("movie_test")) == {"f1", "f2"}
    assert fake.documents("person") == {}


def test_rejected_deletes_are_saved_before_watermarks_and_retained_until_retry_succeeds(
    spark, awkward_dir, fake, state
):
    def read_rejects() -> dict:
        return collect_by_id(remote.open_rejects(spark, state).read(), "action")

    fake.store("movie_test", "orphan")
    with stopping(MarkStore, "save"), pytest.raises(Stop):
        remote.sync_service(
            spark,
            awkward_dir,
            make_search_service(replace(fake, refused_ids=("orphan", "f7"))),
            state,
        )
    assert read_rejects() == {"orphan": "delete", "f7": "index"}
    remote.push_deletes(spark, awkward_dir, make_search_service(fake), state)
    assert read_rejects() == {"f7": "index"}


def make_scripted_transport(*responses):
    """Build a transport that returns the given responses in order, raising any that are exceptions."""
    pending = list(responses)

    def transport(method, path, body, content_type):
        response = (200, "{}") if method == "DELETE" else pending.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    return transport


def page(total: int, *ids: str, **fields) -> tuple[int, str]:
    return 200, json.dumps(
        json.loads(awkward.make_search_page(total, *ids))
        | {"_scroll_id": "next", **fields}
    )


def scan(spark, transport) -> list[str]:
    return list(
        collect_by_id(
            replace(make_search_service(transport), connections=1).scan_ids(
                spark, "movie_test"
            )
        )
    )


def test_transient_failures_are_retried(spark):
    assert scan(
        spark,
        make_scripted_transport(
            ConnectionResetError(), (429, ""), page(1, "f1"), (502, ""), page(1)
        ),
    ) == ["f1"]


@pytest.mark.parametrize(
    "answers",
    [
        (page(2, "f1"), page(2)),
        (page(1, "f1", timed_out=True),),
        (page(1, "f1", _shards={"failed": 1}),),
    ],
    ids=["short", "timed out", "shard failed"],
)
def test_partial_scan_fails(spark, answers):
    with pytest.raises(Exception, match=SearchServiceError.__name__):
        scan(spark, make_scripted_transport(*answers))


def test_http_transport_builds_request_and_returns_any_status(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if request.method == "DELETE":
            raise HTTPError(request.full_url, 429, "busy", {}, BytesIO(b"later"))
        return addinfourl(BytesIO("да".encode()), {}, request.full_url, 200)

    monkeypatch.setattr(search_service, "urlopen", fake_urlopen)
    # The URL and API key are dummy values.
    transport = HttpTransport(
        "https://search.invalid/base/", {"Authorization": "ApiKey made-up"}
    )
    assert transport("POST", "_bulk", b"x\n", "application/x-ndjson") == (200, "да")
    assert transport("DELETE", "_search/scroll", b"{}", "application/json") == (
        429,
        "later",
    )
    assert (sent_requests[0].full_url, sent_requests[0].data) == (
        "https://search.invalid/base/_bulk",
        b"x\n",
    )
    assert sent_requests[0].headers == {
        "Authorization": "ApiKey made-up",
        "Content-type": "application/x-ndjson",
    }
    assert "made-up" not in repr(transport)
