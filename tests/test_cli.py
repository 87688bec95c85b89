"""End-to-end CLI tests, from argument parsing to stored output."""

import pytest

from reelsync import cli
from reelsync.queries import bulk_sql, documents_sql, indexes_sql, streams_sql, sync_sql
from reelsync.schemas import FILM, PERSON
from reelsync.sources.indexes import open_index
from reelsync.sources.request_files import read_requests
from reelsync.streaming.feed_tables import RebuildQueue
from reelsync.streaming.write_tables import DeadLetters
from tests import awkward
from tests.fake_search import FakeSearch
from tests.support import assert_rows_equal, collect_by_id, run_sql


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a CLI runner that replaces the DATA, INDEX, STATE and OUT placeholders with directory paths."""
    monkeypatch.setattr(cli, "create_session", lambda _name: spark)
    paths = {"DATA": awkward_dir} | {
        name: str(tmp_path / name) for name in ("INDEX", "STATE", "OUT")
    }
    return lambda command: cli.main([paths.get(arg, arg) for arg in command.split()])


@pytest.fixture
def read_index(spark, tmp_path):
    return lambda entity=FILM: open_index(spark, str(tmp_path / "INDEX"), entity).read()


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert job in capsys.readouterr().out


@pytest.mark.parametrize(
    ("lines", "statement"),
    [
        (
            [
                "sync --source DATA --index INDEX --state STATE --incremental --lookback 3"
            ],
            sync_sql.SYNC_INCREMENTAL,
        ),
        (
            ["sync --source DATA --index INDEX --state STATE --incremental --as-of now"]
            * 2,
            sync_sql.SYNC_INCREMENTAL,
        ),
        (
            ["catch-up --source DATA --index INDEX --state STATE"],
            sync_sql.SYNC_INCREMENTAL,
        ),
        (
            ["reconcile --source DATA --index INDEX --all-indexes"],
            indexes_sql.RECONCILE_DELETES,
        ),
        (
            ["restore --logs DATA --index INDEX --copied-at 2024-06-01T03:00Z"],
            indexes_sql.INDEX_RESTORE,
        ),
        (
            [
                "stream-films --logs DATA --source DATA --index INDEX --state STATE --drain"
            ],
            streams_sql.STREAM_SYNC,
        ),
        (
            [
                "backfill --source DATA --index INDEX --state STATE --target OUT",
                "repair --source DATA --index INDEX",
            ],
            documents_sql.FILM_DOCUMENTS,
        ),
    ],
    ids=[
        "sync",
        "sync with a ledger",
        "catch-up",
        "reconcile",
        "restore",
        "stream",
        "backfill and repair",
    ],
)
def test_jobs_match_reference_sql_after_take_over(
    run, read_index, awkward_dir, lines, statement
):
    run(
        "take-over --copies DATA --copied-at 2024-06-01T06:00 --index INDEX --state STATE"
    )
    for line in lines:
        run(line)
    assert_rows_equal(read_index(), run_sql(statement, awkward_dir))


def test_dimension_stream(run, read_index):
    run(
        "stream-dimensions --logs DATA --source DATA --index INDEX --state STATE --drain"
    )
    assert collect_by_id(read_index(PERSON), "name") == {"p1": "LeeAnn", "p4": "Solo"}


def test_sync_from_snapshot_maintained_by_change_feed(
    run, read_index, awkward_dir, tmp_path
):
    run("stream-snapshot --origin DATA --logs DATA --target OUT --state STATE --drain")
    run(
        "refresh --origin DATA --logs DATA --target OUT --logged-after 2030-01-01T00:00Z --rewrite"
    )
    run("sync --source OUT --index INDEX --state STATE")
    assert len(list(tmp_path.glob("OUT/snapshot-*"))) == 2
    assert_rows_equal(read_index(), run_sql(documents_sql.FILM_DOCUMENTS, awkward_dir))


def test_dead_letter_and_rebuild_queue_streams(run, spark, awkward_dir, tmp_path):
    run("monitor --monitor dead-letters --logs DATA --target OUT --drain")
    run("stream-queue --logs DATA --source DATA --target STATE --drain")
    dead_letters = DeadLetters(spark, str(tmp_path / "OUT"))
    queue = RebuildQueue(spark, str(tmp_path / "STATE"), awkward_dir)
    assert_rows_equal(
        dead_letters.read(), run_sql(streams_sql.STREAM_DEAD_LETTERS, awkward_dir)
    )
    assert_rows_equal(
        queue.read(), run_sql(streams_sql.STREAM_REBUILD_QUEUE, awkward_dir)
    )


def test_push_to_search_service(run, tmp_path, monkeypatch):
    transport = FakeSearch(tmp_path / "service")
    transport.store("movie_test", "orphan")
    monkeypatch.setattr(cli, "HttpTransport", lambda _url, _headers: transport)
    for job in ("push", "push-deletes"):
        run(f"{job} --source DATA --url unused --connections 2 --state STATE")
    assert set(transport.documents("movie_test")) == {film[0] for film in awkward.FILMS}


def test_export(run, tmp_path):
    run("export --source DATA --target OUT --actions-per-file 1")
    assert len(list(tmp_path.glob("OUT/index_name=genre/part-*"))) == len(
        awkward.GENRES
    )


@pytest.fixture
def read_deletes(spark, tmp_path):
    return lambda: read_requests(spark, str(tmp_path / "OUT")).select(
        "index_name", "id", "action_line"
    )


def test_export_deletes_from_stored_indexes(run, read_deletes, awkward_dir):
    run(
        "take-over --copies DATA --copied-at 2024-06-01T06:00 --index INDEX --state STATE"
    )
    run("export-deletes --source DATA --index INDEX --target OUT --bytes-per-file 200")
    assert_rows_equal(read_deletes(), run_sql(bulk_sql.BULK_DELETE_EXPORT, awkward_dir))


def test_request_deletes_from_index_copies_and_logs(
    run, read_deletes, awkward_dir, tmp_path, capsys
):
    base_command = "request-deletes --source DATA --copies DATA --copied-at 2024-06-01T03:00Z --target OUT"
    run(f"{base_command} --write-log DATA")
    assert capsys.readouterr().out.startswith(str(tmp_path / "OUT" / "requests-1-"))
    assert_rows_equal(read_deletes(), run_sql(bulk_sql.DELETE_REQUEST_RUN, awkward_dir))
    run(f"{base_command} --search-log DATA")
    assert set(collect_by_id(read_deletes().filter("index_name = 'movie_test'"))) == {
        "F1",
        "deleted",
        "early",
    }


def test_query(run, spark, awkward_dir, tmp_path):
    run("query --name film_wide --data DATA --target OUT")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "OUT")),
        run_sql(documents_sql.FILM_WIDE, awkward_dir),
    )
