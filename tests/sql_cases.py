"""Helpers for checking queries against their reference SQL statements."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import SparkSession

from reelsync.queries.listing import discover_queries
from tests.support import assert_rows_equal, run_sql

QUERIES = discover_queries()


def _load_statement(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


STATEMENTS = {
    name: statement for name in QUERIES if (statement := _load_statement(name))
}


def check_against_sql(spark: SparkSession, name: str, folder: str) -> None:
    assert_rows_equal(QUERIES[name](spark, folder), run_sql(STATEMENTS[name], folder))


@contextmanager
def checks_in_background(
    spark: SparkSession, names: Iterable[str], folder: str
) -> Iterator[dict[str, Future]]:
    """Run the checks concurrently, since a single small query leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {
            name: pool.submit(check_against_sql, spark, name, folder) for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_names(request) -> list[str]:
    """Return the distinct `name` parameters of the module's selected tests that use the requesting fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(
        dict.fromkeys(
            item.callspec.params["name"]
            for item in dependent_tests
            if item.module is request.module
        )
    )
