"""Tests that results are unchanged on the large-table code paths: non-broadcast joins, salted joins and range-partitioned windows."""

import pytest

from reelsync.operators.skew import HOT_ROWS_SETTING
from reelsync.session import temporary_settings
from tests.sql_cases import STATEMENTS, checks_in_background, get_selected_names
from tests.support import LARGE_TABLE_CONF, write_tables
from tests.tangled import RandomDataGenerator


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tangled"), RandomDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="module", params=["awkward_dir", "tangled_dir"])
def checks(request, spark):
    with (
        temporary_settings(spark, LARGE_TABLE_CONF | {HOT_ROWS_SETTING: 2}),
        checks_in_background(
            spark, get_selected_names(request), request.getfixturevalue(request.param)
        ) as futures,
    ):
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(checks, name):
    checks[name].result()
