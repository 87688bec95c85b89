"""Tests that each query with a reference SQL statement matches it on edge-case, sample and empty tables."""

import pytest

from tests.sql_cases import STATEMENTS, checks_in_background, get_selected_names


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def checks(request, spark):
    with checks_in_background(
        spark, get_selected_names(request), request.getfixturevalue(request.param)
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(checks, name):
    checks[name].result()
