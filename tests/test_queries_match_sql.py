"""Tests that each query with a reference SQL implementation returns the same rows as that SQL."""

import pytest

from minutebook.queries import all_queries, sql
from tests.support.compare import assert_rows, run_reference_sql
from tests.support.side_by_side import run_selected_queries


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, tables):
    with run_selected_queries(request, spark, tables) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(sql.names() & set(all_queries())))
def test_query_matches_reference_sql(outcomes, tables, awkward_dir, name):
    expected = run_reference_sql(name, tables)
    assert (
        expected or tables != awkward_dir
    ), "the awkward tables should give every query rows"
    assert_rows(outcomes[name].result(), expected)
