"""Test that every query succeeds on empty input, with no Python workers or cross joins planned."""

import re

import pytest

from minutebook.queries import all_queries
from tests.support.awkward_tables import write_tables
from tests.support.side_by_side import run_selected_queries

# Expected row counts for queries that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "overview": 1,
    "analyze_batches": 1,
    "analyze_scope": 1,
    "collect_and_analyze": 1,
    "export_reports": 1,
    "adhoc_sql": 4,
    "read_repo_list": 2,
    "ingest_counts": 3,
    "collect_daily_backfill": 36,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    write_tables(tables_dir)
    with run_selected_queries(request, spark, str(tables_dir)) as futures:
        yield futures


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(outcomes, name):
    result = outcomes[name].result()
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", result.plan)
    assert len(result.rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
