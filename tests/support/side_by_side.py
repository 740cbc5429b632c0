"""Run small queries concurrently, since single-threaded planning dominates their runtime."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import Row, SparkSession

from minutebook.queries import all_queries


class CollectedResult(NamedTuple):
    columns: list[str]
    rows: list[Row]
    plan: str

    def collect(self) -> list[Row]:
        return self.rows


@contextmanager
def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the queries used by the module's selected tests, each in its own Spark session."""
    queries = all_queries()

    def run_query(name: str) -> CollectedResult:
        result_df = queries[name](spark.newSession(), data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return CollectedResult(result_df.columns, result_df.collect(), plan)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {name: pool.submit(run_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)
