"""Helpers for comparing Spark results with expected rows and running reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from minutebook.queries import sql
from minutebook.schemas import JOB_ROWS
from minutebook.sources.tables import TABLE_SCHEMAS, table_path


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving order and converting timestamps to naive UTC."""
    return [
        dict(zip(df.columns, map(_normalize_value, row), strict=True))
        for row in df.collect()
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, in row order and with naive UTC timestamps."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(map(_normalize_value, row)) for row in selected_df.collect()]


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def assert_rows(df: DataFrame, expected: Iterable[tuple | dict]) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
        expected = [tuple(row.values()) for row in expected]
    got = sorted(rows(df), key=_sort_key)
    wanted = sorted(expected, key=_sort_key)
    assert len(got) == len(
        wanted
    ), f"{len(got)} rows, expected {len(wanted)}: {got[:10]}"
    for actual_row, expected_row in zip(got, wanted, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_reference_sql(query_name: str, source: str | list[dict]) -> list[dict]:
    """Run a reference query in DuckDB against a directory of tables or a list of raw job rows."""
    with duckdb.connect() as connection:
        if isinstance(source, str):
            for table in TABLE_SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{table_path(source, table)}'"
                )
        else:
            connection.register(
                "job_rows", pa.Table.from_pylist(source, to_arrow_schema(JOB_ROWS))
            )
        cursor = connection.execute(sql.statement(query_name))
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row, strict=True)) for row in cursor.fetchall()]
