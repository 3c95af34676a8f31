"""Helpers for comparing a DataFrame's schema and rows with the result of a DuckDB query."""

import math
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.rows import FEEDS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@dataclass
class Result:
    columns: list[tuple[str, str]]
    rows: list[tuple]

    def records(self) -> list[dict]:
        return [dict(zip(dict(self.columns), row)) for row in self.rows]


def parametrize_queries(*queries, on=("sample_source", "odd_source")):
    """Parametrize a test over each `query` and `data` folder, for use with the `result` fixture."""
    cases = [(query, data) for query in queries for data in on]
    return pytest.mark.parametrize(("query", "data"), cases, indirect=["data"])


def collect(df: DataFrame) -> Result:
    return Result(df.dtypes, [tuple(row) for row in df.collect()])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan once an action has run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(source: str, sql: str) -> Result:
    """Run `sql` in DuckDB with the Parquet tables in `source` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in (
            name for feed in FEEDS for name in (feed.staging_table, feed.lines_table)
        ):
            path = Path(source, f"{table}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(table)
        relation = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in relation.types]
        columns = list(
            zip(relation.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes))
        )
        return Result(columns, relation.fetchall())


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_same(actual: Result, expected: Result) -> None:
    """Assert that results are equal within floating-point tolerance, ignoring row order."""
    assert actual.columns == expected.columns, f"{actual.columns} != {expected.columns}"
    for actual_row, expected_row in zip(
        _sort_rows(actual.rows), _sort_rows(expected.rows)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual.rows) == len(
        expected.rows
    ), f"{len(actual.rows)} != {len(expected.rows)}"


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    assert_same(collect(df), run_sql(source, sql))
