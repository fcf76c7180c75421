"""Helpers for comparing results regardless of row order and within a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tilth.sources.schemas import INPUT_SCHEMAS
from tilth.statements import expand_subqueries


def run_reference_sql(query: str, data_dir: str):
    """Run a query in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                conn.sql(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
                )
        return conn.sql(query).to_arrow_table()


def select(query_body: str, data_dir: str) -> list[tuple]:
    """Run ``SELECT <query_body>``, which may reference the shared subqueries, and return its rows."""
    return _arrow_to_tuples(
        run_reference_sql(expand_subqueries(f"SELECT {query_body}"), data_dir)
    )


def assert_matches_reference_sql(
    result_df: DataFrame, query: str, data_dir: str
) -> int:
    """Assert that column names, types and rows match the reference query, and return the row count."""
    actual = result_df.toArrow()
    expected = run_reference_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))
    return actual.num_rows


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists of tuples have the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:8]} vs {expected[:8]}"
    for row, expected_row in zip(actual, expected):
        is_match = row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        )
        assert is_match, f"{row} != {expected_row}"


def collect_tuples(rows) -> list[tuple]:
    """Collect a DataFrame or an iterable of rows as plain tuples."""
    return (
        _arrow_to_tuples(rows.toArrow())
        if isinstance(rows, DataFrame)
        else [tuple(row) for row in rows]
    )


def _arrow_to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    return (
        repr(non_floats),
        [value is None for value in row],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
