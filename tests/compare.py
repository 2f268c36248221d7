"""Helpers for collecting DataFrames and comparing them with expected results."""

from collections.abc import Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from attribution_audit.session import session_options
from attribution_audit.sources.tables import TABLE_COLUMNS, table_path
from attribution_audit.sql_definitions import definition


def _row_sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value + 0.0, 6) for value in row if isinstance(value, float)]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or the selected columns, as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order and within floating-point tolerance."""
    actual = rows(df)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, nan_ok=True) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_sql_definition(
    data_dir: str, name: str, query: str = "FROM result"
) -> list[tuple]:
    """Return the rows of a SQL definition, or of a ``query`` that references it as the CTE ``result``."""
    return (
        database(data_dir)
        .sql(f"WITH result AS ({definition(name)}) {query}")
        .fetchall()
    )


def assert_matches_sql_definition(df: DataFrame, data_dir: str, name: str) -> None:
    expected = database(data_dir).execute(definition(name))
    assert df.columns == [column[0] for column in expected.description]
    assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once the DataFrame has been collected."""
    with session_options(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()
