"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import datetime
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlake.crosscheck import prepend_view_ctes
from roadlake.dataset import TABLE_SCHEMAS


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a self-contained query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def select(query: str, data_dir: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB query that may use shared views such as `silver`."""
    return sorted_rows(run_duckdb_query(prepend_view_ctes(query), data_dir))


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        column.cast(_normalise_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert row == expected_row or all(map(_values_match, row, expected_row)), (
            row,
            expected_row,
        )


def utc(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def _normalise_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalise_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected
