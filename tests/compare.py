"""Helpers for comparing DataFrames with DuckDB results computed from the same data directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quotebars.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run `query` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that both lists contain the same rows, including duplicates. Floats are compared with a tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert equal column names, types and rows."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {_column_types(actual)}, wanted {_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected), ordered)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that `df` matches the result of `query`, and return the row count."""
    actual = df.toArrow()
    assert_same_table(actual, run_sql(query, data_dir))
    return len(actual)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        str(value) if value is not None else "\0"
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
