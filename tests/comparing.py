"""Compare Spark results with DuckDB's, and collect them as plain Python values."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lateflow.plans.results import to_utc_timestamp_ntz
from lateflow.sources.datasets import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the dataset's inputs as views."""
    with duckdb.connect() as connection:
        for name in (*SCHEMAS, "legacy_orders"):
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a canonical order, with timestamps as naive UTC datetimes."""
    table = data if isinstance(data, pa.Table) else to_utc_timestamp_ntz(data).toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_row_sort_key)


def records(df: DataFrame) -> list[dict]:
    """Return the rows as dictionaries in a canonical order."""
    return [dict(zip(df.columns, values)) for values in to_sorted_tuples(df)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
        for value in row
    ]
    return exact_key, [round(value, 4) for value in row if isinstance(value, float)]
