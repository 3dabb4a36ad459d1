"""Compare query results, ignoring row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stopreach.definitions import definition
from tests.support.builders import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    return _arrow_to_tuples(df.toArrow())


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows. Doubles are compared to about nine significant digits."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        df.columns == expected.column_names
    ), f"got {df.columns}, expected {expected.column_names}"
    assert_rows_equal(df, _arrow_to_tuples(expected))


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    assert_matches_sql(df, definition(name), data_dir)


def run_sql(sql: str, data_dir: str):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_file_row_counts(directory: Path) -> dict[Path, int]:
    """Return the row count of each Parquet file under a directory."""
    return {
        file: pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet")
    }


def count_rows_added(directory: Path, snapshot: dict[Path, int]) -> int:
    """Count the rows in files added under the directory since ``get_file_row_counts`` returned ``snapshot``."""
    return sum(
        n_rows
        for file, n_rows in get_file_row_counts(directory).items()
        if file not in snapshot
    )


def _arrow_to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that floating-point error does not reorder rows."""
    exact_values = tuple(
        _to_canonical_string(value)
        for value in row
        if value is not None and not isinstance(value, float)
    )
    return exact_values, tuple(
        round(value, 7) for value in row if isinstance(value, float)
    )


def _to_canonical_string(value) -> str:
    return str(value.timestamp() if isinstance(value, datetime) else value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
