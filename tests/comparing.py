"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from mailgauge.plans.sql import with_shared_ctes
from mailgauge.schemas import TABLE_SCHEMAS

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"threads": 1})
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared CTEs."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def fetch_sql_df(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(sql)).df()


def _row_sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def rows_of(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = zip(*[column.to_pylist() for column in result.toArrow().columns])
    return sorted(map(tuple, result), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(
                _values_match(*pair, tolerance)
                for pair in zip(actual_row, expected_row)
            )
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as ``sql`` run in DuckDB on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = [
            (name, SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, duckdb_types)
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"got {result_df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(result_df, relation.fetchall())


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each file under a directory, to detect whether a run rewrote it."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if path.is_file()
    }
