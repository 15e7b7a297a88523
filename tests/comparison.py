"""Compare a Spark result with the same result from DuckDB or from another Spark plan."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Plan small tables like large ones: disable automatic broadcast joins and partition coalescing.
CLUSTER_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        parquet_path = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_path}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = tuple(
        repr(value) for value in row if not isinstance(value, float | None)
    )
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match those of ``sql`` run in DuckDB on the folder's tables."""
    expected = connect(folder).sql(sql)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    assert actual_df.dtypes == list(
        zip(expected.columns, (_SPARK_TYPES.get(t, t) for t in duckdb_types))
    )
    assert_same_rows(actual_df, expected.fetchall())
