"""Helpers for comparing Spark results with DuckDB queries on the same dataset."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def dataset_path(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _connect(data_dir: str):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run ``query`` in DuckDB and return its rows."""
    return _connect(data_dir).sql(query).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as ``query``, ignoring row order."""
    columns = sql_rows(data_dir, f"DESCRIBE {query}")
    assert result_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in columns
    ]
    actual = sorted(
        (tuple(map(_to_utc, row)) for row in result_df.collect()), key=_sort_key
    )
    expected = sorted(sql_rows(data_dir, query), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_utc(value):
    """Convert timestamps to naive UTC, since Spark returns them in local time and DuckDB in UTC."""
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
