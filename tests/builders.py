"""Builders for small test inputs. All events, users and repositories in the tests are synthetic."""

import gzip
import json
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.schema import LONG, TEXT, record

# The subset of the event schema needed to test key-based changes.
SLIM_SCHEMA = record(
    id=TEXT,
    type=TEXT,
    created_at=TEXT,
    actor=record(login=TEXT),
    payload=record(action=TEXT, number=LONG),
)


def at(hour: int, day: int = 3) -> str:
    """Return a ``created_at`` timestamp in March 2025."""
    return f"2025-03-{day:02}T{hour:02}:00:00Z"


def stamp(day: int) -> str:
    """Return the commit timestamp for the start of ``day`` in April 2025."""
    return f"202504{day:02}000000000"


def event(
    key: str | None,
    kind: str | None = "PushEvent",
    time: str | None = at(10),
    login="ann",
    **fields,
) -> dict:
    """Build an event record as a dictionary."""
    return {
        "id": key,
        "type": kind,
        "created_at": time,
        "actor": {"login": login},
        **fields,
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = SLIM_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with ``schema``. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_string_df(
    spark: SparkSession, column: str, values: Iterable[str | None]
) -> DataFrame:
    """Create a DataFrame with a single string column."""
    return make_df(
        spark, [{column: value} for value in values], record(**{column: TEXT})
    )


def count_rows(df: DataFrame, *columns) -> Counter:
    """Count occurrences of each row, keyed by a tuple of ``columns``, or by the scalar value for a single column."""
    rows = df.select(*columns or "*").collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def write_archive(output_dir: Path, filename: str, lines: Iterable[dict | str]) -> None:
    """Write a gzipped JSON Lines archive in the feed's format. Dicts are serialized; strings are written verbatim."""
    output_dir.mkdir(exist_ok=True)
    text = "".join(
        (line if isinstance(line, str) else json.dumps(line)) + "\n" for line in lines
    )
    (output_dir / filename).write_bytes(gzip.compress(text.encode()))


def parquet_files(table_path: str, partition: str = "") -> set[Path]:
    """Return the Parquet files in a table or one of its partitions."""
    return set((Path(table_path) / partition).rglob("*.parquet"))
