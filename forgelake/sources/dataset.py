"""Input tables for the built-in plans, stored in a single directory as one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.schema import (
    CHANGE_SCHEMA,
    DELIVERY_SCHEMA,
    LONG,
    TEXT,
    TIME,
    event_schema_with_leading,
    record,
)
from forgelake.session import configure
from forgelake.sources import files

# Tables with an older or newer event schema are omitted: they are read with the schema they were written with.
TABLE_SCHEMAS = {
    "stored_events": event_schema_with_leading(row_seq=LONG, commit_time=TEXT),
    "incoming_events": DELIVERY_SCHEMA,
    "event_changes": CHANGE_SCHEMA,
    "archive_lines": record(line_seq=LONG, file_name=TEXT, line=TEXT),
    "archive_files": record(file_name=TEXT, fetched_at=TIME, size_bytes=LONG),
    "erasure_requests": record(request_id=LONG, login=TEXT, requested_at=TIME),
    "delete_requests": record(id=TEXT, type=TEXT, created_at=TEXT),
    "update_requests": record(
        request_id=LONG, id=TEXT, requested_at=TIME, new_action=TEXT
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table ``name`` from the dataset in ``data_dir``."""
    reader = configure(spark).read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
