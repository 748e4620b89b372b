"""Add previously ignored fields to the schema and backfill them from the raw archives."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from forgelake.jobs.store import EventStore
from forgelake.operators.parsing import get_accepted_events, parse_lines
from forgelake.schema import with_fields
from forgelake.sources.table import WriteImpact


def add_and_backfill_fields(
    store: EventStore,
    lines: DataFrame,
    fields: Mapping[str, DataType],
    commit_time: str,
) -> WriteImpact:
    """Add ``fields``, keyed by dotted path, to the table schema and backfill them from raw ``lines`` in one commit.

    Only lines that conform to the evolved schema are used. Partitions with no values to backfill are not rewritten,
    so the job is idempotent, even when rerun with a different ``commit_time``.
    """
    schema = with_fields(store.event_schema, fields)
    store.evolve(schema)
    source_events = get_accepted_events(parse_lines(lines, schema), "line_seq")
    return store.fill(source_events, list(fields), commit_time, arrival=["line_seq"])
