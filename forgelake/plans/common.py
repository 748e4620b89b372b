"""Shared plan utilities: the default run time, scratch tables and column selections."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelake.functions.times import format_commit_time
from forgelake.jobs.changelog import ChangeLog
from forgelake.jobs.store import EventStore, StoreSettings
from forgelake.sources import archives, catalog, files
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch
from forgelake.streaming.runner import MAX_BATCH_BYTES

# Default run time: the nightly run after the sample dataset's last delivery.
NOW = datetime(2025, 3, 30, 0, 30, tzinfo=UTC)
COMMIT = format_commit_time(NOW)

# Default partition columns for a plan's table, regardless of table size.
Layout = Sequence[str]
BY_TYPE: Layout = ("type",)

_COLUMN_ALIASES = {
    "actor_login": "actor.login",
    "repo_name": "repo.name",
    "action": "payload.action",
    "issue_title": "payload.issue.title",
}
EVENT_SUMMARY_COLUMNS = (
    "id",
    "type",
    "created_at",
    "actor_login",
    "repo_name",
    "action",
)
CHANGE_SUMMARY_COLUMNS = ("change_seq", "commit_time", "op", "id", "type", "created_at")


def select_columns(events: DataFrame, *names: str) -> DataFrame:
    """Select the named columns from ``events``, resolving aliases for common nested fields."""
    return events.select(
        *[col(_COLUMN_ALIASES.get(name, name)).alias(name) for name in names]
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused scratch path that remains valid until the application ends."""
    return Scratch(spark).path(name)


def create_populated_store(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = BY_TYPE,
    table: str = "stored_events",
    **settings,
) -> EventStore:
    """Create a scratch event store from a dataset table, with standard history tracking and maintenance.

    Plans use an independent clock, so new commit timestamps may be older than those of the existing rows.
    """
    path = new_scratch_path(spark, "events")
    return EventStore.save(
        load(spark, data_dir, table),
        path,
        StoreSettings(layout, **settings),
        same_clock=False,
    )


def create_empty_store(
    spark: SparkSession, layout: Layout = BY_TYPE, **settings
) -> EventStore:
    """Create an empty scratch event store with standard history tracking and maintenance."""
    return EventStore.create(
        spark, new_scratch_path(spark, "events"), StoreSettings(layout, **settings)
    )


def create_scratch_change_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    """Copy the dataset's change log to scratch space."""
    return ChangeLog.save(
        load(spark, data_dir, "event_changes"), new_scratch_path(spark, "changes")
    )


def write_scratch_archives(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset's raw lines to a scratch directory as hourly gzip archives and return its path."""
    archive_dir = new_scratch_path(spark, "raw")
    archives.append_lines(load(spark, data_dir, "archive_lines"), archive_dir)
    return archive_dir


@contextmanager
def working_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop its catalog entry on exit."""
    name = f"events_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        catalog.unregister(spark, name)


def choose_batch_bytes(
    spark: SparkSession, source_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> int:
    """Choose a batch size, up to ``max_batch_bytes``, that splits ``source_dir`` so a run can stop between batches."""
    return min(max_batch_bytes, max(1, files.total_bytes(spark, source_dir) * 2 // 5))
