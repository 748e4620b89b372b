"""Rebuild the event table from the raw archives, for schema changes that cannot be applied in place."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forgelake.errors import NothingToCommit
from forgelake.jobs.ingest import IngestConfig
from forgelake.jobs.store import EventStore, StoreSettings
from forgelake.operators.positions import POSITION
from forgelake.sources import archives


def rebuild_from_archives(
    spark: SparkSession,
    raw_folder: str,
    path: str,
    commit_time: str,
    settings: StoreSettings = StoreSettings(),
    ingest_config: IngestConfig = IngestConfig(),
    convert: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> EventStore:
    """Load all archives under ``raw_folder`` into a new table at ``path``, transforming the events with ``convert``.

    ``convert`` must preserve ``id``, ``type``, ``created_at`` and ``line_seq``. Any existing catalog entry with the name
    in ``settings`` serves readers until the new table is complete, and is then dropped and recreated. The archives and
    the old table's files are not modified, and nothing is replaced if the archives contain no events.
    """
    with ingest_config.events_of(
        archives.read_lines(spark, raw_folder), commit_time
    ) as (events, accepted_count):
        if not accepted_count:
            raise NothingToCommit(f"there is no event to rebuild from in {raw_folder}")
        converted = convert(events)
        store = EventStore.create(
            spark, path, settings, converted.drop("line_seq", POSITION).schema
        )
        store.upsert(converted, commit_time, arrival=["line_seq"])
    return store
