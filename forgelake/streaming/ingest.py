"""Incremental ingestion: upsert unprocessed archives in size-limited micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from forgelake.errors import NothingToCommit
from forgelake.jobs.ingest import IngestConfig
from forgelake.jobs.store import EventStore
from forgelake.sources import archives
from forgelake.streaming.runner import MAX_BATCH_BYTES, StreamRun


@dataclass
class IngestProgress:
    """The ``commits`` made by a run and the number of schema-valid lines they loaded."""

    commits: list[str] = field(default_factory=list)
    loaded_lines: int = 0


def ingest_new(
    store: EventStore,
    raw_dir: str,
    run: StreamRun,
    config: IngestConfig = IngestConfig(),
    max_batch_bytes: int = MAX_BATCH_BYTES,
    after_commit: Callable[[str], None] = lambda commit_time: None,
) -> IngestProgress:
    """Ingest new archives under ``raw_dir``, one commit per batch. Raise ``NothingToCommit`` if no event is loaded.

    Each batch id is recorded in the same step that completes its commit, so replayed batches are skipped and partially
    failed ones are retried with their original commit time. Rows keep their ``feed_position`` to break ties between
    equal versions, so the result is independent of file processing order. Files are tracked by path: a corrected
    archive needs a new path or a batch load. ``after_commit`` runs after each commit, before the next one can
    overwrite its rows.
    """
    progress = IngestProgress()

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        store.table.refresh()
        last_batch_ids = store.table.properties.get("consumed_batches", {})
        if batch_id <= last_batch_ids.get(query_id, -1):
            return
        lines = archives.add_line_seq(batch_df, raw_dir)
        commit_metadata = {"consumed_batches": {**last_batch_ids, query_id: batch_id}}
        with config.events_of(lines, f"{query_id}-{batch_id}") as (
            events,
            accepted_count,
        ):
            if accepted_count:
                commit_time = store.unfinished(
                    "upsert", commit_metadata
                ) or store.next_stamp(datetime.now(UTC))
                store.upsert(
                    events.select("*", "line_seq.feed_position"),
                    commit_time,
                    arrival=["line_seq"],
                    version=["created_at", "feed_position"],
                    notes=commit_metadata,
                )
                progress.commits.append(commit_time)
                progress.loaded_lines += accepted_count
                after_commit(commit_time)

    run.consume(
        archives.stream_lines(store.spark, raw_dir, max_batch_bytes), ingest_batch
    )
    if not progress.commits:
        raise NothingToCommit(f"no new event has arrived in {raw_dir}")
    return progress
