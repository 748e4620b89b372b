"""Backfill hourly archives in size-bounded commits, running quality checks after each commit."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, inline, lit, struct

from forgelake.errors import NothingToCommit, NoUsableArchive, QualityGateFailed
from forgelake.functions.times import parse_commit_time, epoch_hour
from forgelake.jobs.ingest import IngestConfig
from forgelake.jobs.store import EventStore
from forgelake.operators import landing, quality
from forgelake.operators.commits import get_commit_rows
from forgelake.sources import archives

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchConfig:
    """Size limits for batching archives.

    An archive is considered complete if it has at least ``min_bytes``. Each batch holds as many archives as fit in
    ``max_bytes``, and always at least one.
    """

    max_bytes: int = 1024**3
    min_bytes: int = landing.LoadWindow.min_bytes

    def batches(self, attempts: DataFrame) -> list[list[str]]:
        """Group the names of complete archives into batches, oldest first. Collects one row per hour to the driver."""
        audit_df = landing.audit_backlog(attempts, self.min_bytes)
        audit_rows = sorted(
            audit_df.select(
                epoch_hour("hour_start").alias("hour"), *audit_df.columns[1:]
            ).collect()
        )
        for previous, current in pairwise(audit_rows):
            if gap := current.hour - previous.hour - 1:
                log.warning(
                    "%d archives between %s and %s are missing",
                    gap,
                    previous.file_name,
                    current.file_name,
                )
        batches, remaining_bytes = [], 0
        for row in audit_rows:
            if row.status != landing.OK:
                log.warning(
                    "archive %s is %s and is left out",
                    row.file_name,
                    row.status.replace("_", " "),
                )
                continue
            if not batches or row.size_bytes > remaining_bytes:
                batches.append([])
                remaining_bytes = self.max_bytes
            batches[-1].append(row.file_name)
            remaining_bytes -= row.size_bytes
        if not batches:
            raise NoUsableArchive(
                f"none of the {len(audit_rows)} archives of the backlog is usable"
            )
        return batches


@dataclass(frozen=True)
class BatchResult:
    """The result of one batch, including the table's row count after it and its five quality ``checks``."""

    batch_no: int
    commit_time: str
    files: int
    loaded_lines: int
    table_rows: int
    checks: list[Row]
    failure: QualityGateFailed | None

    def measures(self) -> Column:
        """Return the batch metrics as a struct that forms one row of :meth:`BacklogRun.summary`."""
        checks = {check.check_name: check for check in self.checks}
        counts = {"files": self.files, "table_rows": self.table_rows}
        counts |= {
            metric: checks[name].observed
            for name, metric in quality.CHECK_METRICS.items()
        }
        return struct(
            lit(self.batch_no).alias("batch_no"),
            *[lit(count).cast("long").alias(name) for name, count in counts.items()],
            lit(checks["freshness"].passed).alias("fresh"),
        )


@dataclass(frozen=True)
class BacklogRun:
    """The result of a backfill. Failed quality checks do not roll back its commits."""

    store: EventStore
    batches: list[BatchResult]

    def summary(self) -> DataFrame:
        """Return ``files``, post-batch ``table_rows``, quality metrics and the ``fresh`` flag per ``batch_no``."""
        batch_metrics = array(*[batch.measures() for batch in self.batches])
        return self.store.spark.range(1, numPartitions=1).select(inline(batch_metrics))

    def certify(self) -> None:
        """Raise :class:`QualityGateFailed` if any batch failed a quality check."""
        if failed := [batch for batch in self.batches if batch.failure]:
            first = failed[0]
            message = f"{len(failed)} of {len(self.batches)} batches failed, first {first.commit_time}: {first.failure}"
            raise QualityGateFailed(first.failure.check, message, first.checks)


def run_backlog(
    store: EventStore,
    attempts: DataFrame,
    lines: DataFrame,
    staging_path: str,
    now: datetime,
    batch_config: BatchConfig = BatchConfig(),
    ingest_config: IngestConfig = IngestConfig(),
    gate: quality.QualityGate = quality.QualityGate(),
) -> BacklogRun:
    """Stage the complete archives in the fetch ``attempts``, then upsert and validate their ``lines`` in batches.

    A failed check does not stop later batches, and a batch that writes nothing fails the volume check. A run that loads
    nothing raises :class:`NothingToCommit`. After a failed write, repeating the call resumes from that batch and
    reports only on that batch and later ones.
    """
    batches = batch_config.batches(attempts)
    usable_files = [name for names in batches for name in names]
    folder = archives.stage_lines(
        lines.where(col("file_name").isin(usable_files)), staging_path
    )
    start_batch_no, commit_time = _find_resume_point(store, batches) or (
        1,
        store.next_stamp(now),
    )
    results = []
    for batch_no, names in enumerate(
        batches[start_batch_no - 1 :], start=start_batch_no
    ):
        with ingest_config.events_of(
            archives.read_lines(store.spark, folder, names), commit_time
        ) as (events, accepted_count):
            if accepted_count:
                store.upsert(
                    events,
                    commit_time,
                    arrival=["line_seq"],
                    notes=_build_commit_metadata(names),
                )
        table_df = store.read()
        try:
            checks, failure = (
                quality.certify(get_commit_rows(table_df, commit_time), now, gate),
                None,
            )
        except QualityGateFailed as exc:
            log.warning("batch %d, commit %s: %s", batch_no, commit_time, exc)
            checks, failure = exc.report, exc
        results.append(
            BatchResult(
                batch_no,
                commit_time,
                len(names),
                accepted_count,
                table_df.count(),
                checks,
                failure,
            )
        )
        commit_time = store.next_stamp(
            parse_commit_time(commit_time) + timedelta(milliseconds=1)
        )
    if not any(batch.loaded_lines for batch in results):
        raise NothingToCommit("the backlog holds no event that fits the schema")
    return BacklogRun(store, results)


def _find_resume_point(
    store: EventStore, batches: list[list[str]]
) -> tuple[int, str] | None:
    """Return the batch number and commit time of the unfinished batch, if any."""
    if store.unfinished("upsert"):
        for batch_no, names in enumerate(batches, start=1):
            if commit_time := store.unfinished("upsert", _build_commit_metadata(names)):
                return batch_no, commit_time
    return None


def _build_commit_metadata(file_names: list[str]) -> dict[str, list[str]]:
    return {"backlog_batch": [file_names[0], file_names[-1]]}
