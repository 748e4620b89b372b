"""Daily ingestion: audit the hourly archives, stage them, upsert their events and validate the new commit."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StructType

from forgelake.errors import NothingToCommit, NoUsableArchive
from forgelake.functions.times import format_commit_time, timestamp_literal
from forgelake.jobs.store import EventStore
from forgelake.operators import landing, quality
from forgelake.operators.commits import get_commit_rows
from forgelake.operators.erasure import ErasureSubjects
from forgelake.operators.landing import LoadWindow
from forgelake.operators.parsing import (
    ACCEPTED,
    REJECTED_STATUSES,
    get_accepted_events,
    parse_lines,
    get_rejected_lines,
)
from forgelake.operators.positions import POSITION, materialize_with_positions
from forgelake.schema import EVENT_SCHEMA
from forgelake.sources import archives
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestConfig:
    """Settings for parsing raw lines into events.

    Lines are parsed with ``schema``. Invalid lines are rejected, and written to the table at ``quarantine`` if it is
    set. Events from ``erased`` users are filtered out so that loading old archives does not reintroduce them.
    """

    schema: StructType = EVENT_SCHEMA
    quarantine: str | None = None
    erased: ErasureSubjects | None = None

    @contextmanager
    def events_of(
        self, lines: DataFrame, load_id: str
    ) -> Iterator[tuple[DataFrame, int]]:
        """Yield the parsed events, with ``line_seq`` and ``_position``, and the number of lines that match the schema.

        Lines are decompressed, parsed and materialized once for the ``with`` block, and an upsert reuses that copy.
        Rejected lines are partitioned by ``load_id``, so rerunning a load does not quarantine them twice.
        """
        with _materialize_parsed_lines(lines, self.schema) as (parsed, counts):
            if counts["rejected"]:
                log.warning(
                    "load %s: %d lines do not fit the schema and are set aside",
                    load_id,
                    counts["rejected"],
                )
                self._quarantine(
                    get_rejected_lines(parsed).withColumn("load_id", lit(load_id))
                )
            events = get_accepted_events(parsed, "line_seq", POSITION)
            yield self.erased.excluded_from(events) if self.erased else events, counts[
                "accepted"
            ]

    def _quarantine(self, rejected: DataFrame) -> None:
        if self.quarantine:
            table = Table.open_or_create(
                rejected.sparkSession, self.quarantine, rejected.schema, ["load_id"]
            )
            table.overwrite_partitions(rejected)


@contextmanager
def _materialize_parsed_lines(
    lines: DataFrame, schema: StructType
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Yield the materialized parsed lines and the ``accepted`` and ``rejected`` counts.

    Raw text is retained only for rejected lines.
    """
    is_rejected = col("status").isin(*REJECTED_STATUSES)
    parsed = parse_lines(lines, schema).withColumn(
        "line", when(is_rejected, col("line"))
    )
    count_exprs = count_if(col("status") == ACCEPTED).alias("accepted"), count_if(
        is_rejected
    ).alias("rejected")
    with Scratch(lines.sparkSession) as scratch:
        materialized = materialize_with_positions(parsed, scratch)
        # Observing the write would avoid this single-column scan, but in Spark 4.1 it makes the session unserializable.
        # Logistic regression models, whose summaries reference the session, could then not be sent to the executors.
        yield materialized, materialized.agg(*count_exprs).first().asDict()


def split_lines(
    lines: DataFrame,
    events_path: str,
    quarantine_path: str,
    schema: StructType = EVENT_SCHEMA,
) -> DataFrame:
    """Write accepted events and rejected lines to separate new folders, and return the rejected lines."""
    with _materialize_parsed_lines(lines, schema) as (parsed, _):
        get_accepted_events(parsed).write.parquet(events_path)
        return Table.save(
            get_rejected_lines(parsed), quarantine_path, partition_by=["reason"]
        ).read()


@dataclass(frozen=True)
class DailyRun:
    """The result of a daily load. Failed quality checks do not roll back its commit."""

    store: EventStore
    now: datetime
    usable_files: int
    loaded_lines: int
    gate: quality.QualityGate

    def written_rows(self) -> DataFrame:
        """Return the table rows written by this run."""
        return get_commit_rows(self.store.read(), format_commit_time(self.now))

    def summary(self) -> DataFrame:
        """Return one row with ``usable_files``, ``table_rows``, the commit's quality metrics and ``first_failure``."""
        return quality.compute_quality_metrics(self.written_rows()).select(
            lit(self.usable_files).cast("long").alias("usable_files"),
            self.store.read().agg(count("*")).scalar().alias("table_rows"),
            "*",
            self.gate.first_failure(timestamp_literal(self.now)).alias("first_failure"),
        )

    def certify(self) -> list[Row]:
        """Log the load counts and run the five quality checks on the commit, raising if any fails."""
        log.info(
            "loaded %d lines from %d archives", self.loaded_lines, self.usable_files
        )
        return quality.certify(self.written_rows(), self.now, self.gate)


def get_usable_archives(attempts: DataFrame, window: LoadWindow) -> list[str]:
    """Return the names of the complete archives in ``window``. Warn about gaps, and raise if none is usable."""
    audit_rows = sorted(landing.audit_window(attempts, window).collect())
    for row in audit_rows:
        if row.status != landing.OK:
            log.warning(
                "archive %s is %s and is left out",
                row.file_name,
                row.status.replace("_", " "),
            )
    usable_files = [row.file_name for row in audit_rows if row.status == landing.OK]
    if not usable_files:
        raise NoUsableArchive(
            f"none of the {window.hours} archives up to {audit_rows[-1].file_name} is usable"
        )
    return usable_files


def stage(lines: DataFrame, file_names: list[str], staging_path: str) -> DataFrame:
    """Overwrite the staging area with the named archives, and read their lines back from it."""
    folder = archives.stage_lines(
        lines.where(col("file_name").isin(file_names)), staging_path
    )
    return archives.read_lines(lines.sparkSession, folder)


def load_lines(
    store: EventStore,
    lines: DataFrame,
    commit_time: str,
    ingest_config: IngestConfig = IngestConfig(),
) -> int:
    """Upsert the events parsed from ``lines`` as one commit, and return the number of lines that match the schema.

    If none match, raise without committing so that callers do not validate the previous day's commit by mistake.
    """
    with ingest_config.events_of(lines, commit_time) as (events, accepted_count):
        if not accepted_count:
            raise NothingToCommit("the archives hold no event that fits the schema")
        store.upsert(events, commit_time, arrival=["line_seq"])
    return accepted_count


def run_daily(
    store: EventStore,
    attempts: DataFrame,
    lines: DataFrame,
    staging_path: str,
    window: LoadWindow,
    ingest_config: IngestConfig = IngestConfig(),
    gate: quality.QualityGate = quality.QualityGate(),
) -> DailyRun:
    """Load ``window`` from the fetch ``attempts`` and fetched ``lines``, staging the archives at ``staging_path``."""
    usable_files = get_usable_archives(attempts, window)
    loaded_count = load_lines(
        store,
        stage(lines, usable_files, staging_path),
        format_commit_time(window.now),
        ingest_config,
    )
    return DailyRun(store, window.now, len(usable_files), loaded_count, gate)


def run_daily_in_place(
    store: EventStore,
    folder: str,
    window: LoadWindow,
    ingest_config: IngestConfig = IngestConfig(),
    gate: quality.QualityGate = quality.QualityGate(),
) -> DailyRun:
    """Load ``window`` directly from the downloaded archives in ``folder``, without staging them."""
    usable_files = get_usable_archives(
        archives.list_archives(store.spark, folder), window
    )
    loaded_count = load_lines(
        store,
        archives.read_lines(store.spark, folder, usable_files),
        format_commit_time(window.now),
        ingest_config,
    )
    return DailyRun(store, window.now, len(usable_files), loaded_count, gate)
