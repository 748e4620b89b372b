"""Commands that create an event table, load data into it and validate its commits."""

import logging
from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr

from forgelake.cli.options import (
    ARCHIVES_ARG,
    NOW_ARG,
    OUTPUT_ARG,
    SCHEMA_ARG,
    STREAMING_ARGS,
    TABLE_ARG,
    argument,
    command,
    write_or_show,
    hours,
    get_run_time,
    resolve_schema,
    get_commit_time,
)
from forgelake.errors import QualityGateFailed
from forgelake.jobs.backlog import BatchConfig, run_backlog
from forgelake.jobs.ingest import (
    IngestConfig,
    load_lines,
    run_daily,
    run_daily_in_place,
)
from forgelake.jobs.rebuild import rebuild_from_archives
from forgelake.jobs.store import EventStore, StoreSettings
from forgelake.operators.commits import get_commit_rows
from forgelake.operators.erasure import ErasureSubjects
from forgelake.operators.evolution import reshape
from forgelake.operators.landing import LoadWindow
from forgelake.operators.quality import QualityGate, certify
from forgelake.sources.archives import read_lines
from forgelake.sources.scratch import Scratch
from forgelake.streaming.ingest import ingest_new
from forgelake.streaming.runner import StreamRun

log = logging.getLogger(__name__)

SETTINGS = (
    argument(
        "--partition-by",
        "partition columns",
        nargs="+",
        default=StoreSettings.partition_by,
    ),
    argument(
        "--key", "columns that identify an event", nargs="+", default=StoreSettings.key
    ),
    argument(
        "--catalog-name", "name under which to publish the table after every commit"
    ),
    argument(
        "--retain-commits",
        "commits that stay readable",
        type=int,
        default=StoreSettings.retain_commits,
    ),
    argument("--retain-hours", "hours that stay readable", type=float),
    argument(
        "--compact-every",
        "commits between compactions",
        type=int,
        default=StoreSettings.compact_every,
    ),
)
ERASED = argument(
    "--erased",
    "Parquet table with a login column; these people's events are not loaded",
)
INTAKE = (
    SCHEMA_ARG,
    argument("--quarantine", "folder of the table that keeps rejected lines"),
    ERASED,
)
COLLECTED = (
    argument("attempts", "Parquet table of fetch attempts: file_name, size_bytes"),
    argument("lines", "Parquet table of fetched lines: file_name, line_seq, line"),
    argument("staging", "staging area, whose archives each run replaces"),
)
MIN_BYTES = argument(
    "--min-bytes",
    "smallest archive that counts as whole",
    type=int,
    default=LoadWindow.min_bytes,
)
BATCHING = (
    argument(
        "--max-batch-bytes",
        "archives per commit",
        type=int,
        default=BatchConfig.max_bytes,
    ),
    MIN_BYTES,
)
WINDOW = (
    argument(
        "--hours",
        "number of hourly archives to load",
        type=int,
        default=LoadWindow.hours,
    ),
    argument(
        "--lag",
        "hours that the feed takes to publish an archive",
        type=hours,
        default=LoadWindow.lag,
    ),
    MIN_BYTES,
)
GATE = (
    argument(
        "--max-age",
        "hours for which a commit's newest event counts as fresh",
        type=hours,
        default=QualityGate.max_age,
    ),
    argument(
        "--min-types",
        "fewest event types that a commit must have",
        type=int,
        default=QualityGate.min_types,
    ),
)


def _build_store_settings(args: Namespace) -> StoreSettings:
    return StoreSettings(
        args.partition_by,
        args.key,
        args.catalog_name,
        args.retain_commits,
        args.retain_hours,
        args.compact_every,
    )


def _load_erased_subjects(
    spark: SparkSession, args: Namespace
) -> ErasureSubjects | None:
    return (
        ErasureSubjects(spark.read.parquet(args.erased), Scratch(spark))
        if args.erased
        else None
    )


def _build_ingest_config(store: EventStore, args: Namespace) -> IngestConfig:
    return IngestConfig(
        resolve_schema(args, store.event_schema),
        args.quarantine,
        _load_erased_subjects(store.spark, args),
    )


def _build_load_window(args: Namespace) -> LoadWindow:
    return LoadWindow(get_run_time(args), args.hours, args.lag, args.min_bytes)


def _build_quality_gate(args: Namespace) -> QualityGate:
    return QualityGate(args.max_age, args.min_types)


@command(
    TABLE_ARG,
    SCHEMA_ARG,
    argument("--rows", "Parquet table of events to start with, as they are"),
    *SETTINGS,
)
def create(spark: SparkSession, args: Namespace) -> None:
    """Create an event table."""
    if args.rows:
        EventStore.save(
            spark.read.parquet(args.rows), args.table, _build_store_settings(args)
        )
    else:
        EventStore.create(
            spark, args.table, _build_store_settings(args), resolve_schema(args)
        ).publish()


@command(TABLE_ARG, ARCHIVES_ARG, NOW_ARG, *WINDOW, *INTAKE, *GATE)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Audit the last day's archives, load the complete ones and validate the new commit."""
    store = EventStore.open(spark, args.table)
    run_daily_in_place(
        store,
        args.archives,
        _build_load_window(args),
        _build_ingest_config(store, args),
        _build_quality_gate(args),
    ).certify()


@command(TABLE_ARG, *COLLECTED, NOW_ARG, *WINDOW, *INTAKE, *GATE)
def daily_staged(spark: SparkSession, args: Namespace) -> None:
    """Run the daily load from a collector's tables of fetch attempts and raw lines."""
    store = EventStore.open(spark, args.table)
    attempts = spark.read.parquet(args.attempts)
    lines = spark.read.parquet(args.lines)
    run_daily(
        store,
        attempts,
        lines,
        args.staging,
        _build_load_window(args),
        _build_ingest_config(store, args),
        _build_quality_gate(args),
    ).certify()


@command(TABLE_ARG, *COLLECTED, NOW_ARG, *BATCHING, *INTAKE, *GATE, OUTPUT_ARG)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load a collector's full backlog in size-limited commits, report them all, then fail if any failed validation."""
    store = EventStore.open(spark, args.table)
    batch_config = BatchConfig(args.max_batch_bytes, args.min_bytes)
    attempts = spark.read.parquet(args.attempts)
    lines = spark.read.parquet(args.lines)
    result = run_backlog(
        store,
        attempts,
        lines,
        args.staging,
        get_run_time(args),
        batch_config,
        _build_ingest_config(store, args),
        _build_quality_gate(args),
    )
    write_or_show(result.summary(), args)
    result.certify()


@command(TABLE_ARG, ARCHIVES_ARG, NOW_ARG, *INTAKE)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load all archives in a directory in a single commit, including previously loaded ones."""
    store = EventStore.open(spark, args.table)
    load_lines(
        store,
        read_lines(spark, args.archives),
        get_commit_time(args),
        _build_ingest_config(store, args),
    )


@command(TABLE_ARG, ARCHIVES_ARG, *STREAMING_ARGS, NOW_ARG, *INTAKE, *GATE)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load unprocessed archives and validate each resulting commit."""
    store = EventStore.open(spark, args.table)
    stream_run = StreamRun(args.checkpoint, args.max_batches)
    failures = []

    def validate_commit(commit_time: str) -> None:
        try:
            certify(
                get_commit_rows(store.read(), commit_time),
                get_run_time(args),
                _build_quality_gate(args),
            )
        except QualityGateFailed as exc:
            log.warning("commit %s: %s", commit_time, exc)
            failures.append(exc)

    ingest_new(
        store,
        args.archives,
        stream_run,
        _build_ingest_config(store, args),
        args.max_batch_bytes,
        after_commit=validate_commit,
    )
    if failures:
        raise failures[0]


@command(
    TABLE_ARG,
    argument("events", "Parquet table of parsed events"),
    argument(
        "--arrival",
        "columns that decide between equal versions; they are not saved",
        nargs="+",
    ),
    NOW_ARG,
    ERASED,
)
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert parsed events into the table."""
    store = EventStore.open(spark, args.table)
    events = spark.read.parquet(args.events)
    if erased_subjects := _load_erased_subjects(spark, args):
        events = erased_subjects.excluded_from(events)
    store.upsert(events, get_commit_time(args), args.arrival)


@command(
    argument("table", "new folder for the rebuilt table"),
    ARCHIVES_ARG,
    argument(
        "--rename",
        "a field's old and new dotted path",
        nargs=2,
        action="append",
        default=[],
    ),
    argument(
        "--set",
        "a dotted path and its SQL value, of any type",
        nargs=2,
        action="append",
        default=[],
    ),
    argument("--drop", "dotted paths of fields to leave out", nargs="+", default=[]),
    NOW_ARG,
    *SETTINGS,
    *INTAKE,
)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Load all archives into a new table, with fields renamed, retyped or dropped, and register it in the catalog."""
    ingest_config = IngestConfig(
        resolve_schema(args), args.quarantine, _load_erased_subjects(spark, args)
    )
    assignments = {new_path: col(old_path) for old_path, new_path in args.rename} | {
        path: expr(value) for path, value in args.set
    }
    transform = partial(
        reshape,
        values=assignments,
        dropped=[old_path for old_path, _ in args.rename if old_path not in assignments]
        + args.drop,
    )
    rebuild_from_archives(
        spark,
        args.archives,
        args.table,
        get_commit_time(args),
        _build_store_settings(args),
        ingest_config,
        transform,
    )


@command(
    TABLE_ARG,
    argument("--commit", "stamp of the commit to check, instead of the latest"),
    NOW_ARG,
    *GATE,
)
def gate(spark: SparkSession, args: Namespace) -> None:
    """Run the five quality checks on a commit, report all results, then fail on the first failed check."""
    certify(
        get_commit_rows(EventStore.open(spark, args.table).read(), args.commit),
        get_run_time(args),
        _build_quality_gate(args),
    )
