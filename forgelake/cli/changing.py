"""Commands that modify existing rows and run table maintenance."""

import logging
from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from forgelake.cli.options import (
    ARCHIVES_ARG,
    LOGINS_ARG,
    NOW_ARG,
    OUTPUT_ARG,
    TABLE_ARG,
    argument,
    command,
    write_or_show,
    get_run_time,
    resolve_schema,
    get_commit_time,
)
from forgelake.jobs import requests
from forgelake.jobs.added_fields import add_and_backfill_fields
from forgelake.jobs.store import EventStore
from forgelake.sources.archives import read_lines

log = logging.getLogger(__name__)


@command(
    TABLE_ARG,
    argument("--where", "SQL condition", required=True),
    argument(
        "--set",
        "a dotted path and its SQL value",
        nargs=2,
        action="append",
        required=True,
        dest="assignments",
    ),
    NOW_ARG,
)
def update(spark: SparkSession, args: Namespace) -> None:
    """Update fields in rows that match a condition."""
    assignments = {path: expr(value) for path, value in args.assignments}
    EventStore.open(spark, args.table).update(
        expr(args.where), assignments, get_commit_time(args)
    )


@command(
    TABLE_ARG,
    argument("requests", "Parquet table: request_id, id, requested_at, new_action"),
    NOW_ARG,
)
def correct(spark: SparkSession, args: Namespace) -> None:
    """Apply corrections by key, skipping any that are older than the stored event."""
    EventStore.open(spark, args.table).correct(
        spark.read.parquet(args.requests), get_commit_time(args)
    )


@command(TABLE_ARG, argument("keys", "Parquet table with an id column"), NOW_ARG)
def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete events by id."""
    EventStore.open(spark, args.table).delete(
        spark.read.parquet(args.keys), get_commit_time(args)
    )


@command(TABLE_ARG, NOW_ARG)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the table, keeping the latest row for each key."""
    EventStore.open(spark, args.table).deduplicate(get_commit_time(args))


@command(
    TABLE_ARG,
    LOGINS_ARG,
    argument("--receipt", "new folder for the number of rows that each login had"),
    NOW_ARG,
)
def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the given users' events from the table and its history."""
    store = EventStore.open(spark, args.table)
    requests.erase_people(
        store, spark.read.parquet(args.logins), get_commit_time(args), args.receipt
    )


@command(
    ARCHIVES_ARG,
    LOGINS_ARG,
    argument("copy", "new folder for the scrubbed archives"),
    argument(
        "--drop-unreadable",
        "also leave out broken lines that show no login",
        action="store_true",
    ),
)
def scrub_archives(spark: SparkSession, args: Namespace) -> None:
    """Copy raw archives, excluding the given users' events."""
    logins = spark.read.parquet(args.logins)
    requests.scrub_archives(
        read_lines(spark, args.archives), logins, args.copy, args.drop_unreadable
    )


@command(
    TABLE_ARG,
    argument("tickets", "Parquet table with the id of each event to refresh"),
    LOGINS_ARG,
    NOW_ARG,
    OUTPUT_ARG,
)
def serve_requests(spark: SparkSession, args: Namespace) -> None:
    """Refresh issue and pull request events in one commit, erase users in a second, and list the latest commits."""
    tickets = spark.read.parquet(args.tickets)
    logins = spark.read.parquet(args.logins)
    write_or_show(
        requests.update_and_erase(
            spark, args.table, tickets, logins, get_run_time(args)
        ),
        args,
    )


@command(TABLE_ARG, argument("target", "stamp of the commit to go back to"), NOW_ARG)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the table to an earlier commit by writing a new commit."""
    EventStore.open(spark, args.table).restore(args.target, get_commit_time(args))


@command(TABLE_ARG)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files immediately."""
    log.info("compacted %d partitions", EventStore.open(spark, args.table).compact())


@command(
    TABLE_ARG,
    argument(
        "schema", "local file with the new event schema in Spark's DDL", type=Path
    ),
)
def evolve(spark: SparkSession, args: Namespace) -> None:
    """Add or widen fields without rewriting data files. Other schema changes are rejected."""
    EventStore.open(spark, args.table).evolve(resolve_schema(args))


@command(
    TABLE_ARG,
    ARCHIVES_ARG,
    argument(
        "--field",
        "a dotted path and its type in Spark's DDL",
        nargs=2,
        action="append",
        required=True,
    ),
    NOW_ARG,
)
def add_fields(spark: SparkSession, args: Namespace) -> None:
    """Add previously ignored fields to the schema and backfill existing events from the archives."""
    fields = {path: DataType.fromDDL(type_ddl) for path, type_ddl in args.field}
    add_and_backfill_fields(
        EventStore.open(spark, args.table),
        read_lines(spark, args.archives),
        fields,
        get_commit_time(args),
    )
