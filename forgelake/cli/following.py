"""Commands that run streaming monitors on parsed deliveries, and consume or maintain a change log."""

import logging
from argparse import Namespace

from pyspark.sql import SparkSession

from forgelake.cli.options import (
    LOGINS_ARG,
    NOW_ARG,
    OUTPUT_ARG,
    STREAMING_ARGS,
    argument,
    command,
    write_or_show,
    hours,
    get_run_time,
    get_commit_time,
)
from forgelake.errors import LakeError
from forgelake.jobs.changelog import ChangeLog
from forgelake.operators.changelog import build_commit_timeline
from forgelake.operators.erasure import ErasureSubjects
from forgelake.schema import CHANGE_SCHEMA, DELIVERY_SCHEMA
from forgelake.sources.scratch import Scratch
from forgelake.streaming import monitors, replica
from forgelake.streaming.runner import StreamRun, stream_parquet

log = logging.getLogger(__name__)

MONITORS = {
    "volume": monitors.hourly_volume,
    "trending": monitors.trending_repos,
    "quality": monitors.quality_by_hour,
    "pull-requests": monitors.pull_request_states,
}

CHANGES = argument(
    "changes",
    "folder of Parquet files: change_seq, commit_time, op and the event columns",
)
LOG = argument("log", "folder of the saved change log")


@command(
    argument("name", "which monitor", choices=MONITORS),
    argument(
        "inbox",
        "folder of Parquet files: arrival_seq, received_at and the event columns",
    ),
    argument("result", "folder of the table that is kept current"),
    *STREAMING_ARGS,
    argument(
        "--lateness",
        "hours after which a window is closed and its state is dropped",
        type=hours,
    ),
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a monitor's result table from unprocessed deliveries."""
    options = {} if args.lateness is None else {"lateness": args.lateness}
    if options and MONITORS[args.name] is monitors.pull_request_states:
        raise LakeError(
            "the pull-requests monitor has no windows, so it takes no lateness"
        )
    deliveries = stream_parquet(
        spark, args.inbox, DELIVERY_SCHEMA, args.max_batch_bytes
    )
    MONITORS[args.name](
        deliveries, args.result, StreamRun(args.checkpoint, args.max_batches), **options
    )


@command(CHANGES, argument("replica", "folder of the downstream copy"), *STREAMING_ARGS)
def replicate(spark: SparkSession, args: Namespace) -> None:
    """Apply unprocessed changes to a downstream replica of the table."""
    changes = stream_parquet(spark, args.changes, CHANGE_SCHEMA, args.max_batch_bytes)
    replica.replicate(
        changes, args.replica, StreamRun(args.checkpoint, args.max_batches)
    )


@command(LOG, CHANGES)
def log_add(spark: SparkSession, args: Namespace) -> None:
    """Add complete commits to a change log, creating the log if it does not exist."""
    ChangeLog.save(spark.read.parquet(args.changes), args.log)


@command(LOG, OUTPUT_ARG)
def log_timeline(spark: SparkSession, args: Namespace) -> None:
    """Summarise each commit in a change log."""
    write_or_show(build_commit_timeline(ChangeLog.open(spark, args.log).read()), args)


@command(LOG, argument("commit", "stamp to read at"), OUTPUT_ARG)
def log_as_of(spark: SparkSession, args: Namespace) -> None:
    """Read a table snapshot from the change log as of the given commit."""
    write_or_show(ChangeLog.open(spark, args.log).as_of(args.commit), args)


@command(
    LOG,
    argument("since", "stamp of the older state"),
    argument("--until", "stamp of the newer state"),
    OUTPUT_ARG,
)
def log_diff(spark: SparkSession, args: Namespace) -> None:
    """List the net inserts, updates and deletes between two commits."""
    with Scratch(spark) as scratch:
        write_or_show(
            ChangeLog.open(spark, args.log).net_changes(
                args.since, scratch, args.until
            ),
            args,
        )


@command(LOG, argument("target", "stamp of the commit to go back to"), NOW_ARG)
def log_restore(spark: SparkSession, args: Namespace) -> None:
    """Append a commit that restores an earlier snapshot."""
    log.info(
        "appended %d changes",
        ChangeLog.open(spark, args.log)
        .restore(args.target, get_commit_time(args))
        .count(),
    )


@command(
    LOG,
    argument("--commits", "commits that stay readable", type=int, default=5),
    argument(
        "--hours",
        "hours that stay readable, instead of a number of commits",
        type=float,
    ),
    NOW_ARG,
)
def log_clean(spark: SparkSession, args: Namespace) -> None:
    """Delete changes that are not needed to read any retained snapshot."""
    change_log = ChangeLog.open(spark, args.log)
    dropped_count = (
        change_log.retain_commits(args.commits)
        if args.hours is None
        else change_log.retain_hours(get_run_time(args), args.hours)
    )
    log.info(
        "dropped %d changes; the log is readable from %s on",
        dropped_count,
        change_log.retained_since,
    )


@command(LOG, LOGINS_ARG)
def log_erase(spark: SparkSession, args: Namespace) -> None:
    """Purge the given users' events from every commit in a change log."""
    with Scratch(spark) as scratch:
        erased_count = ChangeLog.open(spark, args.log).erase(
            ErasureSubjects(spark.read.parquet(args.logins), scratch)
        )
    log.info("erased %d events", erased_count)
