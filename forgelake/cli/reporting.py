"""Commands that query an event table or its archives without modifying them."""

import importlib
from argparse import Namespace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct

from forgelake.cli.options import (
    ARCHIVES_ARG,
    NOW_ARG,
    OUTPUT_ARG,
    SCHEMA_ARG,
    TABLE_ARG,
    argument,
    command,
    write_or_show,
    hours,
    get_run_time,
    resolve_schema,
)
from forgelake.errors import LakeError
from forgelake.functions.events import PUSH, is_event
from forgelake.jobs.dashboard import refresh
from forgelake.jobs.rollup import HourlyRollup
from forgelake.jobs.store import EventStore
from forgelake.models import bots, forecast, merges, segments, tastes
from forgelake.operators import (
    commits,
    lifecycles,
    names,
    networks,
    profiling,
    quality,
    sketches,
    trends,
)
from forgelake.operators.parsing import get_accepted_events, parse_lines
from forgelake.operators.views import EventFilter, register_flat_view
from forgelake.sources.archives import read_lines
from forgelake.sources.scratch import Scratch

WEEK = timedelta(days=7)

# Maps each report name to a function that takes the events, scratch storage and run time.
REPORTS = {
    "status": lambda events, scratch, now: commits.status(events),
    "commits": lambda events, scratch, now: commits.count_rows_per_commit(events),
    "commit-checks": lambda events, scratch, now: quality.check_every_commit(events),
    "offending-rows": lambda events, scratch, now: quality.offending_rows(
        events, scratch
    ),
    "payload-fill": lambda events, scratch, now: profiling.profile_field_completeness(
        events
    ),
    "surges": lambda events, scratch, now: trends.hourly_surges(
        events, now - WEEK, now
    ),
    "breakouts": lambda events, scratch, now: trends.star_breakouts(events),
    "scorecard": lambda events, scratch, now: trends.repo_scorecard(events),
    "pull-requests": lambda events, scratch, now: lifecycles.pull_request_outcomes(
        events
    ),
    "issues": lambda events, scratch, now: lifecycles.issue_response_times(events),
    "issue-backlog": lambda events, scratch, now: lifecycles.open_issue_backlog(events),
    "retention": lambda events, scratch, now: trends.developer_retention(events),
    "names": lambda events, scratch, now: names.build_name_history(events, scratch),
    "active-actors": lambda events, scratch, now: sketches.active_actors(
        sketches.daily_actor_sketches(events)
    ),
    "heavy-hitters": lambda events, scratch, now: sketches.heavy_hitters(events),
    "merge-times": lambda events, scratch, now: sketches.merge_time_percentiles(events),
    "communities": lambda events, scratch, now: networks.contributor_communities(
        events, scratch
    ),
    "influence": lambda events, scratch, now: networks.influence_rank(events, scratch),
    "push-chains": lambda events, scratch, now: networks.push_chains(
        _get_pushes_with_keys(events, scratch), scratch, "push"
    ),
    "bot-scores": lambda events, scratch, now: bots.score_accounts(events, scratch),
    "merge-scores": lambda events, scratch, now: merges.score_pull_requests(
        events, now - WEEK, scratch
    ),
    "forecast": lambda events, scratch, now: forecast.forecast_hourly_volume(
        events, now, scratch
    ),
    "segments": lambda events, scratch, now: segments.segment_repos(events, scratch),
    "recommendations": lambda events, scratch, now: tastes.recommend(events, scratch),
}

SELECTION = (
    argument("--as-of", "read the table as it stood at this commit stamp"),
    argument("--first-date", "first UTC date to read", type=date.fromisoformat),
    argument("--last-date", "last UTC date to read", type=date.fromisoformat),
    argument("--types", "event types to read", nargs="+"),
    argument(
        "--since", "first event time to read, in ISO 8601", type=datetime.fromisoformat
    ),
    argument(
        "--until", "event time to stop before, in ISO 8601", type=datetime.fromisoformat
    ),
    argument(
        "--last-hours", "read this many hours, up to --until or else to now", type=hours
    ),
    NOW_ARG,
)


def _get_pushes_with_keys(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Return pushes with a surrogate key, ``push``, that sorts in write order. Event ids may be blank or duplicated."""
    sort_columns = [
        name for name in ("commit_time", "row_seq", "id") if name in events.columns
    ]
    push_key = struct(
        *sort_columns, monotonically_increasing_id().alias("number")
    ).alias("push")
    repo = struct("repo.id")
    payload = struct("payload.ref", "payload.head", "payload.before")
    columns = [
        "type",
        "created_at",
        repo.alias("repo"),
        payload.alias("payload"),
        push_key,
    ]
    return scratch.save(events.where(is_event(PUSH)).select(*columns))


def _read_filtered_events(spark: SparkSession, args: Namespace) -> DataFrame:
    store = EventStore.open(spark, args.table)
    events = store.as_of(args.as_of) if args.as_of else store.read()
    if args.last_hours is not None:
        end = args.until or get_run_time(args)
        events = EventFilter(since=end - args.last_hours, until=end).apply(events)
    return EventFilter(
        args.first_date, args.last_date, args.types, args.since, args.until
    ).apply(events)


@command(
    TABLE_ARG,
    argument("folder", "where the editions of the dashboard are published"),
    *SELECTION,
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the datasets for the dashboard's fifteen charts."""
    refresh(_read_filtered_events(spark, args), args.folder)


@command(TABLE_ARG, argument("folder", "where the hourly counts are kept"))
def rollup(spark: SparkSession, args: Namespace) -> None:
    """Update the hourly rollup to the table's latest commit."""
    store = EventStore.open(spark, args.table)
    HourlyRollup(spark, args.folder).follow(store)


@command(
    argument("name", "which report", choices=REPORTS), TABLE_ARG, *SELECTION, OUTPUT_ARG
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a report or model scores from the table."""
    with Scratch(spark) as scratch:
        write_or_show(
            REPORTS[args.name](
                _read_filtered_events(spark, args), scratch, get_run_time(args)
            ),
            args,
        )


@command(
    TABLE_ARG,
    argument("query", "Spark SQL over the views events and events_flat"),
    *SELECTION,
    OUTPUT_ARG,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Query the table or its flattened view."""
    events = _read_filtered_events(spark, args)
    events.createOrReplaceTempView("events")
    register_flat_view(events)
    write_or_show(spark.sql(args.query), args)


@command(ARCHIVES_ARG, OUTPUT_ARG)
def profile_archives(spark: SparkSession, args: Namespace) -> None:
    """Count the valid, invalid, duplicate and misplaced lines in each archive."""
    write_or_show(profiling.archive_profile(read_lines(spark, args.archives)), args)


@command(ARCHIVES_ARG, SCHEMA_ARG, OUTPUT_ARG)
def schema_drift(spark: SparkSession, args: Namespace) -> None:
    """List fields in the raw data that are missing from the schema."""
    with Scratch(spark) as scratch:
        write_or_show(
            profiling.schema_drift(
                read_lines(spark, args.archives), scratch, resolve_schema(args)
            ),
            args,
        )


@command(TABLE_ARG, ARCHIVES_ARG, OUTPUT_ARG)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Report whether each archived event is missing from the table or differs from the stored version."""
    archived_events = get_accepted_events(parse_lines(read_lines(spark, args.archives)))
    write_or_show(
        profiling.reconcile(archived_events, EventStore.open(spark, args.table).read()),
        args,
    )


@command(
    argument(
        "name", "module and function below forgelake.plans, such as dashboard.top_repos"
    ),
    argument("data_dir", "folder of the dataset"),
    OUTPUT_ARG,
)
def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a dataset."""
    module_name, _, function_name = args.name.partition(".")
    try:
        run_plan = getattr(
            importlib.import_module(f"forgelake.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as exc:
        raise LakeError(f"there is no plan {args.name}") from exc
    write_or_show(run_plan(spark, args.data_dir), args)
