"""Flat projections of the nested event rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from forgelake.functions import events as vocabulary
from forgelake.functions import times
from forgelake.functions.events import ISSUE, PULL_REQUEST, PUSH, actor_type, is_event
from forgelake.functions.times import (
    as_utc,
    day_name,
    event_time,
    hour_of_day,
    timestamp_literal,
    utc_date,
)
from forgelake.schema import leaf_paths

FLAT_VIEW = "events_flat"

# Placeholder used in the flat view when an event's action is null.
DEFAULT_ACTION = "action"

_FLAT_VIEW_REQUIRED_FIELDS = (
    "id type public created_at actor.login repo.name org.login payload.action payload.release.tag_name "
    "payload.issue.title"
).split()


@dataclass(frozen=True)
class EventFilter:
    """Optional dashboard filters.

    Supports an inclusive UTC date range, a list of event types, and an event time range from ``since`` (inclusive)
    to ``until`` (exclusive).
    """

    first_date: date | None = None
    last_date: date | None = None
    types: Sequence[str] | None = None
    since: datetime | None = None
    until: datetime | None = None

    def apply(self, events: DataFrame) -> DataFrame:
        """Return the matching rows, using partition pruning if the table is partitioned by type or date."""
        timestamp = (
            col("event_time") if "event_time" in events.columns else event_time()
        )
        if self.types is not None:
            events = events.where(col("type").isin(list(self.types)))
        if self.first_date:
            events = events.where(_event_date(events, timestamp) >= self.first_date)
        if self.last_date:
            events = events.where(_event_date(events, timestamp) <= self.last_date)
        if self.since:
            events = prune_to_period(events, self.since, None).where(
                timestamp >= timestamp_literal(self.since)
            )
        if self.until:
            events = prune_to_period(events, None, self.until).where(
                timestamp < timestamp_literal(self.until)
            )
        return events


def prune_to_period(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to the period's dates without parsing timestamps. No-op if there is no ``event_date`` column."""
    date_filter = EventFilter(
        start and as_utc(start).date(), end and as_utc(end).date()
    )
    return date_filter.apply(events) if "event_date" in events.columns else events


def flatten(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the 14 flat columns used by charts and SQL users, followed by any ``extra_cols``.

    The four time columns are null if ``created_at`` cannot be parsed.
    """
    return events.withColumn("event_time", event_time()).select(
        "id",
        "type",
        "public",
        "event_time",
        _event_date(events, col("event_time")).alias("event_date"),
        hour_of_day("event_time").alias("event_hour"),
        day_name("event_time").alias("day_name"),
        col("actor.login").alias("actor_login"),
        actor_type(col("actor.login")).alias("actor_type"),
        col("repo.name").alias("repo_name"),
        col("org.login").alias("org_login"),
        coalesce("payload.action", lit(DEFAULT_ACTION)).alias("action"),
        col("payload.release.tag_name").alias("release_tag"),
        col("payload.issue.title").alias("issue_title"),
        *extra_cols,
    )


def register_flat_view(events: DataFrame, name: str = FLAT_VIEW) -> DataFrame:
    """Register the flattened ``events`` as the temporary view ``name``. No data is copied."""
    flatten(events).createOrReplaceTempView(name)
    return events.sparkSession.table(name)


def flat_view_sql(table: str, schema: StructType) -> str | None:
    """Return the SQL equivalent of :func:`flatten` for a catalog view, or None if ``schema`` lacks a required field."""
    if not set(_FLAT_VIEW_REQUIRED_FIELDS) <= set(leaf_paths(schema)):
        return None
    normalized_time = f"regexp_replace(translate(created_at, ',', '.'), r'{times.MISSING_SECONDS_PATTERN}', ':00')"
    timestamp = f"if(created_at RLIKE r'{times.ISO_TIMESTAMP_PATTERN}', try_to_timestamp({normalized_time}), NULL)"
    utc_day = f"date_from_unix_date(int(floor(unix_seconds(event_time) / {times.DAY_SECONDS})))"
    is_bot = f"contains(actor.login, '{vocabulary.BOT_MARKER}') OR actor.login IN {vocabulary.UNMARKED_BOTS}"
    return f"""
    SELECT id, type, public, event_time, {"event_date" if "event_date" in schema.names else utc_day} AS event_date,
        pmod(floor(unix_seconds(event_time) / {times.HOUR_SECONDS}), 24) AS event_hour,
        get(array{times.DAY_NAMES}, weekday({utc_day})) AS day_name,
        actor.login AS actor_login, if({is_bot}, '{vocabulary.BOT_LABEL}', '{vocabulary.HUMAN_LABEL}') AS actor_type,
        repo.name AS repo_name, org.login AS org_login, coalesce(payload.action, '{DEFAULT_ACTION}') AS action,
        payload.release.tag_name AS release_tag, payload.issue.title AS issue_title
    FROM (SELECT *, {timestamp} AS event_time FROM {table})
    """


def flatten_leaf_columns(events: DataFrame) -> DataFrame:
    """Flatten every leaf field into a top-level column, replacing the dots in its path with underscores."""
    return events.select(
        *[col(path).alias(path.replace(".", "_")) for path in leaf_paths(events.schema)]
    )


def select_push_details(events: DataFrame) -> DataFrame:
    """Select the ``id``, ``push_id``, branch ``ref`` and ``head`` commit of each push event."""
    return events.where(is_event(PUSH)).select(
        "id", "payload.push_id", "payload.ref", "payload.head"
    )


def select_pull_request_branches(events: DataFrame) -> DataFrame:
    """Select the ``id``, ``number``, ``source_branch`` and ``target_branch`` of each pull request event."""
    return events.where(is_event(PULL_REQUEST)).select(
        "id",
        "payload.pull_request.number",
        col("payload.pull_request.head.ref").alias("source_branch"),
        col("payload.pull_request.base.ref").alias("target_branch"),
    )


def tickets(events: DataFrame) -> DataFrame:
    """Return issue and pull request events with the issue or pull request number as ``ticket_number``."""
    number = when(is_event(ISSUE), col("payload.issue.number")).otherwise(
        col("payload.pull_request.number")
    )
    return (
        EventFilter(types=(PULL_REQUEST, ISSUE))
        .apply(events)
        .withColumn("ticket_number", number)
    )


def _event_date(events: DataFrame, timestamp: Column) -> Column:
    return col("event_date") if "event_date" in events.columns else utc_date(timestamp)
