"""Lifecycle metrics for pull requests and issues, derived from their events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from forgelake.functions.events import (
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    is_bot,
    is_event,
)
from forgelake.functions.times import elapsed_seconds, event_time, utc_date
from forgelake.operators.joins import prepare_for_skew_join

# Sentinel epoch day greater than that of any real date.
_NEVER = 2**31 - 1


def get_pull_request_transitions(events: DataFrame) -> DataFrame:
    """Return timestamped pull request state transitions, adding ``pull_request_id``, ``action`` and ``event_time``."""
    transitions = events.where(
        is_event(PULL_REQUEST, "opened", "reopened", "merged", "closed")
    ).select(
        "*",
        col("payload.pull_request.id").alias("pull_request_id"),
        "payload.action",
        event_time().alias("event_time"),
    )
    return transitions.where(isnotnull("pull_request_id") & isnotnull("event_time"))


def action_time(action: str) -> Column:
    """Return a transition's ``event_time`` if it has the given ``action``, otherwise null."""
    return when(col("action") == action, col("event_time"))


def last_transition(sequence: str) -> Column:
    """Aggregate to the latest transition's ``event_time``, ``repo_name`` and ``state``; ``sequence`` breaks ties."""
    state = when(col("action").isin("opened", "reopened"), "open").otherwise(
        col("action")
    )
    return F.max(
        struct(
            "event_time",
            sequence,
            col("repo.name").alias("repo_name"),
            state.alias("state"),
        )
    )


def pull_request_outcomes(events: DataFrame, sequence: str = "id") -> DataFrame:
    """Return each pull request's current ``state``, first open and merge times, and ``seconds_to_merge``.

    Events with the same timestamp are ordered by the ``sequence`` column.
    """
    transitions = get_pull_request_transitions(events)
    outcomes = transitions.groupBy("pull_request_id").agg(
        last_transition(sequence).alias("last"),
        F.min(action_time("opened")).alias("opened_at"),
        F.min(action_time("merged")).alias("merged_at"),
    )
    seconds_to_merge = elapsed_seconds("opened_at", "merged_at").alias(
        "seconds_to_merge"
    )
    return outcomes.select(
        "pull_request_id",
        "last.repo_name",
        "last.state",
        "opened_at",
        "merged_at",
        seconds_to_merge,
    )


def issue_response_times(events: DataFrame, sequence: str = "id") -> DataFrame:
    """Compute each opened issue's time to first reply by another human and time to first close, in seconds.

    If an issue has several open events with the same timestamp, the ``sequence`` column breaks the tie.
    """
    issue_events = events.select(
        "*",
        col("payload.issue.id").alias("issue_id"),
        "actor.login",
        event_time().alias("time"),
    )
    issue_events = issue_events.where(isnotnull("issue_id") & isnotnull("time"))
    open_event = struct(
        col("time").alias("opened_at"),
        sequence,
        col("repo.name").alias("repo_name"),
        col("login").alias("opener"),
    )
    first_opens = (
        issue_events.where(is_event(ISSUE, "opened"))
        .groupBy("issue_id")
        .agg(F.min(open_event).alias("opening"))
    )

    is_human_comment = (
        is_event(ISSUE_COMMENT) & isnotnull("login") & ~is_bot(col("login"))
    )
    is_close = is_event(ISSUE, "closed")
    # Include open events so the inner join retains issues with no reply or close.
    activity = issue_events.where(
        is_human_comment | is_event(ISSUE, "opened", "closed")
    ).select(
        "issue_id",
        "time",
        when(is_human_comment, col("login")).alias("commenter"),
        is_close.alias("is_close"),
    )
    seconds_since_open = elapsed_seconds("opened_at", "time")
    is_reply = isnotnull("commenter") & ~col("commenter").eqNullSafe(col("opener"))
    return (
        activity.join(
            prepare_for_skew_join(first_opens.select("issue_id", "opening.*")),
            "issue_id",
        )
        .groupBy("issue_id", "repo_name", "opener", "opened_at")
        .agg(
            F.min(when(is_reply, seconds_since_open)).alias("seconds_to_reply"),
            F.min(when(col("is_close"), seconds_since_open)).alias("seconds_to_close"),
        )
    )


def open_issue_backlog(events: DataFrame, sequence: str = "id") -> DataFrame:
    """Compute ``open_issues``, ``entered`` and ``resolved`` counts per repository and date with issue events.

    An issue's state on a date is set by its latest event as of the end of that date, with ties broken by ``sequence``.
    ``oldest_open_date`` is the earliest date since which any open issue has been continuously open. Issues are never
    exploded into one row per open day, and windows run over daily aggregates, regardless of event volume.
    """
    cumulative_window = Window.partitionBy("repo_id").orderBy("day")
    prior_days_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_counts = (
        _get_daily_issue_states(events, sequence)
        .groupBy("repo_id", "day")
        .agg(
            count_if("enters").alias("entered"),
            count_if("resolves").alias("resolved"),
            F.max(when(col("enters"), col("closed_on"))).alias("all_closed_on"),
        )
        .withColumn(
            "open_issues",
            F.sum(col("entered") - col("resolved")).over(cumulative_window),
        )
        .withColumn(
            "oldest_from",
            greatest("day", F.max("all_closed_on").over(prior_days_window)),
        )
    )
    # Issues opened on a given day become the oldest once all earlier issues close, if they are still open by then.
    # Duplicate each daily row as a marker on that later day, then forward-fill the open date from the markers.
    is_marker = col("is_twin")
    with_markers = daily_counts.withColumn(
        "is_twin", explode(lit([False, True]))
    ).withColumns(
        {
            "day": when(is_marker, col("oldest_from")).otherwise(col("day")),
            "oldest": when(
                is_marker & (col("all_closed_on") > col("oldest_from")), col("day")
            ),
        }
    )
    forward_filled = with_markers.withColumn(
        "oldest", F.max("oldest").over(cumulative_window)
    ).where(~is_marker)
    return forward_filled.select(
        "repo_id",
        date_from_unix_date("day").alias("event_date"),
        "open_issues",
        "entered",
        "resolved",
        when(col("open_issues") > 0, date_from_unix_date("oldest")).alias(
            "oldest_open_date"
        ),
    )


def _get_daily_issue_states(events: DataFrame, sequence: str) -> DataFrame:
    """Return the ``enters`` and ``resolves`` flags and the next close day for each issue and ``day`` with events."""
    transitions = events.where(is_event(ISSUE, "opened", "reopened", "closed")).select(
        col("repo.id").alias("repo_id"),
        col("payload.issue.id").alias("issue_id"),
        event_time().alias("time"),
        col(sequence).alias("sequence"),
        (col("payload.action") != "closed").alias("is_open"),
    )
    issue_window = Window.partitionBy("repo_id", "issue_id")
    is_open = col("is_open")
    was_open = lag("is_open", default=False).over(issue_window.orderBy("day"))
    closed_on = F.min(when(is_open, _NEVER).otherwise(col("day"))).over(
        issue_window.orderBy(desc("day"))
    )
    return (
        transitions.dropna(subset=["repo_id", "issue_id", "time"])
        .groupBy("repo_id", "issue_id", unix_date(utc_date("time")).alias("day"))
        .agg(F.max(struct("time", "sequence", "is_open"))["is_open"].alias("is_open"))
        .withColumns(
            {
                "enters": is_open & ~was_open,
                "resolves": was_open & ~is_open,
                "closed_on": closed_on,
            }
        )
    )
