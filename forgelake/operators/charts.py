"""Queries over the flat view for the dashboard's fifteen charts.

Counts include duplicate events, and null is treated as its own group. Every chart except recent events can also be
computed from one of three much smaller pre-aggregated summaries, whose ``events`` column holds the event count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    desc_nulls_last,
    lit,
    rank,
    when,
)

from forgelake.functions.events import (
    BOT_LABEL,
    FORK,
    HUMAN_LABEL,
    ISSUE,
    PULL_REQUEST,
    STAR,
    is_event,
)
from forgelake.functions.ratios import grand_total, percent, percent_of_total
from forgelake.functions.times import day_name, hour_of_day, hour_start
from forgelake.operators.ranking import leaderboard_order, rank_rows

LEADERBOARD_SIZE = 10
PULL_REQUEST_ACTIONS = ("opened", "merged", "closed")
ISSUE_ACTIONS = ("opened", "closed")


def activity_summary(flat: DataFrame) -> DataFrame:
    """Count events by hour, type, actor type and action, so eight charts can share one scan."""
    return _count_by(
        flat,
        hour_start("event_time").alias("event_time"),
        "type",
        "actor_type",
        "action",
    )


def actor_summary(flat: DataFrame) -> DataFrame:
    """Count events by account, so the developer and bot charts can share one scan."""
    return _count_by(flat, "actor_login", "actor_type")


def repo_summary(flat: DataFrame) -> DataFrame:
    """Count events by repository, organization and type (star, fork or other), so four charts can share one scan."""
    star_or_fork = when(col("type").isin(STAR, FORK), col("type"))
    return _count_by(flat, "repo_name", "org_login", star_or_fork.alias("type"))


def total_events(flat: DataFrame) -> DataFrame:
    """Count events by ``hour_start`` and add the grand total as ``total_events``."""
    return _count_by(flat, _hour()).withColumn("total_events", grand_total("events"))


def activity_heatmap(flat: DataFrame) -> DataFrame:
    """Count events by ``day_name`` and ``event_hour`` across all weeks."""
    hourly_counts = _count_by(flat, _hour())
    return _count_by(
        hourly_counts,
        day_name("hour_start").alias("day_name"),
        hour_of_day("hour_start").alias("event_hour"),
    )


def events_by_type(flat: DataFrame) -> DataFrame:
    """Count events by ``type``."""
    return _count_by(flat, "type")


def hourly_volume(flat: DataFrame, top_types: int = 5) -> DataFrame:
    """Count events by ``hour_start`` and ``type`` for the ``top_types`` most frequent types overall."""
    counts = _count_by(flat, _hour(), "type")
    top_types_df = (
        events_by_type(counts)
        .orderBy(*leaderboard_order("events", "type"))
        .limit(top_types)
    )
    top_types_df = broadcast(top_types_df.select(col("type").alias("leader")))
    return counts.join(top_types_df, col("type").eqNullSafe(col("leader")), "left_semi")


def top_repos(flat: DataFrame, limit: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the repositories with the most events."""
    return _leaderboard(flat, "repo_name", limit)


def top_developers(flat: DataFrame, limit: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the human accounts with the most events."""
    return _leaderboard(
        flat.where(col("actor_type") == HUMAN_LABEL), "actor_login", limit
    )


def top_orgs(flat: DataFrame, limit: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the organizations with the most events, excluding null and empty logins."""
    return _leaderboard(flat.where(col("org_login") != ""), "org_login", limit)


def type_share(flat: DataFrame) -> DataFrame:
    """Return the event count and ``share_pct`` of each ``type``. Tied types get the same ``type_rank``."""
    type_rank = rank().over(Window.orderBy(desc("events"))).alias("type_rank")
    return events_by_type(flat).select(
        type_rank, "type", "events", percent_of_total("events").alias("share_pct")
    )


def recent_events(flat: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest events. Ties are broken by ``id``, then by write order if the view has ``row_seq``."""
    tiebreak_cols = (
        ["row_seq"] if "row_seq" in flat.columns else ["type", "actor_login"]
    )
    sort_order = [
        desc_nulls_last("event_time"),
        *map(asc_nulls_last, ["id", *tiebreak_cols]),
    ]
    return rank_rows(flat, *sort_order, limit=limit).select(
        "place", "event_time", "type", "actor_login"
    )


def trending_repos(flat: DataFrame, limit: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the repositories that received the most ``stars``."""
    return _leaderboard(
        flat.where(is_event(STAR)), "repo_name", limit
    ).withColumnRenamed("events", "stars")


def most_forked_repos(flat: DataFrame, limit: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the repositories with the most ``forks``."""
    return _leaderboard(
        flat.where(is_event(FORK)), "repo_name", limit
    ).withColumnRenamed("events", "forks")


def pull_request_lifecycle(flat: DataFrame) -> DataFrame:
    """Return one row of pull request event counts and percentages by action, plus the merge rate.

    The actions are ``opened``, ``merged`` and ``closed`` (without merging).
    """
    opened, merged, closed = map(col, PULL_REQUEST_ACTIONS)
    return _count_actions(flat, PULL_REQUEST, PULL_REQUEST_ACTIONS).select(
        "*",
        *[
            percent(col(action), opened + merged + closed).alias(f"{action}_pct")
            for action in PULL_REQUEST_ACTIONS
        ],
        percent(merged, merged + closed).alias("merge_rate_pct"),
    )


def issue_resolution(flat: DataFrame) -> DataFrame:
    """Return one row with the ``opened`` and ``closed`` issue event counts and the close rate.

    The close rate exceeds 100% when the backlog is shrinking.
    """
    counts = _count_actions(flat, ISSUE, ISSUE_ACTIONS)
    return counts.withColumn("close_rate_pct", percent(col("closed"), col("opened")))


def human_bot_share(flat: DataFrame) -> DataFrame:
    """Return the event count and ``share_pct`` of each ``actor_type``."""
    return _count_by(flat, "actor_type").withColumn(
        "share_pct", percent_of_total("events")
    )


def top_bots(flat: DataFrame, limit: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the bot accounts with the most events."""
    return _leaderboard(
        flat.where(col("actor_type") == BOT_LABEL), "actor_login", limit
    )


def _hour() -> Column:
    return hour_start("event_time").alias("hour_start")


def _weight(rows: DataFrame) -> Column:
    return col("events") if "events" in rows.columns else lit(1)


def _count_by(rows: DataFrame, *labels: Column | str) -> DataFrame:
    return rows.groupBy(*labels).agg(F.sum(_weight(rows)).alias("events"))


def _count_actions(
    rows: DataFrame, event_type: str, actions: tuple[str, ...]
) -> DataFrame:
    counts = [
        F.sum(when(col("action") == action, _weight(rows))).alias(action)
        for action in actions
    ]
    return rows.where(is_event(event_type)).agg(*counts).fillna(0)


def _leaderboard(rows: DataFrame, name: str, limit: int) -> DataFrame:
    return rank_rows(
        _count_by(rows, name), *leaderboard_order("events", name), limit=limit
    )
