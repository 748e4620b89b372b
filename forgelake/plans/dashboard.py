"""Plans for individual dashboard charts and the full dashboard refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelake.functions.events import CREATE, ISSUE, ISSUE_COMMENT, PULL_REQUEST, PUSH
from forgelake.jobs import dashboard
from forgelake.operators import charts
from forgelake.operators.ranking import leaderboard_order, rank_rows
from forgelake.operators.views import EventFilter, flatten
from forgelake.plans import sql
from forgelake.plans.common import new_scratch_path
from forgelake.plans.views import FLAT_EVENT_VIEW_SQL
from forgelake.sources.dataset import load

# Default filter: one week of the sample dataset, limited to coding-related event types.
CODING_WEEK_FILTER = EventFilter(
    date(2025, 3, 10),
    date(2025, 3, 16),
    (PUSH, CREATE, PULL_REQUEST, ISSUE_COMMENT, ISSUE),
)

_FLAT_SUBQUERY_SQL = f"({FLAT_EVENT_VIEW_SQL})"
_SHARE_PCT_SQL = "100 * count(*) / (SELECT count(*) FROM stored_events) AS share_pct"


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(load(spark, data_dir, "stored_events"), "row_seq")


def _leaderboard_sql(
    group_col: str, condition: str = "true", count_alias: str = "events"
) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {group_col} NULLS LAST) AS INT) AS place, {group_col},
           count(*) AS {count_alias}
    FROM {_FLAT_SUBQUERY_SQL} WHERE {condition} GROUP BY {group_col} QUALIFY place <= 10
    """


def volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each type partition, largest first."""
    return rank_rows(
        charts.events_by_type(load(spark, data_dir, "stored_events")),
        *leaderboard_order("events", "type"),
    )


VOLUME_BY_TYPE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, type NULLS LAST) AS INT) AS place, type, count(*) AS events
FROM stored_events
GROUP BY type
"""


def total_events_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts alongside the overall total."""
    return charts.total_events(_flat(spark, data_dir))


TOTAL_EVENTS_TREND_SQL = f"""
SELECT {sql.HOUR_START} AS hour_start, count(*) AS events, (SELECT count(*) FROM stored_events) AS total_events
FROM stored_events
GROUP BY 1
"""


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by day of week and hour of day, in UTC."""
    return charts.activity_heatmap(_flat(spark, data_dir))


ACTIVITY_HEATMAP_SQL = f"SELECT day_name, event_hour, count(*) AS events FROM {_FLAT_SUBQUERY_SQL} GROUP BY ALL"


def events_by_type_filtered(
    spark: SparkSession, data_dir: str, filters: EventFilter = CODING_WEEK_FILTER
) -> DataFrame:
    """Count events by type after applying the dashboard's date and type filters."""
    return charts.events_by_type(filters.apply(_flat(spark, data_dir)))


EVENTS_BY_TYPE_FILTERED_SQL = f"""
SELECT type, count(*) AS events
FROM {_FLAT_SUBQUERY_SQL}
WHERE event_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
  AND type IN ('PushEvent', 'CreateEvent', 'PullRequestEvent', 'IssueCommentEvent', 'IssuesEvent')
GROUP BY type
"""


def hourly_volume_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts for the five most frequent event types."""
    return charts.hourly_volume(_flat(spark, data_dir))


HOURLY_VOLUME_TOP_TYPES_SQL = f"""
SELECT {sql.HOUR_START} AS hour_start, type, count(*) AS events
FROM stored_events
SEMI JOIN (SELECT type AS leader FROM ({VOLUME_BY_TYPE_SQL}) WHERE place <= 5) ON type IS NOT DISTINCT FROM leader
GROUP BY 1, 2
"""


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by event count."""
    return charts.top_repos(_flat(spark, data_dir))


TOP_REPOS_SQL = _leaderboard_sql("repo_name")


def top_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten developers by event count, excluding bots."""
    return charts.top_developers(_flat(spark, data_dir))


TOP_DEVELOPERS_SQL = _leaderboard_sql("actor_login", "actor_type = 'Human Developers'")


def top_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organizations by event count."""
    return charts.top_orgs(_flat(spark, data_dir))


TOP_ORGS_SQL = _leaderboard_sql("org_login", "org_login <> ''")


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, count and percentage share of each event type."""
    return charts.type_share(_flat(spark, data_dir))


TYPE_SHARE_SQL = f"""
SELECT CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS type_rank, type, count(*) AS events, {_SHARE_PCT_SQL}
FROM stored_events
GROUP BY type
"""


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest events, for spot-checking the last load."""
    return charts.recent_events(_flat(spark, data_dir))


RECENT_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_time DESC NULLS LAST, id NULLS LAST, row_seq) AS INT) AS place,
       event_time, type, actor.login AS actor_login
FROM (SELECT *, {sql.EVENT_TIME} AS event_time FROM stored_events)
QUALIFY place <= 20
"""


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by stars received."""
    return charts.trending_repos(_flat(spark, data_dir))


TRENDING_REPOS_SQL = _leaderboard_sql("repo_name", "type = 'WatchEvent'", "stars")


def most_forked_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by fork count."""
    return charts.most_forked_repos(_flat(spark, data_dir))


MOST_FORKED_REPOS_SQL = _leaderboard_sql("repo_name", "type = 'ForkEvent'", "forks")


def pull_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, merged and closed pull requests and compute the merge rate."""
    return charts.pull_request_lifecycle(_flat(spark, data_dir))


PULL_REQUEST_LIFECYCLE_SQL = """
SELECT count(*) FILTER (payload.action = 'opened') AS opened, count(*) FILTER (payload.action = 'merged') AS merged,
       count(*) FILTER (payload.action = 'closed') AS closed,
       100 * opened / nullif(opened + merged + closed, 0) AS opened_pct,
       100 * merged / nullif(opened + merged + closed, 0) AS merged_pct,
       100 * closed / nullif(opened + merged + closed, 0) AS closed_pct,
       100 * merged / nullif(merged + closed, 0) AS merge_rate_pct
FROM stored_events
WHERE type = 'PullRequestEvent'
"""


def issue_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened and closed issues and compute the close rate."""
    return charts.issue_resolution(_flat(spark, data_dir))


ISSUE_RESOLUTION_SQL = """
SELECT count(*) FILTER (payload.action = 'opened') AS opened, count(*) FILTER (payload.action = 'closed') AS closed,
       100 * closed / nullif(opened, 0) AS close_rate_pct
FROM stored_events
WHERE type = 'IssuesEvent'
"""


def human_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of events generated by humans and by bots."""
    return charts.human_bot_share(_flat(spark, data_dir))


HUMAN_BOT_SHARE_SQL = f"SELECT actor_type, count(*) AS events, {_SHARE_PCT_SQL} FROM {_FLAT_SUBQUERY_SQL} GROUP BY actor_type"


def top_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bots and automated agents by event count."""
    return charts.top_bots(_flat(spark, data_dir))


TOP_BOTS_SQL = _leaderboard_sql("actor_login", "actor_type = 'Automation & Bots'")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, filters: EventFilter = EventFilter()
) -> DataFrame:
    """Publish all fifteen charts from one snapshot, and read their counts back as ``chart``, ``label``, ``events``."""
    events = load(spark, data_dir, "stored_events")
    return dashboard.refresh(
        events, new_scratch_path(spark, "dashboard"), filters
    ).overview()


DASHBOARD_REFRESH_SQL = f"""
WITH flat AS {_FLAT_SUBQUERY_SQL},
labels AS (
    SELECT 'total' AS chart, 'all' AS label FROM flat
    UNION ALL SELECT 'hours', strftime(event_time, '%Y-%m-%d %H') FROM flat
    UNION ALL SELECT 'heatmap', day_name || strftime(event_time, ' %H') FROM flat
    UNION ALL SELECT 'types', type FROM flat
    UNION ALL SELECT 'actor_types', actor_type FROM flat
    UNION ALL SELECT 'pull_requests', action FROM flat
              WHERE type = 'PullRequestEvent' AND action IN ('opened', 'merged', 'closed')
    UNION ALL SELECT 'issues', action FROM flat WHERE type = 'IssuesEvent' AND action IN ('opened', 'closed')
    UNION ALL SELECT 'repos', repo_name FROM flat
    UNION ALL SELECT 'stars', repo_name FROM flat WHERE type = 'WatchEvent'
    UNION ALL SELECT 'forks', repo_name FROM flat WHERE type = 'ForkEvent'
    UNION ALL SELECT 'orgs', org_login FROM flat WHERE org_login <> ''
    UNION ALL SELECT if(actor_type = 'Human Developers', 'developers', 'bots'), actor_login FROM flat
)
SELECT chart, label, count(*) AS events
FROM labels
GROUP BY chart, label
QUALIFY chart NOT IN ('repos', 'stars', 'forks', 'orgs', 'developers', 'bots')
    OR row_number() OVER (PARTITION BY chart ORDER BY count(*) DESC, label NULLS LAST) <= 10
"""
