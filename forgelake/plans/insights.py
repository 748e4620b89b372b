"""Analytics plans beyond the dashboard: hourly anomalies, trending repositories, lifecycles and sketch-based estimates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelake.operators import lifecycles, names, sketches, trends
from forgelake.plans import sql
from forgelake.plans.common import new_scratch_path
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table

# Default monitoring period: the hours in the sample table that have a week of history.
FIRST_MONITORED_HOUR = datetime(2025, 3, 10, 0, tzinfo=UTC)
LAST_MONITORED_HOUR = datetime(2025, 3, 23, 21, tzinfo=UTC)


def hourly_surges(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = FIRST_MONITORED_HOUR,
    last_hour: datetime = LAST_MONITORED_HOUR,
) -> DataFrame:
    """Flag gaps and surges in hourly event counts relative to the same hour on the previous seven days."""
    return trends.hourly_surges(
        load(spark, data_dir, "stored_events"), first_hour, last_hour
    )


HOURLY_SURGES_SQL = f"""
WITH counts AS (SELECT {sql.HOUR_START} AS counted_hour, count(*) AS seen FROM stored_events GROUP BY 1),
looks AS (
    SELECT generate_series AS hour_start, unnest(range(8)) AS days_back
    FROM generate_series(TIMESTAMP '2025-03-10 00:00:00', TIMESTAMP '2025-03-23 21:00:00', INTERVAL 1 HOUR)
)
SELECT hour_start, max(coalesce(seen, 0)) FILTER (days_back = 0) AS events,
       quantile_disc(coalesce(seen, 0), 0.5) FILTER (days_back > 0) AS baseline,
       CASE WHEN baseline = 0 THEN 'normal' WHEN events = 0 THEN 'gap' WHEN events > 2 * baseline THEN 'surge'
            ELSE 'normal' END AS status
FROM looks LEFT JOIN counts ON counted_hour = hour_start - to_days(CAST(days_back AS INT))
GROUP BY hour_start
"""


def star_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten repositories by day-over-day increase in new stars."""
    return trends.star_breakouts(load(spark, data_dir, "stored_events"))


STAR_BREAKOUTS_SQL = f"""
WITH daily AS (
    SELECT CAST({sql.EVENT_TIME} AS DATE) AS event_date, repo.name AS repo_name, count(*) AS stars
    FROM stored_events WHERE type = 'WatchEvent' AND event_date IS NOT NULL AND repo_name IS NOT NULL GROUP BY 1, 2
),
gains AS (
    SELECT today.*, coalesce(yesterday.stars, 0) AS previous_stars, today.stars - previous_stars AS gain
    FROM daily AS today
    LEFT JOIN daily AS yesterday
        ON yesterday.repo_name = today.repo_name AND yesterday.event_date = today.event_date - 1
)
SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY gain DESC, repo_name) AS INT) AS place,
       repo_name, stars, previous_stars, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
"""


def repo_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, developer, star, fork and release counts, bot share, and merge and close rates per repository."""
    return trends.repo_scorecard(load(spark, data_dir, "stored_events"))


REPO_SCORECARD_SQL = f"""
SELECT repo.name AS repo_name, count(*) AS events, count(DISTINCT actor.login) FILTER (NOT {sql.IS_BOT}) AS developers,
       100 * count(*) FILTER ({sql.IS_BOT}) / count(*) AS bot_pct,
       count(*) FILTER (type = 'WatchEvent') AS stars, count(*) FILTER (type = 'ForkEvent') AS forks,
       count(*) FILTER (type = 'ReleaseEvent') AS releases,
       100 * count(*) FILTER (type = 'PullRequestEvent' AND payload.action = 'merged')
           / nullif(count(*) FILTER (type = 'PullRequestEvent' AND payload.action IN ('merged', 'closed')), 0)
           AS merge_rate_pct,
       100 * count(*) FILTER (type = 'IssuesEvent' AND payload.action = 'closed')
           / nullif(count(*) FILTER (type = 'IssuesEvent' AND payload.action = 'opened'), 0) AS close_rate_pct
FROM stored_events
WHERE repo.name IS NOT NULL
GROUP BY 1
"""


def pull_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's current state and time to merge."""
    return lifecycles.pull_request_outcomes(
        load(spark, data_dir, "stored_events"), sequence="row_seq"
    )


PULL_REQUEST_OUTCOMES_SQL = f"""
SELECT pull_request_id, last(repo.name ORDER BY event_time, row_seq) AS repo_name,
       last(new_state ORDER BY event_time, row_seq) AS state,
       min(event_time) FILTER (payload.action = 'opened') AS opened_at,
       min(event_time) FILTER (payload.action = 'merged') AS merged_at,
       {sql.seconds("opened_at", "merged_at")} AS seconds_to_merge
FROM {sql.pull_request_transitions("stored_events")}
GROUP BY pull_request_id
"""


def issue_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's time to first reply (excluding its author and bots) and time to close."""
    return lifecycles.issue_response_times(
        load(spark, data_dir, "stored_events"), sequence="row_seq"
    )


ISSUE_RESPONSE_TIMES_SQL = f"""
WITH timed AS (
    SELECT *, payload.issue.id AS issue_id, {sql.EVENT_TIME} AS event_time
    FROM stored_events WHERE issue_id IS NOT NULL AND event_time IS NOT NULL
),
openings AS (
    SELECT issue_id, repo.name AS repo_name, actor.login AS opener, event_time AS opened_at
    FROM timed WHERE type = 'IssuesEvent' AND payload.action = 'opened'
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY event_time, row_seq) = 1
)
SELECT issue_id, repo_name, opener, opened_at,
       min({sql.seconds("opened_at", "event_time")}) FILTER (
           type = 'IssueCommentEvent' AND actor.login IS NOT NULL AND actor.login IS DISTINCT FROM opener
           AND NOT {sql.IS_BOT}
       ) AS seconds_to_reply,
       min({sql.seconds("opened_at", "event_time")}) FILTER (type = 'IssuesEvent' AND payload.action = 'closed')
           AS seconds_to_close
FROM openings JOIN timed USING (issue_id)
GROUP BY issue_id, repo_name, opener, opened_at
"""


def open_issue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's daily open issue count and the date since which its oldest issue has been open."""
    return lifecycles.open_issue_backlog(
        load(spark, data_dir, "stored_events"), sequence="row_seq"
    )


OPEN_ISSUE_BACKLOG_SQL = f"""
WITH states AS (
    SELECT repo.id AS repo_id, payload.issue.id AS issue_id, {sql.EVENT_TIME} AS event_time,
           CAST(event_time AS DATE) AS day, payload.action <> 'closed' AS is_open
    FROM stored_events
    WHERE type = 'IssuesEvent' AND payload.action IN ('opened', 'reopened', 'closed')
      AND repo_id IS NOT NULL AND issue_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, issue_id, day ORDER BY event_time DESC, row_seq DESC) = 1
),
past AS (
    SELECT *, max(day) FILTER (NOT is_open) OVER (PARTITION BY repo_id, event_date, issue_id) AS last_closed
    FROM (SELECT DISTINCT repo_id, day AS event_date FROM states) JOIN states USING (repo_id)
    WHERE day <= event_date
),
issues AS (
    SELECT repo_id, event_date, arg_max(is_open, day) AS open_now,
           coalesce(arg_max(is_open, day) FILTER (day < event_date), false) AS open_before,
           min(day) FILTER (last_closed IS NULL OR day > last_closed) AS open_since
    FROM past GROUP BY repo_id, event_date, issue_id
)
SELECT repo_id, event_date, count(*) FILTER (open_now) AS open_issues,
       count(*) FILTER (open_now AND NOT open_before) AS entered,
       count(*) FILTER (open_before AND NOT open_now) AS resolved, min(open_since) AS oldest_open_date
FROM issues
GROUP BY ALL
"""


def developer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily developer retention, with cohorts defined by first activity date."""
    return trends.developer_retention(load(spark, data_dir, "stored_events"))


DEVELOPER_RETENTION_SQL = f"""
WITH activity AS (
    SELECT DISTINCT actor.login AS login, CAST({sql.EVENT_TIME} AS DATE) AS day
    FROM stored_events WHERE login <> '' AND NOT {sql.IS_BOT} AND day IS NOT NULL
),
people AS (SELECT login, min(day) AS cohort_date FROM activity GROUP BY login),
cohorts AS (SELECT cohort_date, count(*) AS cohort_size FROM people GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INT) AS days_since, cohort_size, count(*) AS active_developers,
       100 * count(*) / cohort_size AS retention_pct
FROM activity JOIN people USING (login) JOIN cohorts USING (cohort_date)
GROUP BY 1, 2, 3
"""


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of every account, repository and organization, with validity periods (SCD Type 2)."""
    return names.build_name_history(
        load(spark, data_dir, "stored_events"), Scratch(spark), sequence="row_seq"
    )


NAME_HISTORY_SQL = f"""
WITH named AS (
    SELECT 'actor' AS kind, actor.id AS entity_id, actor.login AS name, created_at, row_seq FROM stored_events
    UNION ALL SELECT 'repo', repo.id, repo.name, created_at, row_seq FROM stored_events
    UNION ALL SELECT 'org', org.id, org.login, created_at, row_seq FROM stored_events
),
sightings AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY kind, entity_id ORDER BY event_time, row_seq) AS is_new
    FROM (SELECT *, {sql.EVENT_TIME} AS event_time FROM named)
    WHERE event_time IS NOT NULL AND entity_id IS NOT NULL AND name <> ''
),
numbered AS (
    SELECT *, CAST(count_if(is_new) OVER (PARTITION BY kind, entity_id ORDER BY event_time, row_seq) AS INT) AS version
    FROM sightings
),
runs AS (
    SELECT kind, entity_id, version, name, min(event_time) AS valid_from, count(*) AS events FROM numbered GROUP BY ALL
)
SELECT kind, entity_id, version, name, valid_from,
       lead(valid_from) OVER (PARTITION BY kind, entity_id ORDER BY version) AS valid_to, events,
       arg_max(name, version) OVER (PARTITION BY kind, entity_id) AS current_name
FROM runs
"""


def approx_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active users and bots from saved daily sketches."""
    daily_sketches = sketches.daily_actor_sketches(
        load(spark, data_dir, "stored_events")
    )
    return sketches.active_actors(
        Table.save(
            daily_sketches, new_scratch_path(spark, "sketches"), ["actor_type"]
        ).read()
    )


EXACT_ACTIVE_ACTORS_SQL = f"""
SELECT active_date + CAST(days_ago AS INT) AS event_date, actor_type, count(*) FILTER (days_ago = 0) AS events,
       count(DISTINCT login) FILTER (days_ago = 0) AS daily_actors, count(DISTINCT login) AS weekly_actors
FROM (
    SELECT CAST({sql.EVENT_TIME} AS DATE) AS active_date, {sql.ACTOR_TYPE} AS actor_type, actor.login,
           unnest(range(7)) AS days_ago
    FROM stored_events WHERE active_date IS NOT NULL AND actor.login IS NOT NULL
)
GROUP BY 1, 2
HAVING events > 0
"""


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the actors and repositories that account for at least 0.5% of events, using bounded memory."""
    return sketches.heavy_hitters(load(spark, data_dir, "stored_events"))


EXACT_NAME_COUNTS_SQL = """
SELECT dimension, name, count(*) AS events, CAST(sum(count(*)) OVER (PARTITION BY dimension) AS BIGINT) AS total_events
FROM (SELECT unnest(['actor', 'repo']) AS dimension, unnest([actor.login, repo.name]) AS name FROM stored_events)
WHERE name IS NOT NULL
GROUP BY dimension, name
"""


def approx_merge_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of time to merge for each merge date."""
    return sketches.merge_time_percentiles(load(spark, data_dir, "stored_events"))


SORTED_MERGE_TIMES_SQL = f"""
SELECT CAST(merged_at AS DATE) AS merge_date, list(seconds_to_merge ORDER BY seconds_to_merge) AS seconds
FROM ({PULL_REQUEST_OUTCOMES_SQL})
WHERE seconds_to_merge IS NOT NULL
GROUP BY 1
"""
