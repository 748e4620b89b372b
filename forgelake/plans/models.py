"""Plans that train models on the stored events. A plan's reference SQL covers all columns except the model output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelake.models.bots import score_accounts
from forgelake.models.forecast import forecast_hourly_volume
from forgelake.models.merges import score_pull_requests
from forgelake.models.segments import segment_repos
from forgelake.models.tastes import recommend
from forgelake.plans import sql
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch

# Default training cutoff: two weeks into the sample table, which holds out the third week for prediction.
TRAINING_CUTOFF = datetime(2025, 3, 17, tzinfo=UTC)


def bot_behaviour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active account for bot-like behaviour, to detect automation that the login-based rule misses."""
    return score_accounts(load(spark, data_dir, "stored_events"), Scratch(spark))


ACTIVE_ACCOUNTS_SQL = f"""
SELECT actor.login AS actor_login, count(*) AS events, {sql.IS_BOT} AS is_bot
FROM stored_events
WHERE actor.login IS NOT NULL
GROUP BY ALL
HAVING events >= 5
"""


def pull_request_merge_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict whether each pull request opened at or after ``cutoff`` will be merged."""
    return score_pull_requests(
        load(spark, data_dir, "stored_events"), cutoff, Scratch(spark)
    )


LATE_PULL_REQUESTS_SQL = f"""
SELECT pull_request_id, min(event_time) FILTER (payload.action = 'opened') AS opened_at,
       max(new_state = 'merged') FILTER (new_state <> 'open') AS merged
FROM {sql.pull_request_transitions("stored_events")}
GROUP BY pull_request_id
HAVING opened_at >= TIMESTAMP '2025-03-17 00:00:00'
"""


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast six days of hourly volume per type from the two weeks before ``start``."""
    return forecast_hourly_volume(
        load(spark, data_dir, "stored_events"), start, Scratch(spark)
    )


ACTUAL_HOURLY_VOLUME_SQL = f"""
WITH counts AS (SELECT type, {sql.HOUR_START} AS hour_start, count(*) AS seen FROM stored_events GROUP BY 1, 2),
cells AS (
    SELECT DISTINCT type, TIMESTAMP '2025-03-17 00:00:00' + to_hours(unnest(range(144))) AS hour_start
    FROM counts
    WHERE type IS NOT NULL AND counts.hour_start BETWEEN '2025-03-03 00:00:00' AND '2025-03-16 23:00:00'
)
SELECT type, hour_start, coalesce(seen, 0) AS actual_events FROM cells LEFT JOIN counts USING (type, hour_start)
"""


def repo_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active repositories by their mix of pushes, pull requests, issues, comments, stars and forks."""
    return segment_repos(load(spark, data_dir, "stored_events"), Scratch(spark))


ACTIVITY_SHARES_SQL = """
SELECT repo.id AS repo_id, count(*) AS events,
       count(*) FILTER (type = 'PushEvent') / events AS push_share,
       count(*) FILTER (type = 'PullRequestEvent') / events AS pull_request_share,
       count(*) FILTER (type = 'IssuesEvent') / events AS issue_share,
       count(*) FILTER (type = 'IssueCommentEvent') / events AS comment_share,
       count(*) FILTER (type = 'WatchEvent') / events AS star_share,
       count(*) FILTER (type = 'ForkEvent') / events AS fork_share
FROM stored_events
WHERE repo.id IS NOT NULL
GROUP BY 1
HAVING events >= 5
"""


def recommend_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten repositories to each user with at least one star or fork, using collaborative filtering."""
    return recommend(load(spark, data_dir, "stored_events"), Scratch(spark))
