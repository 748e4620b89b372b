"""Plans that project, publish and look up stored events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forgelake.functions.times import format_commit_time
from forgelake.operators import trends, views
from forgelake.operators.mutations import find_by_id
from forgelake.plans import sql
from forgelake.plans.common import (
    BY_TYPE,
    COMMIT,
    EVENT_SUMMARY_COLUMNS,
    NOW,
    Layout,
    select_columns,
    create_populated_store,
    working_name,
)
from forgelake.session import configure
from forgelake.sources import catalog
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch

# Default publish time: the nightly run after the sample table's last day.
PUBLISHED_AT = datetime(2025, 3, 24, 0, 30, tzinfo=UTC)


def flat_event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the flattened stored events as the SQL view ``events_flat`` and return it."""
    return views.register_flat_view(load(spark, data_dir, "stored_events"))


FLAT_EVENT_VIEW_SQL = f"""
SELECT id, type, public, {sql.EVENT_TIME} AS event_time, CAST(event_time AS DATE) AS event_date,
       hour(event_time) AS event_hour, isodow(event_time) || strftime(event_time, '. %a') AS day_name,
       actor.login AS actor_login, {sql.ACTOR_TYPE} AS actor_type, repo.name AS repo_name, org.login AS org_login,
       coalesce(payload.action, 'action') AS action, payload.release.tag_name AS release_tag,
       payload.issue.title AS issue_title
FROM stored_events
"""


def serve_live_view(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = PUBLISHED_AT,
    loaded_at: datetime = NOW,
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Query the last 24 hours of activity in the catalog's flat view from another session, before and after a load.

    The ``stage`` is ``published`` for the stored events, and ``loaded`` after the incoming events are upserted.
    """
    reader_session = configure(spark.newSession())
    scratch = Scratch(spark)
    with working_name(spark) as table_name:

        def snapshot_activity(stage: str, now: datetime) -> DataFrame:
            activity = trends.recent_activity(
                catalog.read_flat_view(reader_session, table_name), now
            )
            return scratch.save(activity.select(lit(stage).alias("stage"), "*"))

        store = create_populated_store(spark, data_dir, layout, catalog_name=table_name)
        published = snapshot_activity("published", published_at)
        incoming_events = load(spark, data_dir, "incoming_events").drop("received_at")
        store.upsert(
            incoming_events, format_commit_time(loaded_at), arrival=["arrival_seq"]
        )
        return published.union(snapshot_activity("loaded", loaded_at))


_VIEWED_SQL = (
    f"id, nullif(type, '') AS type, created_at, {sql.ACTOR_TYPE} AS actor_type"
)
SERVE_LIVE_VIEW_SQL = f"""
WITH stages AS (
    SELECT 'published' AS stage, TIMESTAMP '2025-03-24 00:30:00' AS clock, {_VIEWED_SQL} FROM stored_events
    UNION ALL
    SELECT 'loaded', TIMESTAMP '2025-03-30 00:30:00', * EXCLUDE (commit_time)
    FROM ({sql.upserted("stored_events", "incoming_events", "arrival_seq", COMMIT, columns=_VIEWED_SQL)})
)
SELECT stage, date_trunc('hour', event_time) AS hour_start, type, actor_type, count(*) AS events
FROM (SELECT *, {sql.EVENT_TIME} AS event_time FROM stages)
WHERE event_time >= clock - INTERVAL 24 HOUR AND event_time < clock
GROUP BY ALL
"""


def push_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the push id, branch and head commit of each push."""
    return views.select_push_details(load(spark, data_dir, "stored_events"))


PUSH_DETAILS_SQL = "SELECT id, payload.push_id, payload.ref, payload.head FROM stored_events WHERE type = 'PushEvent'"


def pull_request_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number, source branch and target branch of each pull request event."""
    return views.select_pull_request_branches(load(spark, data_dir, "stored_events"))


PULL_REQUEST_BRANCHES_SQL = """
SELECT id, payload.pull_request.number, payload.pull_request.head.ref AS source_branch,
       payload.pull_request.base.ref AS target_branch
FROM stored_events
WHERE type = 'PullRequestEvent'
"""


def lookup_events_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events whose ids appear in the update requests, across all partitions."""
    matched = find_by_id(
        load(spark, data_dir, "stored_events"),
        load(spark, data_dir, "update_requests"),
        Scratch(spark),
    )
    return select_columns(matched, "row_seq", *EVENT_SUMMARY_COLUMNS, "commit_time")


LOOKUP_EVENTS_BY_ID_SQL = f"""
SELECT row_seq, {sql.EVENT_DIGEST}, commit_time
FROM stored_events
WHERE NOT {sql.BLANK_ID} AND id IN (SELECT id FROM update_requests)
"""
