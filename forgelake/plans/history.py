"""Commit history plans: time travel, retention and restores on a change log, and commit times of live rows."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from forgelake.jobs.store import EventStore, StoreSettings
from forgelake.operators import changelog, commits
from forgelake.plans import sql
from forgelake.plans.common import (
    BY_TYPE,
    CHANGE_SUMMARY_COLUMNS,
    COMMIT,
    EVENT_SUMMARY_COLUMNS,
    NOW,
    Layout,
    select_columns,
    create_scratch_change_log,
    new_scratch_path,
)
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table

# Default reference time for time-based retention: noon on the day of the sample log's last commit.
CLEANING_TIME = datetime(2025, 3, 24, 12, tzinfo=UTC)


def _nth_latest_commit_sql(n: int) -> str:
    return f"(SELECT min(commit_time) FROM (SELECT DISTINCT commit_time FROM event_changes ORDER BY 1 DESC LIMIT {n}))"


def snapshot_sql(commit_time: str) -> str:
    """Build a subquery for the latest version of each non-deleted id as of the SQL expression ``commit_time``."""
    return f"""(
        SELECT * FROM event_changes WHERE commit_time <= {commit_time}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_time DESC, change_seq DESC) = 1 AND op <> 'D'
    )"""


def _retained_sql(cutoff: str) -> str:
    return f"""
    SELECT {", ".join(CHANGE_SUMMARY_COLUMNS)}
    FROM (SELECT * FROM {snapshot_sql(cutoff)} UNION ALL SELECT * FROM event_changes WHERE commit_time > {cutoff})
    """


def table_as_of_commit(
    spark: SparkSession, data_dir: str, commit_time: str | None = None
) -> DataFrame:
    """Return the table snapshot as of ``commit_time``, by default two commits before the latest."""
    changes = load(spark, data_dir, "event_changes")
    snapshot = changelog.as_of(
        changes, commit_time or changelog.nth_newest_commit(changes, 3)
    )
    return select_columns(snapshot, *EVENT_SUMMARY_COLUMNS, "commit_time")


TABLE_AS_OF_COMMIT_SQL = f"SELECT {sql.EVENT_DIGEST}, commit_time FROM {snapshot_sql(_nth_latest_commit_sql(3))}"


def retain_last_commits(
    spark: SparkSession, data_dir: str, commit_count: int = 5
) -> DataFrame:
    """Prune the saved change log to the rows needed to read the last ``commit_count`` commits, and return them."""
    change_log = create_scratch_change_log(spark, data_dir)
    change_log.retain_commits(commit_count)
    return select_columns(change_log.read(), *CHANGE_SUMMARY_COLUMNS)


RETAIN_LAST_COMMITS_SQL = _retained_sql(_nth_latest_commit_sql(5))


def retain_last_hours(
    spark: SparkSession, data_dir: str, now: datetime = CLEANING_TIME, hours: float = 72
) -> DataFrame:
    """Prune the saved change log to the rows needed for time travel over the last ``hours`` hours, and return them."""
    change_log = create_scratch_change_log(spark, data_dir)
    change_log.retain_hours(now, hours)
    return select_columns(change_log.read(), *CHANGE_SUMMARY_COLUMNS)


RETAIN_LAST_HOURS_SQL = _retained_sql("'20250321120000000'")


def changes_between_commits(
    spark: SparkSession,
    data_dir: str,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Return the net inserts, updates and deletes between two commits, by default the fifth latest and the latest."""
    changes = load(spark, data_dir, "event_changes")
    net_changes = changelog.net_changes(
        changes, since or changelog.nth_newest_commit(changes, 5), Scratch(spark), until
    )
    return net_changes.select(
        "id",
        "change_kind",
        col("old.created_at").alias("old_created_at"),
        col("new.created_at").alias("new_created_at"),
        col("old.payload.action").alias("old_action"),
        col("new.payload.action").alias("new_action"),
    )


_CONTENT_SQL = "to_json(struct_pack(type, public, created_at, actor, repo, org, payload)) AS content"
CHANGES_BETWEEN_COMMITS_SQL = f"""
WITH older AS (SELECT *, {_CONTENT_SQL} FROM {snapshot_sql(_nth_latest_commit_sql(5))}),
newer AS (SELECT *, {_CONTENT_SQL} FROM {snapshot_sql(_nth_latest_commit_sql(1))})
SELECT id,
       CASE WHEN older.content IS NULL THEN 'insert' WHEN newer.content IS NULL THEN 'delete' ELSE 'update' END
           AS change_kind,
       older.created_at AS old_created_at, newer.created_at AS new_created_at,
       older.payload.action AS old_action, newer.payload.action AS new_action
FROM older FULL JOIN newer USING (id)
WHERE older.content IS DISTINCT FROM newer.content
"""


def restore_to_commit(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    commit_time: str = COMMIT,
) -> DataFrame:
    """Revert commits after ``target`` (default: the last three), save the table and return the compensating changes."""
    change_log = create_scratch_change_log(spark, data_dir)
    compensating_changes = change_log.restore(
        target or change_log.nth_newest_commit(4), commit_time
    )
    Table.save(
        change_log.as_of(commit_time).drop("op", "change_seq"),
        new_scratch_path(spark, "restored"),
    )
    return select_columns(
        compensating_changes, "id", "op", *EVENT_SUMMARY_COLUMNS[1:], "commit_time"
    )


RESTORE_TO_COMMIT_SQL = f"""
WITH touched AS (SELECT id FROM event_changes WHERE commit_time > {_nth_latest_commit_sql(4)}),
wanted AS {snapshot_sql(_nth_latest_commit_sql(4))}
SELECT id, 'U' AS op, type, created_at, {sql.ALIASED_COLUMNS}, '{COMMIT}' AS commit_time FROM wanted SEMI JOIN touched USING (id)
UNION ALL
SELECT id, 'D', type, created_at, NULL, NULL, NULL, '{COMMIT}'
FROM {snapshot_sql(_nth_latest_commit_sql(1))} ANTI JOIN wanted USING (id)
"""


def roll_back_load(
    spark: SparkSession, data_dir: str, now: datetime = NOW, layout: Layout = BY_TYPE
) -> DataFrame:
    """Upsert the incoming events, then roll back that commit, as required after a failed quality gate.

    Return row counts per event type at the ``before``, ``loaded`` and ``restored`` stages, all read from the final
    table and its history.
    """
    stored_events = load(spark, data_dir, "stored_events")
    store = EventStore.save(
        stored_events, new_scratch_path(spark, "events"), StoreSettings(layout)
    )
    stage_commits = {"before": store.last_commit, "loaded": store.next_stamp(now)}
    store.upsert(
        load(spark, data_dir, "incoming_events").drop("received_at"),
        stage_commits["loaded"],
        ["arrival_seq"],
    )
    stage_commits["restored"] = store.next_stamp(now)
    store.restore(stage_commits["before"], stage_commits["restored"])
    snapshots = [
        store.as_of(commit_time).select(lit(stage).alias("stage"), "type")
        for stage, commit_time in stage_commits.items()
    ]
    return (
        reduce(DataFrame.union, snapshots)
        .groupBy("stage", "type")
        .agg(count("*").alias("events"))
    )


ROLL_BACK_LOAD_SQL = f"""
SELECT stage, nullif(type, '') AS type, count(*) AS events
FROM (
    SELECT unnest(['before', 'restored']) AS stage, type FROM stored_events
    UNION ALL
    SELECT 'loaded', type FROM ({sql.upserted("stored_events", "incoming_events", "arrival_seq", COMMIT)})
)
GROUP BY 1, 2
"""


def commit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each commit in the change log, including delete-only commits and those later overwritten."""
    return changelog.build_commit_timeline(load(spark, data_dir, "event_changes"))


COMMIT_TIMELINE_SQL = f"""
WITH steps AS (
    SELECT id, commit_time, count(*) AS changes, arg_max(op, change_seq) <> 'D' AS is_present
    FROM event_changes GROUP BY id, commit_time
),
effects AS (
    SELECT commit_time, CAST(sum(changes) AS BIGINT) AS changes,
           count(*) FILTER (is_present AND NOT was_present) AS inserted,
           count(*) FILTER (is_present AND was_present) AS updated,
           count(*) FILTER (NOT is_present AND was_present) AS deleted
    FROM (SELECT *, lag(is_present, 1, false) OVER (PARTITION BY id ORDER BY commit_time) AS was_present FROM steps)
    GROUP BY commit_time
),
live AS (SELECT commit_time, count(*) AS survivors FROM {snapshot_sql(_nth_latest_commit_sql(1))} GROUP BY commit_time)
SELECT effects.*, CAST(sum(inserted - deleted) OVER (ORDER BY commit_time) AS BIGINT) AS table_rows,
       coalesce(survivors, 0) AS live_rows
FROM effects LEFT JOIN live USING (commit_time)
"""


def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's record count and latest commit."""
    return commits.status(load(spark, data_dir, "stored_events"))


TABLE_STATUS_SQL = "SELECT count(*) AS total_records, max(commit_time) AS latest_commit FROM stored_events"


def rows_per_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live rows written by each commit, latest commit first."""
    return commits.count_rows_per_commit(load(spark, data_dir, "stored_events"))


ROWS_PER_COMMIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY commit_time DESC) AS INT) AS place, commit_time, count(*) AS live_rows
FROM stored_events
GROUP BY commit_time
"""


def recent_commits(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most recent commit times found on live rows."""
    return commits.count_rows_per_commit(
        load(spark, data_dir, "stored_events"), limit
    ).drop("live_rows")


RECENT_COMMITS_SQL = (
    f"SELECT place, commit_time FROM ({ROWS_PER_COMMIT_SQL}) WHERE place <= 5"
)


def latest_commit_rows(
    spark: SparkSession, data_dir: str, commit_time: str | None = None
) -> DataFrame:
    """Return the rows written by one commit, by default the latest, for incremental consumers."""
    commit_rows = commits.get_commit_rows(
        load(spark, data_dir, "stored_events"), commit_time
    )
    return select_columns(commit_rows, "row_seq", *EVENT_SUMMARY_COLUMNS, "commit_time")


LATEST_COMMIT_ROWS_SQL = f"""
SELECT row_seq, {sql.EVENT_DIGEST}, commit_time
FROM stored_events
WHERE commit_time = (SELECT max(commit_time) FROM stored_events)
"""
