"""Plans that run data quality checks on stored and incoming events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelake.operators import profiling, quality
from forgelake.operators.commits import get_commit_rows
from forgelake.plans import sql
from forgelake.schema import EVENT_SCHEMA, leaf_paths
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch

# Default reference time for the quality gate: shortly after the sample table's last commit.
GATE_TIME = datetime(2025, 3, 24, 1, tzinfo=UTC)


def quality_gate(
    spark: SparkSession, data_dir: str, now: datetime = GATE_TIME
) -> DataFrame:
    """Run five checks on the latest commit: volume, keys, duplicates, freshness and partition coverage.

    ``forgelake gate`` logs this report for a real table, and fails on the first failed check or if there is no commit.
    """
    return quality.check_batch(
        get_commit_rows(load(spark, data_dir, "stored_events")), now
    )


QUALITY_GATE_SQL = f"""
WITH batch AS (
    SELECT {sql.GATE_METRICS} FROM stored_events WHERE commit_time = (SELECT max(commit_time) FROM stored_events)
)
SELECT 1 AS check_no, 'volume' AS check_name, batch_rows AS observed, NULL AS min_created_at, NULL AS max_created_at,
       batch_rows > 0 AS passed FROM batch
UNION ALL SELECT 2, 'keys', blank_ids, NULL, NULL, blank_ids = 0 FROM batch
UNION ALL SELECT 3, 'duplicates', duplicate_ids, NULL, NULL, duplicate_ids = 0 FROM batch
UNION ALL SELECT 4, 'freshness', NULL, min_created_at, max_created_at, {sql.fresh("TIMESTAMP '2025-03-24 01:00:00'")}
          FROM batch
UNION ALL SELECT 5, 'partitions', types, NULL, NULL, types >= 2 FROM batch
"""


def quality_gate_every_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and the first failed check per commit, to validate a backlog loaded in several commits."""
    return quality.check_every_commit(load(spark, data_dir, "stored_events"))


_MADE_AT_SQL = "try_strptime(commit_time, '%Y%m%d%H%M%S%g')"
QUALITY_GATE_EVERY_COMMIT_SQL = f"""
SELECT commit_time, batch_rows, blank_ids, duplicate_ids, min_created_at, max_created_at,
       {sql.fresh(_MADE_AT_SQL)} AS fresh, types, {sql.first_failure(_MADE_AT_SQL)} AS first_failure
FROM (SELECT commit_time, {sql.GATE_METRICS} FROM stored_events GROUP BY commit_time)
"""


def quality_offending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that fail quality checks, one row per violation, so that they can be repaired."""
    violations = quality.offending_rows(
        load(spark, data_dir, "stored_events"), Scratch(spark)
    )
    return violations.select("row_seq", "problem", "commit_time", "id")


QUALITY_OFFENDING_ROWS_SQL = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY id, commit_time) AS in_commit, count(*) OVER (PARTITION BY id) AS in_table
    FROM stored_events
)
SELECT * FROM (
    SELECT row_seq,
           unnest([
               if({sql.BLANK_ID}, 'blank_id', NULL),
               if(NOT {sql.BLANK_ID} AND in_commit > 1, 'duplicate_in_commit', NULL),
               if(NOT {sql.BLANK_ID} AND in_table > in_commit, 'duplicate_across_commits', NULL),
               if({sql.EVENT_TIME} IS NULL, 'unreadable_time', NULL),
               if(coalesce(type, '') = '', 'no_type', NULL)
           ]) AS problem,
           commit_time, id
    FROM counted
)
WHERE problem IS NOT NULL
"""


def payload_fill_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload field completeness per event type, to detect fields that are no longer populated."""
    return profiling.profile_field_completeness(load(spark, data_dir, "stored_events"))


PAYLOAD_FILL_BY_TYPE_SQL = " UNION ALL ".join(f"""
    SELECT type, '{path}' AS field_path, count(*) AS events, count({path}) AS filled, 100 * filled / events AS fill_pct
    FROM stored_events GROUP BY type
    """ for path in leaf_paths(EVENT_SCHEMA) if path.startswith("payload."))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per day, including how many incoming events exceed the three-hour safety lag."""
    return profiling.profile_arrival_delays(load(spark, data_dir, "incoming_events"))


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST({sql.RECEIVED_AT} AS DATE) AS received_date, count(*) AS deliveries,
       count(*) FILTER (delay IS NULL) AS untimed, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 10800) AS within_lag, count(*) FILTER (delay > 10800) AS late,
       max(delay) AS max_lag_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us({sql.EVENT_TIME})) / 1000000 AS delay FROM incoming_events)
GROUP BY 1
"""
