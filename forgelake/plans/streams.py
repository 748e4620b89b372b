"""Plans that stream a table through a job in micro-batches, restarting once from the checkpoint."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgelake.plans import sql
from forgelake.plans.common import (
    BY_TYPE,
    EVENT_SUMMARY_COLUMNS,
    Layout,
    choose_batch_bytes,
    select_columns,
    new_scratch_path,
)
from forgelake.plans.history import snapshot_sql
from forgelake.sources.dataset import TABLE_SCHEMAS, load
from forgelake.streaming import monitors
from forgelake.streaming.replica import replicate
from forgelake.streaming.runner import MAX_BATCH_BYTES, StreamRun, stream_parquet

StreamingJob = Callable[[DataFrame, str, StreamRun], DataFrame]

# Minimum number of stream input files and maximum rows per file.
_INBOX_FILES, _ROWS_PER_FILE = 6, 500_000


def _write_stream_input(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table as files small enough to form several bounded micro-batches, and return their directory."""
    df = load(spark, data_dir, table_name)
    input_dir = new_scratch_path(spark, "inbox")
    df.write.option(
        "maxRecordsPerFile", min(_ROWS_PER_FILE, math.ceil(df.count() / _INBOX_FILES))
    ).parquet(input_dir)
    return input_dir


def _run_with_restart(
    job: StreamingJob,
    spark: SparkSession,
    data_dir: str,
    max_batch_bytes: int,
    table_name: str = "incoming_events",
) -> DataFrame:
    """Run ``job`` on a table's files for one micro-batch, then resume from its checkpoint and run to completion."""
    input_dir = _write_stream_input(spark, data_dir, table_name)
    stream = stream_parquet(
        spark,
        input_dir,
        TABLE_SCHEMAS[table_name],
        choose_batch_bytes(spark, input_dir, max_batch_bytes),
    )
    output_dir = new_scratch_path(spark, "result")
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    job(stream, output_dir, StreamRun(checkpoint_dir, max_batches=1))
    return job(stream, output_dir, StreamRun(checkpoint_dir))


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Incrementally count total and distinct events per hour and type from the incoming stream."""
    return _run_with_restart(monitors.hourly_volume, spark, data_dir, max_batch_bytes)


STREAM_HOURLY_VOLUME_SQL = f"""
SELECT {sql.HOUR_START} AS hour_start, type, count(*) AS deliveries,
       count(DISTINCT id) FILTER (NOT {sql.BLANK_ID}) AS events
FROM incoming_events
WHERE hour_start IS NOT NULL
GROUP BY 1, 2
"""


def stream_trending_repos(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Incrementally rank the ten most starred repositories per 24-hour sliding window from the incoming stream."""
    return _run_with_restart(monitors.trending_repos, spark, data_dir, max_batch_bytes)


STREAM_TRENDING_REPOS_SQL = f"""
WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, {sql.EVENT_TIME}) - to_hours(6 * unnest(range(4))) AS window_start,
           repo.name AS repo_name, id
    FROM incoming_events
    WHERE type = 'WatchEvent' AND {sql.EVENT_TIME} IS NOT NULL AND repo.name IS NOT NULL AND NOT {sql.BLANK_ID}
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT id) DESC, repo_name) AS INT) AS place,
       repo_name, count(DISTINCT id) AS stars
FROM windowed
GROUP BY window_start, repo_name
QUALIFY place <= 10
"""


def stream_quality_by_hour(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Incrementally compute quality gate metrics per arrival hour, before any data is committed."""
    return _run_with_restart(monitors.quality_by_hour, spark, data_dir, max_batch_bytes)


STREAM_QUALITY_BY_HOUR_SQL = f"""
SELECT hour_start, batch_rows AS deliveries, blank_ids, duplicate_ids, types, max_created_at,
       {sql.fresh("hour_start + INTERVAL 1 HOUR")} AS fresh,
       blank_ids = 0 AND duplicate_ids = 0 AND fresh AND types >= 2 AS passed
FROM (SELECT date_trunc('hour', {sql.RECEIVED_AT}) AS hour_start, {sql.GATE_METRICS} FROM incoming_events GROUP BY 1)
"""


def stream_pull_request_state(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Track the current state of each pull request, handling late, duplicate and out-of-order events."""
    return _run_with_restart(
        monitors.pull_request_states, spark, data_dir, max_batch_bytes
    )


STREAM_PULL_REQUEST_STATE_SQL = f"""
SELECT pull_request_id, last(repo.name ORDER BY event_time, arrival_seq) AS repo_name,
       last(new_state ORDER BY event_time, arrival_seq) AS state, max(event_time) AS changed_at,
       min(event_time) FILTER (payload.action = 'opened') AS opened_at,
       count(DISTINCT event_time) FILTER (payload.action = 'reopened') AS reopenings
FROM {sql.pull_request_transitions("incoming_events")}
GROUP BY pull_request_id
"""


def stream_change_replica(
    spark: SparkSession,
    data_dir: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Stream the full change log into a replica table and return its rows."""
    replica = _run_with_restart(
        partial(replicate, layout=layout),
        spark,
        data_dir,
        max_batch_bytes,
        "event_changes",
    )
    return select_columns(replica, *EVENT_SUMMARY_COLUMNS, "commit_time")


STREAM_CHANGE_REPLICA_SQL = f"""
SELECT {sql.SAVED_SUMMARY_COLUMNS}, commit_time FROM {snapshot_sql("(SELECT max(commit_time) FROM event_changes)")}
"""
