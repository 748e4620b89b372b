"""Plans that load raw archives or daily deliveries into the event table."""

from datetime import UTC, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from forgelake.errors import NothingToCommit
from forgelake.functions.times import format_commit_time, timestamp_literal, utc_date
from forgelake.jobs import ingest
from forgelake.jobs.backlog import BatchConfig, run_backlog
from forgelake.jobs.rebuild import rebuild_from_archives
from forgelake.jobs.store import EventStore, StoreSettings
from forgelake.operators import landing
from forgelake.operators.landing import LoadWindow
from forgelake.plans import sql
from forgelake.plans.common import (
    BY_TYPE,
    COMMIT,
    EVENT_SUMMARY_COLUMNS,
    NOW,
    Layout,
    choose_batch_bytes,
    create_empty_store,
    write_scratch_archives,
    select_columns,
    create_populated_store,
    working_name,
    new_scratch_path,
)
from forgelake.sources import archives
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch
from forgelake.streaming.ingest import ingest_new
from forgelake.streaming.runner import MAX_BATCH_BYTES, StreamRun

# Default backlog batch size, which splits a week of sample archives into several commits.
BACKLOG_BATCH_BYTES = 256 * 1024**2


def _hours_sql(last_hour: str) -> str:
    return f"""(
        SELECT hour_start, strftime(hour_start, '%Y-%m-%d-%-H.json.gz') AS file_name
        FROM (SELECT TIMESTAMP '{last_hour}' - to_hours(range) AS hour_start FROM range(24))
    )"""


_AUDIT_SQL = f"""(
    SELECT hour_start, file_name, max(size_bytes) AS size_bytes,
           CASE WHEN max(size_bytes) >= 1024 THEN 'ok' WHEN max(size_bytes) < 1024 THEN 'too_small' ELSE 'missing' END
               AS status
    FROM {_hours_sql("2025-03-29 21:00:00")} LEFT JOIN archive_files USING (file_name)
    GROUP BY hour_start, file_name
)"""


def _read_event_summary(store: EventStore) -> DataFrame:
    return select_columns(store.read(), *EVENT_SUMMARY_COLUMNS, "commit_time")


def daily_ingest_run(
    spark: SparkSession, data_dir: str, now: datetime = NOW, layout: Layout = BY_TYPE
) -> DataFrame:
    """Run the daily job on the stored events, and summarise the table and the new commit's quality checks.

    ``forgelake daily-staged`` runs the same job on a real table and exits with an error if a check fails.
    """
    archive_files = load(spark, data_dir, "archive_files")
    lines = load(spark, data_dir, "archive_lines")
    with working_name(spark) as table_name:
        store = create_populated_store(spark, data_dir, layout, catalog_name=table_name)
        ingest_config = ingest.IngestConfig(
            quarantine=new_scratch_path(spark, "quarantine")
        )
        run = ingest.run_daily(
            store,
            archive_files,
            lines,
            new_scratch_path(spark, "staging"),
            LoadWindow(now),
            ingest_config,
        )
    return run.summary()


DAILY_INGEST_RUN_SQL = f"""
WITH usable AS (SELECT file_name FROM {_AUDIT_SQL} WHERE status = 'ok'),
batch AS (SELECT * FROM {sql.ARCHIVED_EVENTS} SEMI JOIN usable USING (file_name)),
loaded AS ({sql.upserted("stored_events", "batch", "line_seq", COMMIT)})
SELECT (SELECT count(*) FROM usable) AS usable_files, (SELECT count(*) FROM loaded) AS table_rows, *,
       {sql.first_failure("TIMESTAMP '2025-03-30 00:30:00'")} AS first_failure
FROM (SELECT {sql.GATE_METRICS} FROM loaded WHERE commit_time = '{COMMIT}')
"""


def stage_hourly_archives(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Audit the day's 24 archives, stage the usable ones, and count the staged lines for each hour."""
    archive_files = load(spark, data_dir, "archive_files")
    window = LoadWindow(now)
    usable_archives = ingest.get_usable_archives(archive_files, window)
    staged_lines = ingest.stage(
        load(spark, data_dir, "archive_lines"),
        usable_archives,
        new_scratch_path(spark, "staging"),
    )
    line_counts = staged_lines.groupBy("file_name").agg(
        count("*").alias("staged_lines")
    )
    audit = landing.audit_window(archive_files, window)
    return (
        audit.join(line_counts, "file_name", "left")
        .fillna(0, "staged_lines")
        .select(*audit.columns, "staged_lines")
    )


STAGE_HOURLY_ARCHIVES_SQL = f"""
SELECT hour_start, file_name, size_bytes, status, count(line) FILTER (status = 'ok') AS staged_lines
FROM {_AUDIT_SQL} LEFT JOIN archive_lines USING (file_name)
GROUP BY ALL
"""


def ingest_archives(
    spark: SparkSession,
    data_dir: str,
    commit_time: str = COMMIT,
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Upsert the entire archive backlog into the stored events in one commit, and return the saved table."""
    lines = archives.read_lines(spark, write_scratch_archives(spark, data_dir))
    with working_name(spark) as table_name:
        store = create_populated_store(spark, data_dir, layout, catalog_name=table_name)
        ingest.load_lines(
            store,
            lines,
            commit_time,
            ingest.IngestConfig(quarantine=new_scratch_path(spark, "quarantine")),
        )
    return _read_event_summary(store)


INGEST_ARCHIVES_SQL = sql.upserted(
    "stored_events", sql.ARCHIVED_EVENTS, "line_seq", COMMIT
)


def gated_backlog_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    max_batch_bytes: int = BACKLOG_BATCH_BYTES,
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Load all usable archives into an empty table in batches, and return the quality gate metrics for each commit.

    ``forgelake catch-up`` runs the same job on a real table and exits with an error if any commit failed a check.
    """
    archive_files = load(spark, data_dir, "archive_files")
    lines = load(spark, data_dir, "archive_lines")
    store = create_empty_store(spark, layout)
    staging_dir = new_scratch_path(spark, "staging")
    ingest_config = ingest.IngestConfig(
        quarantine=new_scratch_path(spark, "quarantine")
    )
    return run_backlog(
        store,
        archive_files,
        lines,
        staging_dir,
        now,
        BatchConfig(max_batch_bytes),
        ingest_config,
    ).summary()


GATED_BACKLOG_RUN_SQL = f"""
WITH RECURSIVE named AS (
    SELECT file_name, try_strptime(file_name, '%Y-%m-%d-%H.json.gz') AS hour_start, max(size_bytes) AS size
    FROM archive_files GROUP BY file_name
),
usable AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_start) AS place
    FROM named WHERE size >= 1024 AND file_name = strftime(hour_start, '%Y-%m-%d-%-H.json.gz')
),
dealt(place, file_name, batch_no, total) AS (
    SELECT place, file_name, 1, size FROM usable WHERE place = 1
    UNION ALL
    SELECT usable.place, usable.file_name, batch_no + CAST(total + size > {BACKLOG_BATCH_BYTES} AS INT),
           if(total + size > {BACKLOG_BATCH_BYTES}, size, total + size)
    FROM dealt JOIN usable ON usable.place = dealt.place + 1
),
batches AS (SELECT batch_no, count(*) AS files FROM dealt GROUP BY batch_no),
loaded AS (
    SELECT id, nullif(type, '') AS type, created_at, line_seq, batch_no AS written_by
    FROM {sql.ARCHIVED_EVENTS} JOIN dealt USING (file_name)
),
so_far AS (SELECT * FROM batches JOIN loaded ON written_by <= batch_no),
states AS MATERIALIZED {sql.latest_per_key("so_far", "written_by DESC, line_seq DESC", key="batch_no, id")},
sizes AS (SELECT batch_no, count(*) AS table_rows FROM states GROUP BY batch_no),
measures AS (SELECT batch_no, {sql.GATE_METRICS} FROM states WHERE written_by = batch_no GROUP BY batch_no)
SELECT batch_no, files, coalesce(table_rows, 0) AS table_rows, coalesce(batch_rows, 0) AS batch_rows,
       coalesce(blank_ids, 0) AS blank_ids, coalesce(duplicate_ids, 0) AS duplicate_ids, coalesce(types, 0) AS types,
       {sql.fresh("TIMESTAMP '2025-03-30 00:30:00'")} AS fresh
FROM batches LEFT JOIN sizes USING (batch_no) LEFT JOIN measures USING (batch_no)
"""


def _ingest_and_count_lines(
    store: EventStore,
    raw_dir: str,
    run: StreamRun,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> int:
    try:
        return ingest_new(
            store, raw_dir, run, max_batch_bytes=max_batch_bytes
        ).loaded_lines
    except NothingToCommit:
        return 0


def ingest_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Stream the archives into an empty table, stop after the first micro-batch, resume, and return the saved table."""
    raw_dir = write_scratch_archives(spark, data_dir)
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    store = create_empty_store(spark, layout)
    batch_bytes = choose_batch_bytes(spark, raw_dir, max_batch_bytes)
    for run in (StreamRun(checkpoint_dir, max_batches=1), StreamRun(checkpoint_dir)):
        _ingest_and_count_lines(store, raw_dir, run, batch_bytes)
    return _read_event_summary(store)


# Streaming commits use wall-clock timestamps, so this query omits commit_time.
NEWEST_ARCHIVED_EVENTS_SQL = f"SELECT {sql.SAVED_SUMMARY_COLUMNS} FROM {sql.latest_per_key(sql.ARCHIVED_EVENTS, 'line_seq DESC')}"


def ingest_empty_run_breaker(
    spark: SparkSession,
    data_dir: str,
    split_at: str = "2025-03-27",
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Run the incremental load twice after the archives before ``split_at`` arrive, and twice after the rest arrive.

    Return one row per run, showing that a run without new events fails and leaves the table unchanged.
    """
    lines = load(spark, data_dir, "archive_lines")
    store = create_empty_store(spark, layout)
    scratch = Scratch(spark)
    is_before_split = col("file_name") < split_at
    raw_dir = scratch.path("raw")
    run = StreamRun(scratch.path("checkpoint"))
    run_summaries = []
    for run_no, new_lines in enumerate(
        [lines.where(is_before_split), None, lines.where(~is_before_split), None],
        start=1,
    ):
        if new_lines is not None:
            archives.append_lines(new_lines, raw_dir)
        loaded_count = _ingest_and_count_lines(store, raw_dir, run)
        run_summary = store.read().select(
            lit(run_no).alias("run_no"),
            lit(loaded_count).cast("long").alias("loaded_lines"),
            lit("committed" if loaded_count else "nothing_to_commit").alias("outcome"),
            count("*").alias("table_rows"),
        )
        run_summaries.append(scratch.save(run_summary))
    return reduce(DataFrame.union, run_summaries)


INGEST_EMPTY_RUN_BREAKER_SQL = f"""
WITH loaded AS (SELECT id, if(file_name < '2025-03-27', 1, 3) AS loaded_by FROM {sql.ARCHIVED_EVENTS})
SELECT CAST(range AS INT) AS run_no,
       count(*) FILTER (loaded_by = range) AS loaded_lines,
       if(loaded_lines = 0, 'nothing_to_commit', 'committed') AS outcome,
       count(DISTINCT id) FILTER (NOT {sql.BLANK_ID}) + count(loaded_by) FILTER ({sql.BLANK_ID}) AS table_rows
FROM range(1, 5) LEFT JOIN loaded ON loaded_by <= range
GROUP BY range
"""


def ingest_overlapping_runs(
    spark: SparkSession, data_dir: str, now: datetime = NOW, layout: Layout = BY_TYPE
) -> DataFrame:
    """Stage and load a day's archives twelve hours before ``now`` and again at ``now``, and return the saved table."""
    lines = load(spark, data_dir, "archive_lines")
    store = create_empty_store(spark, layout)
    staging_dir = new_scratch_path(spark, "staging")
    for run_at in (now - timedelta(hours=12), now):
        ingest.load_lines(
            store,
            ingest.stage(lines, LoadWindow(run_at).file_names(), staging_dir),
            format_commit_time(run_at),
        )
    return _read_event_summary(store)


INGEST_OVERLAPPING_RUNS_SQL = f"""
WITH staged AS (
    SELECT file_name, '20250329123000000' AS commit_time FROM {_hours_sql("2025-03-29 09:00:00")}
    UNION ALL
    SELECT file_name, '{COMMIT}' FROM {_hours_sql("2025-03-29 21:00:00")}
),
loaded AS (SELECT * FROM {sql.ARCHIVED_EVENTS} JOIN staged USING (file_name))
SELECT {sql.SAVED_SUMMARY_COLUMNS}, commit_time FROM {sql.latest_per_key("loaded", "commit_time DESC, line_seq DESC")}
"""


def _to_slim_schema(events: DataFrame) -> DataFrame:
    """Apply three breaking schema changes: rename a column, drop a nested field and replace a struct with a string."""
    converted_events = events.withColumns(
        {"actor": col("actor").dropFields("gravatar_id"), "org": col("org.login")}
    )
    return converted_events.withColumnRenamed("public", "is_public")


def rebuild_after_breaking_change(
    spark: SparkSession,
    data_dir: str,
    commit_time: str = COMMIT,
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Replace the catalog table with one rebuilt from the archives under a reduced schema, then read it by name."""
    raw_dir = write_scratch_archives(spark, data_dir)
    new_path = new_scratch_path(spark, "rebuilt")
    with working_name(spark) as table_name:
        create_populated_store(spark, data_dir, layout, catalog_name=table_name)
        settings = StoreSettings(layout, catalog_name=table_name)
        rebuild_from_archives(
            spark, raw_dir, new_path, commit_time, settings, convert=_to_slim_schema
        )
        rebuilt_events = select_columns(
            spark.table(table_name),
            "id",
            "type",
            "is_public",
            "created_at",
            "actor_login",
            "repo_name",
            "org",
        )
        return Scratch(spark).save(rebuilt_events)


REBUILD_AFTER_BREAKING_CHANGE_SQL = f"""
SELECT id, nullif(type, '') AS type, public AS is_public, created_at, actor.login AS actor_login,
       repo.name AS repo_name, org.login AS org
FROM {sql.latest_per_key(sql.ARCHIVED_EVENTS, "line_seq DESC")}
"""


def daily_loads_with_upkeep(
    spark: SparkSession,
    data_dir: str,
    retain_commits: int = 5,
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Upsert incoming events nightly with compaction and retention, then count each retained snapshot's rows by type."""
    incoming_events = load(spark, data_dir, "incoming_events")
    store = create_empty_store(spark, layout, retain_commits=retain_commits)
    for (day,) in sorted(
        incoming_events.select(utc_date("received_at")).distinct().collect()
    ):
        start = datetime.combine(day, time(), UTC)
        end = start + timedelta(days=1)
        batch = incoming_events.where(
            (col("received_at") >= timestamp_literal(start))
            & (col("received_at") < timestamp_literal(end))
        )
        store.upsert(
            batch.drop("received_at"),
            format_commit_time(end + timedelta(minutes=30)),
            arrival=["arrival_seq"],
        )

    def count_as_of(commit_time: str) -> DataFrame:
        written_count = count_if(col("commit_time") == commit_time).alias(
            "written_rows"
        )
        counts = (
            store.as_of(commit_time)
            .groupBy("type")
            .agg(count("*").alias("table_rows"), written_count)
        )
        return counts.select(lit(commit_time).alias("commit_time"), "*")

    return reduce(DataFrame.union, map(count_as_of, store.recent_commits or [COMMIT]))


DAILY_LOADS_WITH_UPKEEP_SQL = f"""
WITH loaded AS (
    SELECT id, nullif(type, '') AS type, created_at, arrival_seq,
           strftime({sql.RECEIVED_AT} + INTERVAL 1 DAY, '%Y%m%d003000000') AS written_at
    FROM incoming_events
),
retained AS (SELECT DISTINCT written_at AS commit_time FROM loaded ORDER BY 1 DESC LIMIT 5),
so_far AS (SELECT * FROM retained JOIN loaded ON written_at <= commit_time)
SELECT commit_time, type, count(*) AS table_rows, count(*) FILTER (written_at = commit_time) AS written_rows
FROM {sql.latest_per_key("so_far", "written_at DESC, arrival_seq DESC", key="commit_time, id")}
GROUP BY ALL
"""
