"""Reports that are updated incrementally from a stream of deliveries.

Each is a stateful aggregation that emits updated totals for the groups affected by a batch, so writes are idempotent.
By default late rows are never dropped, and state grows with the number of distinct values counted. Windowed reports
accept a watermark delay, ``lateness``, after which a window is closed and its state is evicted.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    spark_partition_id,
    stack,
    unix_micros,
    when,
    window,
)

from forgelake.functions.events import STAR, is_blank, is_event
from forgelake.functions.times import event_time, utc_date
from forgelake.operators.lifecycles import (
    last_transition,
    get_pull_request_transitions,
    action_time,
)
from forgelake.operators.mutations import RecordKey, deduplicate_by_key
from forgelake.operators.quality import QualityGate
from forgelake.operators.ranking import leaderboard_order, top_n_per_group
from forgelake.schema import LONG, extended
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table
from forgelake.streaming.runner import StreamRun


def hourly_volume(
    deliveries: DataFrame, path: str, run: StreamRun, lateness: timedelta | None = None
) -> DataFrame:
    """Maintain counts of ``deliveries`` and distinct ``events`` per event-time ``hour_start`` and ``type``."""
    timestamped_df = _with_watermark(
        deliveries.withColumn("time", event_time()), "time", lateness
    )
    windowed_df = timestamped_df.select(window("time", "1 hour"), "type", "id")
    distinct_columns = {"events": when(~is_blank("id"), col("id"))}
    totals = _running_totals(windowed_df, ["window", "type"], distinct_columns)
    report = totals.select(
        col("window.start").alias("hour_start"), "type", "deliveries", "events"
    )
    return _upsert_stream(report, "hour_start", ["type"], path, run)


def trending_repos(
    deliveries: DataFrame,
    path: str,
    run: StreamRun,
    limit: int = 10,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain the most starred repositories per 24-hour window, sliding every six hours.

    Counts only increase, so a window's new top N comes from its previous top N and the repositories updated by the
    batch. Only the top N therefore need to be stored.
    """
    stars = deliveries.where(is_event(STAR) & isnotnull("repo.name") & ~is_blank("id"))
    timestamped_df = _with_watermark(
        stars.withColumn("time", event_time()), "time", lateness
    )
    windowed_df = timestamped_df.select(
        window("time", "24 hours", "6 hours"), col("repo.name").alias("repo_name"), "id"
    )
    counts = (
        _deduplicate_stream(windowed_df)
        .groupBy("window", "repo_name")
        .agg(count("*").alias("stars"))
        .select(col("window.start").alias("window_start"), "repo_name", "stars")
    )

    def get_top_repos(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, "window_start", *leaderboard_order("stars", "repo_name"), limit=limit
        )

    stored_df = _upsert_stream(
        counts, "window_start", ["repo_name"], path, run, prune=get_top_repos
    )
    return get_top_repos(stored_df).select(
        "window_start", "place", "repo_name", "stars"
    )


def quality_by_hour(
    deliveries: DataFrame,
    path: str,
    run: StreamRun,
    gate: QualityGate = QualityGate(),
    lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain quality gate metrics and results per arrival hour, evaluated as of the end of that hour."""
    windowed_df = _with_watermark(deliveries, "received_at", lateness).select(
        window("received_at", "1 hour"),
        "id",
        "type",
        "created_at",
        is_blank("id").alias("is_blank"),
    )
    totals = _running_totals(
        windowed_df,
        ["window"],
        {"distinct_ids": col("id"), "types": col("type")},
        count_if("is_blank").alias("blank_ids"),
        count("id").alias("ids"),
        F.max("created_at").alias("max_created_at"),
    )
    metrics = {
        "batch_rows": col("deliveries"),
        "duplicate_ids": col("ids") - col("distinct_ids"),
    }
    hour_end = col("window.end")
    report = totals.withColumns(metrics).select(
        col("window.start").alias("hour_start"),
        "deliveries",
        "blank_ids",
        "duplicate_ids",
        "types",
        "max_created_at",
        gate.verdicts(hour_end)["freshness"].alias("fresh"),
        gate.first_failure(hour_end).isNull().alias("passed"),
    )
    return _upsert_stream(report, "hour_start", [], path, run)


def pull_request_states(deliveries: DataFrame, path: str, run: StreamRun) -> DataFrame:
    """Track and return the current state of each pull request.

    The table at ``path`` is a change feed: each ``batch_id`` partition holds the pull requests affected by that batch.
    """
    transitions = get_pull_request_transitions(deliveries).select(
        "pull_request_id", "action", "event_time", "arrival_seq", "repo"
    )
    totals = _running_totals(
        transitions,
        ["pull_request_id"],
        {"reopenings": unix_micros(action_time("reopened")).cast("string")},
        last_transition("arrival_seq").alias("last"),
        F.min(action_time("opened")).alias("opened_at"),
    )
    changed_at = col("last.event_time").alias("changed_at")
    states = totals.select(
        "pull_request_id",
        "last.repo_name",
        "last.state",
        changed_at,
        "opened_at",
        "reopenings",
    )
    change_feed = Table.open_or_create(
        deliveries.sparkSession,
        path,
        extended(states.schema, batch_id=LONG),
        ["batch_id"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_feed.overwrite_partitions(
            batch_df.withColumn("batch_id", lit(batch_id)), arranged=True
        )

    run.consume(states, write_batch)
    return deduplicate_by_key(
        change_feed.read(),
        RecordKey(("pull_request_id",), ("batch_id",), required=None),
    ).drop("batch_id")


def _with_watermark(
    df: DataFrame, time_column: str, lateness: timedelta | None
) -> DataFrame:
    return (
        df
        if lateness is None
        else df.withWatermark(time_column, f"{int(lateness.total_seconds())} seconds")
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Spark does no map-side deduplication before shuffling a stream. To avoid skew, rows are first salted with their
    input partition id and deduplicated, so at most one copy per task reaches the final deduplication.
    """
    return (
        df.withColumn("_task", spark_partition_id())
        .dropDuplicates()
        .drop("_task")
        .dropDuplicates()
    )


def _running_totals(
    df: DataFrame,
    keys: Sequence[str],
    distinct_columns: Mapping[str, Column],
    *aggregates: Column,
) -> DataFrame:
    """Compute the ``deliveries`` count, exact distinct counts and additional ``aggregates``, grouped by ``keys``.

    ``distinct_columns`` maps output names to string columns whose distinct non-null values are counted. Streaming does
    not support distinct aggregates, so a stateful deduplication emits each value's first occurrence, which is unioned
    with the input rows and counted. State is thus distributed by value and no group stores a set. The first-occurrence
    rows are null in all other columns, so ``aggregates`` must ignore nulls.
    """
    stack_args = [
        arg for name, value in distinct_columns.items() for arg in (lit(name), value)
    ]
    unpivoted_df = df.select(
        *keys,
        stack(lit(len(distinct_columns)), *stack_args).alias("_counter", "_value"),
    )
    first_occurrences = _deduplicate_stream(
        unpivoted_df.where(isnotnull("_value"))
    ).drop("_value")
    combined_df = df.withColumn("_counter", lit("deliveries")).unionByName(
        first_occurrences, allowMissingColumns=True
    )
    counts = [
        count_if(col("_counter") == name).alias(name)
        for name in ("deliveries", *distinct_columns)
    ]
    return combined_df.groupBy(*keys).agg(*counts, *aggregates)


def _upsert_stream(
    updates: DataFrame,
    time_column: str,
    dimensions: Sequence[str],
    path: str,
    run: StreamRun,
    prune: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert a stream keyed by ``time_column`` and ``dimensions``, rewriting only the day partitions in each batch."""
    updates = updates.withColumn("day", utc_date(time_column))
    table = Table.open_or_create(updates.sparkSession, path, updates.schema, ["day"])
    key = RecordKey((time_column, *dimensions), version=("_is_new",), required=None)

    def merge_updates(stored_df: DataFrame, updated_df: DataFrame) -> DataFrame:
        versions = stored_df.unionByName(
            updated_df.withColumn("_is_new", lit(True)), allowMissingColumns=True
        )
        return prune(deduplicate_by_key(versions, key))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(table.spark) as scratch:
            table.merge_partitions(scratch.save(batch_df), merge_updates)

    run.consume(updates, upsert_batch)
    return table.read().drop("day")
