"""Plans for partitioning, compacting and registering the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, lit

from forgelake.functions.ratios import percent_of_total
from forgelake.jobs.compaction import append_by_commit, compact, file_counts
from forgelake.operators import profiling, views
from forgelake.operators.mutations import upsert
from forgelake.plans import sql
from forgelake.plans.common import (
    BY_TYPE,
    Layout,
    select_columns,
    create_populated_store,
    working_name,
    new_scratch_path,
)
from forgelake.schema import EVENT_COLUMNS
from forgelake.sources import catalog
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table


def write_partitioned_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incoming events partitioned by type, then read them back and profile each partition."""
    written = Table.save(
        load(spark, data_dir, "incoming_events"),
        new_scratch_path(spark, "events"),
        ["type"],
    ).read()
    return written.groupBy("type").agg(
        count("*").alias("events"),
        count_distinct("id").alias("distinct_ids"),
        F.min("created_at").alias("min_created_at"),
        F.max("created_at").alias("max_created_at"),
        coalesce(F.sum(length("payload.comment.body")), lit(0)).alias("comment_chars"),
    )


WRITE_PARTITIONED_BY_TYPE_SQL = """
SELECT nullif(type, '') AS type, count(*) AS events, count(DISTINCT id) AS distinct_ids,
       min(created_at) AS min_created_at, max(created_at) AS max_created_at,
       CAST(coalesce(sum(length(payload.comment.body)), 0) AS BIGINT) AS comment_chars
FROM incoming_events
GROUP BY 1
"""


def write_partitioned_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored events partitioned by UTC event date, and report the row distribution across partitions."""
    written = create_populated_store(spark, data_dir, ["event_date"]).read()
    daily_stats = written.groupBy("event_date").agg(
        count("*").alias("events"),
        count_distinct("type").alias("types"),
        F.min("created_at").alias("min_created_at"),
        F.max("created_at").alias("max_created_at"),
    )
    return daily_stats.withColumn("share_pct", percent_of_total("events"))


WRITE_PARTITIONED_BY_DATE_SQL = f"""
SELECT CAST({sql.EVENT_TIME} AS DATE) AS event_date, count(*) AS events, count(DISTINCT type) AS types,
       min(created_at) AS min_created_at, max(created_at) AS max_created_at,
       100 * count(*) / (SELECT count(*) FROM stored_events) AS share_pct
FROM stored_events
GROUP BY 1
"""


def partition_layout_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare partition layouts by skew and by how much stored data an upsert of the incoming events would rewrite."""
    stored = load(spark, data_dir, "stored_events")
    incoming_versions = load(spark, data_dir, "incoming_events").select(
        "id", "created_at"
    )
    upsert_result = upsert(
        stored, incoming_versions, Scratch(spark), arrival=(), stored_order=["row_seq"]
    )
    return profiling.compare_partition_layouts(stored, upsert_result.removed)


PARTITION_LAYOUT_COSTS_SQL = f"""
WITH versions AS (
    SELECT id, created_at, row_seq FROM stored_events UNION ALL SELECT id, created_at, NULL FROM incoming_events
),
marked AS (
    SELECT nullif(type, '') AS type, CAST({sql.EVENT_TIME} AS DATE) AS event_date,
           coalesce(id IN (SELECT id FROM incoming_events), false) AND row_seq NOT IN (
               SELECT row_seq FROM {sql.latest_per_key("versions", "row_seq DESC NULLS FIRST")} WHERE row_seq IS NOT NULL
           ) AS is_replaced
    FROM stored_events
),
parts AS (
    SELECT 'type' AS layout, count(*) AS size, bool_or(is_replaced) AS is_rewritten FROM marked GROUP BY type
    UNION ALL SELECT 'event_date', count(*), bool_or(is_replaced) FROM marked GROUP BY event_date
    UNION ALL SELECT 'type, event_date', count(*), bool_or(is_replaced) FROM marked GROUP BY type, event_date
)
SELECT layout, count(*) AS partitions, 100 * max(size) / sum(size) AS largest_pct,
       count(*) FILTER (is_rewritten) AS rewritten_partitions,
       100 * sum(if(is_rewritten, size, 0)) / sum(size) AS rewritten_pct
FROM parts
GROUP BY layout
"""


def read_issue_and_pr_partitions(
    spark: SparkSession, data_dir: str, layout: Layout = BY_TYPE
) -> DataFrame:
    """Read issue and pull request events from the saved table, using partition pruning to skip other types."""
    tickets = views.tickets(create_populated_store(spark, data_dir, layout).read())
    return select_columns(
        tickets, "row_seq", "id", "type", "created_at", "action", "ticket_number"
    )


READ_ISSUE_AND_PR_PARTITIONS_SQL = """
SELECT row_seq, id, type, created_at, payload.action AS action,
       if(type = 'IssuesEvent', payload.issue.number, payload.pull_request.number) AS ticket_number
FROM stored_events
WHERE type IN ('PullRequestEvent', 'IssuesEvent')
"""


def register_and_sync_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type through the catalog after registration, after an append and after re-registration."""
    table = Table.save(
        load(spark, data_dir, "stored_events").select(*EVENT_COLUMNS),
        new_scratch_path(spark, "events"),
    )
    scratch = Scratch(spark)
    with working_name(spark) as table_name:

        def register_and_count(stage: str) -> DataFrame:
            catalog.register(table, table_name)
            counts = (
                spark.table(table_name).groupBy("type").agg(count("*").alias("events"))
            )
            return scratch.save(counts.select(lit(stage).alias("stage"), "*"))

        registered = register_and_count("registered")
        table.append(load(spark, data_dir, "incoming_events").select(*EVENT_COLUMNS))
        appended = register_and_count("appended")
        catalog.unregister(spark, table_name)
        return registered.union(appended).union(register_and_count("reregistered"))


REGISTER_AND_SYNC_CATALOG_SQL = """
SELECT stage, nullif(type, '') AS type, count(*) AS events
FROM (
    SELECT unnest(['registered', 'appended', 'reregistered']) AS stage, type FROM stored_events
    UNION ALL
    SELECT unnest(['appended', 'reregistered']), type FROM incoming_events
)
GROUP BY 1, 2
"""


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored events in separate files per commit, compact them, and count rows and files by partition."""
    events = load(spark, data_dir, "stored_events")
    table = Table.create(
        spark, new_scratch_path(spark, "events"), events.schema, partition_by=["type"]
    )
    append_by_commit(table, events)
    files_before = Scratch(spark).save(file_counts(table))
    compact(table)
    counts = table.read().groupBy("type", "commit_time").agg(count("*").alias("events"))
    for column_name, file_stats in {
        "files_before": files_before,
        "files_after": file_counts(table),
    }.items():
        files_per_type = file_stats.select(
            col("type").alias("partition"), col("files").alias(column_name)
        )
        counts = counts.join(
            files_per_type, col("type").eqNullSafe(col("partition"))
        ).drop("partition")
    return counts


# File counts depend on the cluster, so this query covers only the other columns.
ROWS_PER_TYPE_AND_COMMIT_SQL = """
SELECT nullif(type, '') AS type, commit_time, count(*) AS events FROM stored_events GROUP BY 1, 2
"""
