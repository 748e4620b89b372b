"""Data profiling reports: archives, schema drift, reconciliation, completeness, partitioning and arrival delays."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    grouping,
    inline,
    is_variant_null,
    isnull,
    lit,
    min_by,
    nullif,
    stack,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from forgelake.functions.events import is_blank
from forgelake.functions.ratios import percent
from forgelake.functions.times import event_time, hour_start, seconds_between, utc_date
from forgelake.operators.landing import PUBLISHING_LAG
from forgelake.operators.parsing import (
    ACCEPTED,
    BLANK,
    REJECTED_STATUSES,
    parse_lines,
    with_documents,
)
from forgelake.schema import EVENT_SCHEMA, leaf_paths, structs_by_prefix, walk_fields
from forgelake.session import default_settings
from forgelake.sources.archives import archive_hour
from forgelake.sources.scratch import Scratch


def archive_profile(lines: DataFrame) -> DataFrame:
    """Count blank lines, rejected lines, events, distinct ids and events outside the file's hour for each archive.

    Pre-aggregating by file and id yields the distinct id count in the same scan.
    """
    parsed = parse_lines(lines).select(
        "file_name", "status", "event.id", "event.created_at"
    )
    with_hours = parsed.withColumns(
        {"hour": hour_start(event_time()), "file_hour": archive_hour("file_name")}
    )
    is_event = col("status") == ACCEPTED
    status_conditions = {
        "total_lines": lit(True),
        "blank_lines": col("status") == BLANK,
        "bad_lines": col("status").isin(*REJECTED_STATUSES),
        "events": is_event,
    }
    time_conditions = {
        "untimed": is_event & isnull("hour"),
        "before_hour": col("hour") < col("file_hour"),
        "after_hour": col("hour") > col("file_hour"),
    }
    counts = [
        count_if(condition).alias(name)
        for name, condition in (status_conditions | time_conditions).items()
    ]
    per_id = with_hours.groupBy("file_name", "id").agg(*counts)
    return per_id.groupBy("file_name").agg(
        archive_hour("file_name").alias("hour_start"),
        *[F.sum(name).alias(name) for name in status_conditions],
        count("id").alias("distinct_ids"),
        *[F.sum(name).alias(name) for name in time_conditions],
    )


def schema_drift(
    lines: DataFrame, scratch: Scratch, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Report input fields missing from ``schema``: ``field_path``, ``line_count``, ``null_count``, ``first_file``.

    Inspects the top-level keys and the keys of every declared struct, even in lines that do not match the schema.
    Does not recurse into undeclared fields.
    """
    # JSON allows duplicate keys, but the variant parser needs this setting during both planning and execution.
    with default_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return scratch.save(_find_undeclared_fields(with_documents(lines), schema))


def _find_undeclared_fields(documents: DataFrame, schema: StructType) -> DataFrame:
    pairs = [
        expr
        for prefix in structs_by_prefix(schema)
        for expr in (lit(prefix), _object_at(prefix))
    ]
    is_declared = col("field_path").isin(
        [path for path, _ in walk_fields(schema)]
    ) & ~col("key").contains(".")
    return (
        documents.select(
            "line_seq",
            "file_name",
            stack(lit(len(pairs) // 2), *pairs).alias("prefix", "object"),
        )
        .select("line_seq", "file_name", "prefix", explode("object"))
        .withColumns(
            {"field_path": concat("prefix", "key"), "is_null": is_variant_null("value")}
        )
        .where(~is_declared)
        .groupBy("field_path", "file_name")
        .agg(
            count("*").alias("lines"),
            count_if("is_null").alias("nulls"),
            F.min("line_seq").alias("first_line"),
        )
        .groupBy("field_path")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("nulls").alias("null_count"),
            min_by("file_name", "first_line").alias("first_file"),
        )
    )


def _object_at(prefix: str) -> Column:
    """Extract the JSON object at the path ``prefix`` as a map, or null if there is none."""
    return try_variant_get(
        "document", f"$.{prefix}".rstrip("."), "map<string, variant>"
    )


def reconcile(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each ``archived`` event id as missing, stale, current or ahead in the ``stored`` table."""

    def summarize_by_id(events: DataFrame, prefix: str) -> DataFrame:
        grouped = events.where(~is_blank("id")).groupBy("id")
        return grouped.agg(
            count("*").alias(f"{prefix}_rows"),
            F.max("created_at").alias(f"{prefix}_created_at"),
        )

    table_time = col("table_created_at")
    archive_time = col("archive_created_at")
    status = (
        when(col("table_rows") == 0, "missing")
        .when(table_time.eqNullSafe(archive_time), "current")
        .when(table_time.isNull() | (table_time < archive_time), "stale")
        .otherwise("ahead")
    )
    joined = (
        summarize_by_id(archived, "archive")
        .join(summarize_by_id(stored, "table"), "id", "left")
        .fillna(0, "table_rows")
    )
    return joined.select(
        "id",
        "archive_rows",
        "table_rows",
        archive_time,
        table_time,
        status.alias("status"),
    )


def profile_field_completeness(
    events: DataFrame, struct_col: str = "payload"
) -> DataFrame:
    """Count total (``events``) and non-null (``filled``) values per ``type`` and leaf field of ``struct_col``."""
    paths = leaf_paths(StructType([events.schema[struct_col]]))
    non_null_counts = [
        struct(lit(path).alias("field_path"), count(path).alias("filled"))
        for path in paths
    ]
    counts = events.groupBy("type").agg(
        count("*").alias("events"), array(*non_null_counts).alias("fills")
    )
    return counts.select("type", "events", inline("fills")).select(
        "type",
        "field_path",
        "events",
        "filled",
        percent(col("filled"), col("events")).alias("fill_pct"),
    )


def compare_partition_layouts(stored: DataFrame, replaced: DataFrame) -> DataFrame:
    """Compare partitioning by type, by date and by both, given a table and the rows a typical load replaces.

    For each ``layout``, reports the number of ``partitions``, the largest partition's share of the table, and the
    partition count and share of the table that the load must rewrite. Rows are counted once by type and date, then
    rolled up for each layout.
    """
    keys = [
        nullif("type", lit("")).alias("type"),
        utc_date(event_time()).alias("event_date"),
    ]
    combined = stored.select(*keys, lit(True).alias("is_stored")).union(
        replaced.select(*keys, lit(False))
    )
    counts = combined.groupBy("type", "event_date").agg(
        count_if("is_stored").alias("size"),
        bool_or(~col("is_stored")).alias("is_rewritten"),
    )
    layout = concat_ws(
        ", ", *[when(grouping(name) == 0, name) for name in ("type", "event_date")]
    )
    partitions = counts.groupingSets(
        [["type"], ["event_date"], ["type", "event_date"]], "type", "event_date"
    ).agg(
        layout.alias("layout"),
        F.sum("size").alias("size"),
        bool_or("is_rewritten").alias("is_rewritten"),
    )
    return partitions.groupBy("layout").agg(
        count("*").alias("partitions"),
        percent(F.max("size"), F.sum("size")).alias("largest_pct"),
        count_if("is_rewritten").alias("rewritten_partitions"),
        percent(
            F.sum(col("size") * col("is_rewritten").cast("int")), F.sum("size")
        ).alias("rewritten_pct"),
    )


def profile_arrival_delays(
    deliveries: DataFrame, lag: timedelta = PUBLISHING_LAG
) -> DataFrame:
    """Count deliveries received before their event time, within ``lag`` of it, or later, by arrival date."""
    delay = col("delay")
    lag_seconds = lag.total_seconds()
    return (
        deliveries.withColumn("delay", seconds_between(event_time(), "received_at"))
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("deliveries"),
            count_if(delay.isNull()).alias("untimed"),
            count_if(delay < 0).alias("early"),
            count_if(delay.between(0, lag_seconds)).alias("within_lag"),
            count_if(delay > lag_seconds).alias("late"),
            F.max(delay).alias("max_lag_seconds"),
        )
    )
