"""Approximate aggregations using Spark's built-in sketches, whose size is bounded regardless of data volume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from forgelake.functions.events import actor_type
from forgelake.functions.times import event_time, utc_date
from forgelake.operators.lifecycles import pull_request_outcomes

# 2**14 registers make a sketch of at most 16 KiB with a standard error of 0.8%.
ACTOR_SKETCH_BITS = 14

# Pre-merge frequent-items sketches in this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def daily_actor_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact ``events`` count and a mergeable HLL ``actors`` sketch per date and actor type."""
    login = col("actor.login")
    # Hash the logins because the sketch ignores empty strings.
    actor_sketch = hll_sketch_agg(xxhash64(login), ACTOR_SKETCH_BITS)
    return (
        events.where(login.isNotNull())
        .groupBy(
            utc_date(event_time()).alias("event_date"),
            actor_type(login).alias("actor_type"),
        )
        .agg(count("*").alias("events"), actor_sketch.alias("actors"))
        .dropna()
    )


def active_actors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each date's ``daily_actors`` and its ``weekly_actors`` over the trailing ``days``, including that date.

    A date may have several sketches, such as one per load.
    """
    is_same_day = col("days_ago") == 0
    return (
        sketches.withColumn("days_ago", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("event_date", "days_ago").alias("event_date"), "actor_type")
        .agg(
            F.sum(when(is_same_day, col("events"))).alias("events"),
            hll_sketch_estimate(hll_union_agg(when(is_same_day, col("actors")))).alias(
                "daily_actors"
            ),
            hll_sketch_estimate(hll_union_agg("actors")).alias("weekly_actors"),
        )
        .where(isnotnull("events"))
    )


def heavy_hitters(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find actors and repositories with at least ``min_share`` of the events where that dimension is non-null.

    There are no false negatives, and nothing below ``min_share - tolerance`` is reported. Regardless of input order,
    ``estimated_events`` never underestimates and overestimates by at most ``tolerance`` times ``total_events``. Only
    sketches are shuffled.
    """
    # A frequent-items sketch has an error of at most 3.5 / max_items_tracked of the total; allow a 2x safety margin.
    max_items_tracked = math.ceil(7 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    partial_sketch = call_function(
        "approx_top_k_accumulate", "name", lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(max_items_tracked)
    )
    top_items = call_function("approx_top_k_estimate", "sketch", lit(top_k))
    return (
        events.select(col("actor.login").alias("actor"), col("repo.name").alias("repo"))
        .unpivot([], ["actor", "repo"], "dimension", "name")
        .dropna()
        .groupBy("dimension", spark_partition_id() % _MERGE_GROUPS)
        .agg(partial_sketch.alias("sketch"), count("*").alias("events"))
        .groupBy("dimension")
        .agg(merged_sketch.alias("sketch"), F.sum("events").alias("total_events"))
        .select(
            "dimension",
            inline(top_items).alias("name", "estimated_events"),
            "total_events",
        )
        .where(
            col("estimated_events") >= (min_share - tolerance / 2) * col("total_events")
        )
    )


def merge_time_percentiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 time to merge a pull request, in seconds, per ``merge_date``."""
    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = percentile_approx(
        "seconds_to_merge", list(percentiles.values()), round(1 / rank_error)
    )
    columns = [estimates[index].alias(name) for index, name in enumerate(percentiles)]
    return (
        pull_request_outcomes(events)
        .where(isnotnull("seconds_to_merge"))
        .groupBy(utc_date("merged_at").alias("merge_date"))
        .agg(count("*").alias("pull_requests"), *columns)
    )
