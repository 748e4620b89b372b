"""Trend reports: hourly volume anomalies, star growth, developer retention and repository metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    datediff,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    sort_array,
    unix_date,
    when,
)

from forgelake.functions.events import (
    FORK,
    ISSUE,
    PULL_REQUEST,
    RELEASE,
    STAR,
    is_bot,
    is_event,
    is_human,
)
from forgelake.functions.ratios import percent
from forgelake.functions.times import (
    epoch_hour,
    event_time,
    from_epoch_hour,
    datetime_to_epoch_hour,
    hour_start,
    utc_date,
)
from forgelake.operators.ranking import leaderboard_order, top_n_per_group
from forgelake.operators.views import EventFilter, prune_to_period

BASELINE_DAYS = 7


def hourly_surges(
    events: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    surge_factor: float = 2,
) -> DataFrame:
    """Compare each hour's event count with the median for the same hour of day over the previous seven days.

    Both ``first_hour`` and ``last_hour`` are inclusive. When the ``baseline`` is positive, ``status`` is ``gap`` for an
    hour with no events and ``surge`` above ``surge_factor`` times the baseline. In all other cases it is ``normal``.
    """
    start = datetime_to_epoch_hour(first_hour)
    end = datetime_to_epoch_hour(last_hour)
    hour_spine = events.sparkSession.range(
        start - 24 * BASELINE_DAYS, end + 1, numPartitions=1
    ).toDF("hour")
    events = prune_to_period(
        events, first_hour - timedelta(days=BASELINE_DAYS), last_hour
    )
    counts = events.groupBy(epoch_hour(event_time()).alias("hour")).agg(
        F.count("*").alias("events")
    )
    baseline_window = (
        Window.partitionBy(pmod("hour", 24))
        .orderBy("hour")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    median = get(
        sort_array(collect_list("events").over(baseline_window)), BASELINE_DAYS // 2
    )
    count = col("events")
    baseline = col("baseline")
    status = (
        when((baseline > 0) & (count == 0), "gap")
        .when((baseline > 0) & (count > surge_factor * baseline), "surge")
        .otherwise("normal")
    )
    return (
        hour_spine.join(counts, "hour", "left")
        .fillna(0, "events")
        .withColumn("baseline", median)
        .where(col("hour") >= start)
        .select(
            from_epoch_hour(col("hour")).alias("hour_start"),
            "events",
            "baseline",
            status.alias("status"),
        )
    )


def star_breakouts(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the repositories with the largest day-over-day increase in ``stars`` for each date."""
    daily_stars = (
        events.where(is_event(STAR))
        .groupBy(
            col("repo.name").alias("repo_name"),
            utc_date(event_time()).alias("event_date"),
        )
        .agg(F.count("*").alias("stars"))
        .dropna()
    )
    previous_day_window = (
        Window.partitionBy("repo_name")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    star_gains = (
        daily_stars.withColumn(
            "previous_stars", coalesce(F.sum("stars").over(previous_day_window), lit(0))
        )
        .withColumn("gain", col("stars") - col("previous_stars"))
        .where(col("gain") > 0)
    )
    top_repos = top_n_per_group(
        star_gains, "event_date", *leaderboard_order("gain", "repo_name"), limit=limit
    )
    return top_repos.select(
        "event_date", "place", "repo_name", "stars", "previous_stars", "gain"
    )


def repo_scorecard(events: DataFrame) -> DataFrame:
    """Compute the dashboard metrics for each repository with a non-null name.

    Pre-aggregating by repository and login reduces skew from busy repositories and yields the distinct developer count.
    """
    conditions = {
        "events": lit(True),
        "stars": is_event(STAR),
        "forks": is_event(FORK),
        "releases": is_event(RELEASE),
        "merged": is_event(PULL_REQUEST, "merged"),
        "decided": is_event(PULL_REQUEST, "merged", "closed"),
        "opened": is_event(ISSUE, "opened"),
        "closed": is_event(ISSUE, "closed"),
    }
    per_actor = (
        events.where(isnotnull("repo.name"))
        .groupBy(col("repo.name").alias("repo_name"), col("actor.login").alias("login"))
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    is_bot_actor = is_bot(col("login"))
    return per_actor.groupBy("repo_name").agg(
        F.sum("events").alias("events"),
        F.count(when(~is_bot_actor, col("login"))).alias("developers"),
        percent(
            F.sum(when(is_bot_actor, col("events")).otherwise(0)), F.sum("events")
        ).alias("bot_pct"),
        *[F.sum(name).alias(name) for name in ("stars", "forks", "releases")],
        percent(F.sum("merged"), F.sum("decided")).alias("merge_rate_pct"),
        percent(F.sum("closed"), F.sum("opened")).alias("close_rate_pct"),
    )


def recent_activity(
    flat_events: DataFrame, now: datetime, period: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count flattened events by ``hour_start``, ``type`` and ``actor_type`` over the ``period`` before ``now``."""
    recent = EventFilter(since=now - period, until=now).apply(flat_events)
    grouped = recent.groupBy(
        hour_start("event_time").alias("hour_start"), "type", "actor_type"
    )
    return grouped.agg(F.count("*").alias("events"))


def developer_retention(events: DataFrame) -> DataFrame:
    """Compute active developers and retention by ``cohort_date`` (the first active date) and ``days_since`` then.

    Developers are identified by exact login, and events without a timestamp are ignored. Only each developer's set of
    UTC dates is shuffled, regardless of their event count.
    """
    active_dates = (
        events.where(is_human(col("actor.login")))
        .groupBy("actor.login")
        .agg(collect_set(utc_date(event_time())).alias("dates"))
        .withColumn("cohort_date", array_min("dates"))
        .select("cohort_date", explode("dates").alias("date"))
    )
    days_since = datediff("date", "cohort_date").alias("days_since")
    active_count = col("active_developers")
    counts = active_dates.groupBy("cohort_date", days_since).agg(
        F.count("*").alias("active_developers")
    )
    # Every cohort member is active on day 0, so the maximum daily count is the cohort size.
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max(active_count).over(Window.partitionBy("cohort_date"))
    )
    retention_pct = (100 * active_count / col("cohort_size")).alias("retention_pct")
    return with_cohort_size.select(
        "cohort_date", "days_since", "cohort_size", active_count, retention_pct
    )
