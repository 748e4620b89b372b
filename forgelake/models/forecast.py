"""Hourly event volume forecasting based on daily and weekly seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
    pmod,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

from forgelake.functions.ratios import grand_total
from forgelake.functions.times import (
    epoch_hour,
    event_time,
    from_epoch_hour,
    datetime_to_epoch_hour,
    utc_date,
)
from forgelake.operators.views import prune_to_period
from forgelake.sources.scratch import Scratch


def forecast_hourly_volume(
    events: DataFrame,
    start: datetime,
    scratch: Scratch,
    training_hours: int = 336,
    horizon_hours: int = 144,
) -> DataFrame:
    """Return hourly ``forecast_events`` and ``actual_events`` per event type for ``horizon_hours`` from ``start``.

    The model is trained only on the ``training_hours`` before ``start``. Rare event types are too noisy to model
    individually, so total volume is forecast once and allocated by each type's share of events in the training window.
    """
    start_hour = datetime_to_epoch_hour(start)
    events = prune_to_period(
        events,
        start - timedelta(hours=training_hours),
        start + timedelta(hours=horizon_hours),
    )
    by_type_and_hour = events.groupBy("type", epoch_hour(event_time()).alias("hour"))
    counts = scratch.save(by_type_and_hour.agg(count("*").alias("events")).dropna())
    training = counts.where(
        col("hour").between(start_hour - training_hours, start_hour - 1)
    )
    hours = events.sparkSession.range(
        start_hour - training_hours, start_hour + horizon_hours, numPartitions=1
    ).toDF("hour")
    totals = hours.join(
        training.groupBy("hour").agg(F.sum("events").alias("events")), "hour", "left"
    )
    observed = when(col("hour") < start_hour, coalesce("events", lit(0)))
    total_forecast = _fit_seasonal_model(totals.select("hour", observed.alias("seen")))

    horizon = explode(
        sequence(lit(start_hour), lit(start_hour + horizon_hours - 1)).cast(
            "array<bigint>"
        )
    )
    type_totals = training.groupBy("type").agg(F.sum("events").alias("events"))
    return (
        type_totals.select(
            "type", (col("events") / grand_total("events")).alias("share")
        )
        .withColumn("hour", horizon)
        .join(total_forecast, "hour")
        .join(counts, ["type", "hour"], "left")
        .select(
            "type",
            from_epoch_hour(col("hour")).alias("hour_start"),
            coalesce("events", lit(0)).alias("actual_events"),
            (col("share") * col("expected")).alias("forecast_events"),
        )
    )


def _fit_seasonal_model(hourly_counts: DataFrame) -> DataFrame:
    """Estimate the ``expected`` count per ``hour`` as a weekday or weekend level times an hour-of-day factor.

    The input has one row per hour, with ``seen`` populated only for training hours. The initial fit uses medians for
    the factors. The refit averages only the hours close to that fit, so outages and spikes do not distort the forecast.
    """
    day_type_window = Window.partitionBy(
        weekday(utc_date(from_epoch_hour(col("hour")))) >= 5
    )
    hour_of_day_window = Window.partitionBy(pmod("hour", 24))
    observed = col("seen")
    level = col("level")
    factor = col("factor")

    def refit(
        fixed_term: Column, window: WindowSpec, initial_estimate: Column
    ) -> Column:
        observed_sum, fixed_sum = (
            F.sum(when(col("is_usual"), value)).over(window)
            for value in (observed, fixed_term)
        )
        return coalesce(try_divide(observed_sum, fixed_sum), initial_estimate)

    return (
        hourly_counts.withColumn(
            "level",
            coalesce(
                avg(observed).over(day_type_window),
                avg(observed).over(Window.partitionBy()),
            ),
        )
        .withColumn(
            "factor",
            coalesce(
                median(try_divide(observed, level)).over(hour_of_day_window), lit(1.0)
            ),
        )
        .withColumn(
            "is_usual",
            F.abs(observed - level * factor)
            <= level * factor / 2 + 3 * sqrt(level * factor + 1),
        )
        .withColumn("level", refit(factor, day_type_window, level))
        .select(
            "hour", (level * refit(level, hour_of_day_window, factor)).alias("expected")
        )
    )
