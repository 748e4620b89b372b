"""Tests that sketch-based estimates stay within their stated error bounds."""

import math

import pytest
from pyspark.sql.functions import col, lit, struct, when

from forgelake.operators import sketches
from forgelake.plans import insights
from tests.compare import dataset_path, sql_rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data) -> str:
    return odd_data if request.param == "odd" else dataset_path("sf0.1")


def test_approx_active_actors_within_five_percent(spark, data_dir):
    estimates = {
        row[:3]: row[3:]
        for row in insights.approx_active_actors(spark, data_dir).collect()
    }
    exact = sql_rows(data_dir, insights.EXACT_ACTIVE_ACTORS_SQL)
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    }


def test_heavy_hitters_include_all_frequent_names_and_exclude_infrequent(
    spark, data_dir
):
    estimates = {
        row[:2]: row for row in insights.approx_heavy_hitters(spark, data_dir).collect()
    }
    for dimension, name, event_count, total in sql_rows(
        data_dir, insights.EXACT_NAME_COUNTS_SQL
    ):
        if row := estimates.pop((dimension, name), None):
            assert event_count >= 0.004 * total
            assert (row.estimated_events, row.total_events) == (
                pytest.approx(event_count, abs=0.001 * total),
                total,
            )
        else:
            assert event_count < 0.005 * total
    assert not estimates


def test_heavy_hitters_detected_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = col("id")
    login = (
        when(row_id < 1500, "early")
        .when(row_id >= 298_500, "late")
        .when(row_id % 260 == 0, "light")
    )
    login = login.otherwise(row_id.cast("string"))
    events_df = spark.range(300_000, numPartitions=3).select(
        struct(login.alias("login")).alias("actor"),
        struct(lit(None).cast("string").alias("name")).alias("repo"),
    )
    estimates = dict(
        sketches.heavy_hitters(events_df).select("name", "estimated_events").collect()
    )
    assert estimates == pytest.approx({"early": 1500, "late": 1500}, abs=300)


def test_merge_time_percentiles_within_one_percent_rank_error(spark, data_dir):
    rows_by_date = {
        row.merge_date: row
        for row in insights.approx_merge_time_percentiles(spark, data_dir).collect()
    }
    exact = dict(sql_rows(data_dir, insights.SORTED_MERGE_TIMES_SQL))
    assert rows_by_date.keys() == exact.keys() != set()
    for merge_date, sorted_seconds in exact.items():
        _, count, *estimates = rows_by_date[merge_date]
        assert count == len(sorted_seconds)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in sorted_seconds[min_rank - 1 : max_rank]
