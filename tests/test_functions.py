"""Tests for the column expressions shared by all reports."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit, struct

from forgelake.functions import times
from forgelake.functions.events import is_blank, is_bot
from forgelake.functions.ratios import percent
from forgelake.sources.archives import archive_hour, archive_name
from tests.builders import make_string_df


def evaluate(spark, expression, values) -> dict:
    return dict(
        make_string_df(spark, "value", values).select("value", expression).collect()
    )


def test_parses_only_iso_timestamps_with_timezone(spark):
    expected = {
        "2025-03-09T02:30:00Z": "2025-03-09T02:30:00Z",
        "2025-03-10T03:00:00+05:30": "2025-03-09T21:30:00Z",
        "2025-03-16T16:00:00-0800": "2025-03-17T00:00:00Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59Z",
        "2025-03-03T10:00Z": "2025-03-03T10:00:00Z",
        "2025-03-03T01:15+02:00": "2025-03-02T23:15:00Z",
        "2025-03-03T10:00:07,25-01": "2025-03-03T11:00:07Z",
        "2025-03-03T10:00": None,
        "2025-03-10T10:00:00": None,
        "2025-03-10": None,
        "2025-02-30T10:00:00Z": None,
        " 2025-03-10T10:00:00Z": None,
        "": None,
        None: None,
    }
    assert (
        evaluate(
            spark,
            times.format_iso_timestamp(times.parse_iso_timestamp("value")),
            expected,
        )
        == expected
    )


def test_date_parts_use_utc_regardless_of_session_timezone(spark):
    timestamp = times.parse_iso_timestamp("value")
    expected = {
        "2025-03-03T00:00:00Z": (date(2025, 3, 3), "1. Mon", 0),
        "2025-03-09T23:59:59.999Z": (date(2025, 3, 9), "7. Sun", 23),
        "2025-03-10T01:00:00+02:00": (date(2025, 3, 9), "7. Sun", 23),
        "1969-12-31T23:59:59.5Z": (date(1969, 12, 31), "3. Wed", 23),
    }
    date_parts = struct(
        times.utc_date(timestamp),
        times.day_name(timestamp),
        times.hour_of_day(timestamp),
    )
    assert evaluate(spark, date_parts, expected) == expected


def test_commit_time_round_trips(spark):
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 123000, timezone(timedelta(hours=2)))
    commit_time = times.format_commit_time(timestamp)
    assert commit_time == "20250330003000123"
    assert times.parse_commit_time(commit_time) == timestamp
    assert evaluate(
        spark,
        times.commit_time_to_timestamp("value") == times.timestamp_literal(timestamp),
        [commit_time],
    ) == {commit_time: True}


def test_is_blank_matches_only_null_empty_or_ascii_whitespace(spark):
    expected = {
        None: True,
        "": True,
        " \t\r\n\v\f": True,
        "\xa0": False,
        " 7": False,
        "\0": False,
    }
    assert evaluate(spark, is_blank("value"), expected) == expected


def test_bot_matching_is_literal_and_case_sensitive(spark):
    bots = ["x[bot]", "a[bot]z", "Copilot", "web-flow", "github-actions"]
    humans = ["copilot", "robot", "x[BOT]", "b", "", None]
    actual = evaluate(spark, is_bot(col("value")), bots + humans)
    assert actual == dict.fromkeys(bots, True) | dict.fromkeys(humans, False)


@pytest.mark.parametrize(
    ("part", "whole", "expected"), [(1, 8, 12.5), (3, 2, 150.0), (1, 0, None)]
)
def test_percent_is_unrounded_and_null_for_zero_denominator(
    spark, part, whole, expected
):
    assert spark.range(1).select(percent(lit(part), lit(whole))).first()[0] == expected


def test_archive_names_use_unpadded_hour(spark):
    assert (
        archive_name(datetime(2025, 3, 9, 2, 59, tzinfo=UTC)) == "2025-03-09-2.json.gz"
    )
    expected = {
        "2025-03-09-2.json.gz": "2025-03-09T02:00:00Z",
        "2025-03-09-23.json.gz": "2025-03-09T23:00:00Z",
        "2025-03-09-02.json.gz": None,
        "2025-03-09-24.json.gz": None,
        "2025-02-30-2.json.gz": None,
        "2025-03-09-2.json.gz.tmp": None,
    }
    assert (
        evaluate(spark, times.format_iso_timestamp(archive_hour("value")), expected)
        == expected
    )
