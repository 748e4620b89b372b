"""Tests for the passing and failing cases of each quality gate check."""

from datetime import UTC, datetime, timedelta

import pytest

from forgelake.errors import QualityGateFailed
from forgelake.operators.commits import get_commit_rows
from forgelake.operators.quality import QualityGate, certify
from forgelake.schema import TEXT, extended
from tests.builders import SLIM_SCHEMA, at, event, make_df

NOW = datetime(2025, 3, 4, 10, tzinfo=UTC)
VALID_EVENTS = [event("1", "A", at(10)), event("2", "B", at(1, day=1))]


def make_events_of_two_types(created_at: str | None) -> list[dict]:
    return [event("1", "A", created_at), event("2", "B", created_at)]


@pytest.mark.parametrize(
    "rows",
    [
        VALID_EVENTS,
        make_events_of_two_types("2031-01-01T00:00:00Z"),
        make_events_of_two_types("2025-03-03T02:00:00-08:00"),
    ],
)
def test_freshness_passes_when_latest_event_is_at_most_one_day_old(spark, rows):
    report = certify(make_df(spark, rows), NOW)
    assert [(check.check_name, check.observed) for check in report] == [
        ("volume", 2),
        ("keys", 0),
        ("duplicates", 0),
        ("freshness", None),
        ("partitions", 2),
    ]


@pytest.mark.parametrize(
    ("rows", "check", "observed"),
    [
        ([], "volume", 0),
        (VALID_EVENTS + [event(None), event(""), event(" \t"), event("1")], "keys", 3),
        (VALID_EVENTS + [event("1"), event("1")], "duplicates", 2),
        (make_events_of_two_types("2025-03-03T09:59:59Z"), "freshness", None),
        (make_events_of_two_types(None), "freshness", None),
        (VALID_EVENTS + [event("3", time="n/a")], "freshness", None),
        ([event("1", "A"), event("2", None)], "partitions", 1),
    ],
)
def test_error_includes_first_failed_check_and_full_report(
    spark, rows, check, observed
):
    with pytest.raises(QualityGateFailed) as exc_info:
        certify(make_df(spark, rows), NOW)
    first_failure = next(row for row in exc_info.value.report if not row.passed)
    assert (exc_info.value.check, first_failure.check_name, first_failure.observed) == (
        check,
        check,
        observed,
    )
    assert len(exc_info.value.report) == 5


def test_older_commits_are_ignored(spark):
    rows = [{**row, "commit_time": "2"} for row in VALID_EVENTS] + [
        event(None, commit_time="1"),
        event("1", commit_time="1"),
    ]
    assert (
        certify(
            get_commit_rows(
                make_df(spark, rows, extended(SLIM_SCHEMA, commit_time=TEXT))
            ),
            NOW,
        )[0].observed
        == 2
    )


def test_thresholds_are_configurable(spark):
    report = certify(
        make_df(spark, VALID_EVENTS[1:]),
        NOW,
        QualityGate(max_age=timedelta(days=7), min_types=1),
    )
    assert all(check.passed for check in report)
