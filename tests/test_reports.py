"""Tests for charts, trends, lifecycles and profiles using synthetic events and hand-computed expected results."""

import json
from datetime import UTC, date, datetime

import pytest

from forgelake.functions.times import format_iso_timestamp
from forgelake.jobs.dashboard import refresh
from forgelake.operators import charts, lifecycles, profiling, trends
from forgelake.operators.views import flatten
from forgelake.schema import DELIVERY_SCHEMA
from forgelake.sources.dataset import TABLE_SCHEMAS, load
from tests.builders import at, count_rows, event, make_df


@pytest.fixture
def stored(spark):
    """Return a factory that builds an events DataFrame with ``row_seq`` assigned in input order."""

    def make_events_df(*events: dict):
        records = [{**row, "row_seq": seq} for seq, row in enumerate(events)]
        return make_df(spark, records, TABLE_SCHEMAS["stored_events"])

    return make_events_df


def on(
    repo: str | None,
    kind: str = "PushEvent",
    time: str | None = at(10),
    login="ann",
    **payload,
) -> dict:
    return event("1", kind, time, login, repo={"name": repo}, payload=payload)


def rows(df) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps formatted as ISO strings."""
    columns = [
        format_iso_timestamp(name) if dtype == "timestamp" else name
        for name, dtype in df.dtypes
    ]
    return sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )


def test_top_repos_breaks_ties_by_name_with_nulls_last(stored):
    names = ["z", "z", None, *"jihgfedcb", "B"]
    leaderboard = rows(charts.top_repos(flatten(stored(*map(on, names)))))
    assert leaderboard == [
        (1, "z", 2),
        *[(rank, name, 1) for rank, name in enumerate("Bbcdefghi", start=2)],
    ]


def test_nulls_count_as_developer_and_repo_but_not_org(stored):
    logins = [None, None, "x[bot]", "Copilot", "copilot"]
    orgs = [None, "", " ", "acme", "acme"]
    flat_df = flatten(
        stored(
            *[
                event("1", login=login, org={"login": org})
                for login, org in zip(logins, orgs)
            ]
        )
    )
    assert rows(charts.top_developers(flat_df)) == [(1, None, 2), (2, "copilot", 1)]
    assert rows(charts.top_bots(flat_df)) == [(1, "Copilot", 1), (2, "x[bot]", 1)]
    assert rows(charts.top_orgs(flat_df)) == [(1, "acme", 2), (2, " ", 1)]
    assert rows(charts.top_repos(flat_df)) == [(1, None, 5)]
    assert rows(charts.human_bot_share(flat_df)) == [
        ("Automation & Bots", 2, 40),
        ("Human Developers", 3, 60),
    ]


def test_timezone_offsets_shift_events_across_midnight(stored):
    times = [
        "2025-03-10T01:30:00+02:00",
        "2025-03-09T23:59:59Z",
        "2025-03-09T19:00-05:00",
        "soon",
    ]
    flat_df = flatten(stored(*[on("a", time=time) for time in times]))
    assert rows(charts.activity_heatmap(flat_df)) == [
        ("1. Mon", 0, 1),
        ("7. Sun", 23, 2),
        (None, None, 1),
    ]
    assert rows(charts.total_events(flat_df)) == [
        (at(23, 9), 2, 4),
        (at(0, 10), 1, 4),
        (None, 1, 4),
    ]


def test_tied_types_share_rank_and_null_type_can_rank_first(stored):
    flat_df = flatten(
        stored(*[on("a", event_type) for event_type in [None, None, "A", "A", "B"]])
    )
    assert rows(charts.type_share(flat_df)) == [
        (1, "A", 2, 40),
        (1, None, 2, 40),
        (3, "B", 1, 20),
    ]
    assert rows(charts.hourly_volume(flat_df, top_types=2)) == [
        (at(10), "A", 2),
        (at(10), None, 2),
    ]


def test_rates_are_null_for_zero_denominator(stored):
    closed_by_bot = on("a", "IssuesEvent", login="x[bot]", action="closed")
    events_df = stored(on("a", "PullRequestEvent", action="opened"), closed_by_bot)
    assert rows(charts.pull_request_lifecycle(flatten(events_df))) == [
        (1, 0, 0, 100, 0, 0, None)
    ]
    assert rows(charts.issue_resolution(flatten(events_df))) == [(0, 1, None)]
    assert rows(charts.pull_request_lifecycle(flatten(stored()))) == [
        (0, 0, 0, None, None, None, None)
    ]
    assert rows(trends.repo_scorecard(events_df)) == [
        ("a", 2, 1, 50, 0, 0, 0, None, None)
    ]


def test_published_charts_match_charts_computed_directly_from_events(
    spark, odd_data, stored, path
):
    tied_df = stored(
        *[
            event("0", event_type, "2040-01-01T00:00:00Z")
            for event_type in ("B", "C", "A")
        ]
    )
    events_df = load(spark, odd_data, "stored_events").unionByName(tied_df)
    snapshot = refresh(events_df, path)
    assert [
        event_type for _, _, event_type, _ in rows(snapshot.chart("recent_events"))[:3]
    ] == ["B", "C", "A"]
    for name in snapshot.chart_names:
        assert count_rows(snapshot.chart(name)) == count_rows(
            getattr(charts, name)(flatten(events_df, "row_seq"))
        ), name


def test_surge_requires_over_twice_median_and_gap_requires_baseline(stored):
    baseline_events = [
        on("a", time=at(hour, day)) for hour in (0, 1, 2) for day in (3, 5, 7, 9)
    ]
    current_events = [on("a", time=at(hour, 10)) for hour in (0, 0, 1, 1, 1, 3)]
    first_hour = datetime(2025, 3, 10, tzinfo=UTC)
    last_hour = datetime(2025, 3, 10, 4, tzinfo=UTC)
    report = [
        row[1:]
        for row in rows(
            trends.hourly_surges(
                stored(*baseline_events, *current_events), first_hour, last_hour
            )
        )
    ]
    assert report == [
        (2, 1, "normal"),
        (3, 1, "surge"),
        (0, 1, "gap"),
        (1, 0, "normal"),
        (0, 0, "normal"),
    ]


def test_star_breakouts_compare_against_previous_calendar_day(stored):
    times = [at(1, 3), "2025-03-04T01:00:00+02:00", at(1, 4), at(1, 6), None]
    events_df = stored(
        *[on("a", "WatchEvent", time) for time in times], on(None, "WatchEvent")
    )
    expected = [
        (date(2025, 3, 3), 1, "a", 2, 0, 2),
        (date(2025, 3, 6), 1, "a", 1, 0, 1),
    ]
    assert rows(trends.star_breakouts(events_df)) == expected


def test_pull_request_outcomes_handle_reopens_ties_and_missing_open_events(stored):
    transitions = [
        (1, 9, "opened"),
        (1, 10, "closed"),
        (1, 10, "reopened"),
        (2, 9, "merged"),
        (3, 9, "opened"),
    ]
    transitions += [
        (3, 11, "merged"),
        (4, 9, "merged"),
        (4, 10, "opened"),
        (None, 9, "opened"),
    ]
    events = [
        on("a", "PullRequestEvent", at(hour), action=action, pull_request={"id": pr_id})
        for pr_id, hour, action in transitions
    ]
    assert rows(lifecycles.pull_request_outcomes(stored(*events), "row_seq")) == [
        (1, "a", "open", at(9), None, None),
        (2, "a", "merged", None, at(9), None),
        (3, "a", "merged", at(9), at(11), 7200),
        (4, "a", "open", at(10), at(9), None),
    ]


def test_issue_response_counts_only_later_comments_from_other_humans(stored):
    comments = [(8, "bo"), (10, "ann"), (10, "x[bot]"), (10, None), (12, "bo")]
    events_df = stored(
        *[
            on("a", "IssuesEvent", at(9), action="opened", issue={"id": issue_id})
            for issue_id in (1, 2)
        ],
        *[
            on("a", "IssueCommentEvent", at(hour), login, issue={"id": 1})
            for hour, login in comments
        ],
        *[
            on("a", "IssuesEvent", at(9), action="closed", issue={"id": issue_id})
            for issue_id in (1, 3)
        ],
    )
    expected = [(1, "a", "ann", at(9), 10_800, 0), (2, "a", "ann", at(9), None, None)]
    assert rows(lifecycles.issue_response_times(events_df, "row_seq")) == expected


def test_archive_profile_counts_lines_by_category_and_hour(spark):
    times = {
        "1": "2025-03-03T00:59:59+01:00",
        "2": "2025-03-03T01:00:00+01:00",
        "3": at(1),
        None: None,
    }
    lines = [json.dumps(event(key, time=time)) for key, time in times.items()] + [
        json.dumps(event("2", time=at(0)))
    ]
    archive_rows = [
        {"file_name": "2025-03-03-0.json.gz", "line": line}
        for line in [*lines, " ", "[]"]
    ]
    (profile,) = rows(
        profiling.archive_profile(
            make_df(spark, archive_rows, TABLE_SCHEMAS["archive_lines"])
        )
    )
    assert profile[1:] == (at(0), 7, 1, 1, 5, 3, 1, 1, 1)


def test_delay_equal_to_allowed_lag_is_not_late(spark):
    delivery_fields = {"received_at": datetime(2025, 3, 4, 1, tzinfo=UTC)}
    times = [at(22), "2025-03-03T21:59:59.5Z", at(1, 4), at(2, 4), ""]
    deliveries_df = make_df(
        spark,
        [event("1", time=time, **delivery_fields) for time in times],
        DELIVERY_SCHEMA,
    )
    assert rows(profiling.profile_arrival_delays(deliveries_df)) == [
        (date(2025, 3, 4), 5, 1, 1, 2, 1, 10_800.5)
    ]


def test_reconcile_compares_latest_event_versions(stored):
    archived_df = stored(
        *[event(key) for key in ("1", "2", "3", "4", " ")], event("5", time=None)
    )
    stored_df = stored(
        event("2", time=None),
        event("3"),
        event("3", time=at(9)),
        event("4", time=at(11)),
        event("5"),
    )
    statuses = dict(
        profiling.reconcile(archived_df, stored_df).select("id", "status").collect()
    )
    assert statuses == {
        "1": "missing",
        "2": "stale",
        "3": "current",
        "4": "ahead",
        "5": "ahead",
    }
