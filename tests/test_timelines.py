"""Tests for name history, issue backlog, retention and recent activity on synthetic events with hand-computed results."""

from datetime import UTC, date, datetime
from itertools import groupby
from random import Random

from forgelake.functions.events import BOT_LABEL, HUMAN_LABEL
from forgelake.functions.times import format_iso_timestamp
from forgelake.operators import lifecycles, names, trends
from forgelake.operators.views import flatten
from forgelake.sources.dataset import TABLE_SCHEMAS
from tests.builders import at, count_rows, event, make_df


def stored(spark, *events: dict):
    rows = [{**row, "row_seq": row_seq} for row_seq, row in enumerate(events)]
    return make_df(spark, rows, TABLE_SCHEMAS["stored_events"])


def march(day: int) -> date:
    return date(2025, 3, day)


def versions(spark, scratch, *events: dict) -> list[tuple]:
    history_df = names.build_name_history(stored(spark, *events), scratch, "row_seq")
    return sorted(
        count_rows(
            history_df.withColumns(
                {col: format_iso_timestamp(col) for col in ("valid_from", "valid_to")}
            )
        ).elements()
    )


def test_name_history_adds_version_for_reused_name_and_ignores_missing_names(
    spark, scratch
):
    observations = [
        ("a", at(1)),
        ("", at(2)),
        ("a", at(3)),
        ("A", at(3)),
        ("lost", None),
        (None, at(4)),
        ("a", at(5)),
    ]
    events = [
        event("1", time=time, repo={"id": 7, "name": name}, org={"id": 7, "login": "o"})
        for name, time in observations
    ]
    assert versions(spark, scratch, *events) == [
        ("org", 7, 1, "o", at(1), None, 6, "o"),
        ("repo", 7, 1, "a", at(1), at(3), 2, "a"),
        ("repo", 7, 2, "A", at(3), at(5), 1, "a"),
        ("repo", 7, 3, "a", at(5), None, 1, "a"),
    ]


def test_name_history_merges_runs_across_ranges_for_high_volume_account(
    spark, scratch, either_join
):
    logins = (
        Random(1).choices("aab", k=60) + ["c"] * 300 + Random(2).choices("abb", k=160)
    )
    observations = [
        (login, at(i // 2 % 24, 1 + i // 48)) for i, login in enumerate(logins)
    ]
    runs = [
        list(run)
        for _, run in groupby(observations, key=lambda observation: observation[0])
    ]
    end_times = [run[0][1] for run in runs[1:]] + [None]
    events = [
        event("1", time=time, actor={"id": 1, "login": login})
        for login, time in observations
    ]
    assert versions(spark, scratch, *events) == [
        ("actor", 1, version, *run[0], end, len(run), logins[-1])
        for version, (run, end) in enumerate(zip(runs, end_times), 1)
    ]


def test_backlog_tracks_oldest_open_issue_across_closes_and_reopens(spark):
    actions_by_day = {
        1: [(1, "opened")],
        2: [(2, "opened"), (9, "closed")],
        4: [
            (3, "opened"),
            (1, "closed"),
            (1, "reopened"),
            (4, "opened"),
            (4, "closed"),
        ],
        5: [(2, "closed")],
        7: [(1, "closed")],
        8: [(3, "closed"), (1, "reopened")],
        9: [(1, "closed"), (None, "opened"), (5, "labeled")],
    }
    events = [
        event(
            "1",
            "IssuesEvent",
            at(10, day),
            repo={"id": 7},
            payload={"action": action, "issue": {"id": issue_id}},
        )
        for day, actions in actions_by_day.items()
        for issue_id, action in actions
    ]
    assert sorted(
        count_rows(
            lifecycles.open_issue_backlog(stored(spark, *events), "row_seq")
        ).elements()
    ) == [
        (7, march(1), 1, 1, 0, march(1)),
        (7, march(2), 2, 1, 0, march(1)),
        (7, march(4), 3, 1, 0, march(1)),
        (7, march(5), 2, 0, 1, march(1)),
        (7, march(7), 1, 0, 1, march(4)),
        (7, march(8), 1, 1, 1, march(8)),
        (7, march(9), 0, 0, 1, None),
    ]


def test_retention_uses_utc_dates_and_excludes_bots(spark):
    activity = [
        ("ann", at(1)),
        ("ann", at(2)),
        ("ann", "2025-03-04T23:30:00-02:00"),
        ("Ann", at(5)),
        ("bo", at(0, 5)),
    ]
    activity += [("ci[bot]", at(1)), ("", at(1)), (None, at(1)), ("cy", "soon")]
    events_df = stored(
        spark, *[event("1", time=time, login=login) for login, time in activity]
    )
    assert sorted(count_rows(trends.developer_retention(events_df)).elements()) == [
        (march(3), 0, 2, 2, 100.0),
        (march(3), 2, 2, 1, 50.0),
        (march(5), 0, 1, 1, 100.0),
    ]


def test_recent_activity_window_includes_start_and_excludes_end(spark):
    activity = [
        ("ann", at(9, 2)),
        ("ann", at(10, 2)),
        ("Copilot", "2025-03-03T11:59:59+02:00"),
        ("ann", at(10)),
    ]
    flat_df = flatten(
        stored(spark, *[event("1", time=time, login=login) for login, time in activity])
    )
    recent_df = trends.recent_activity(flat_df, datetime(2025, 3, 3, 10, tzinfo=UTC))
    assert set(
        count_rows(
            recent_df, format_iso_timestamp("hour_start"), "actor_type", "events"
        )
    ) == {
        (at(10, 2), HUMAN_LABEL, 1),
        (at(9), BOT_LABEL, 1),
    }
