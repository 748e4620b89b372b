"""Tests for EventStore commits: time travel, retention, failure recovery, compaction and rollups."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, dayofmonth, lit, raise_error, unix_seconds, when

from forgelake.errors import (
    BreakingSchemaChange,
    CommitNotRetained,
    CommitOutOfOrder,
    CommitUnfinished,
)
from forgelake.jobs.rollup import HourlyRollup
from forgelake.jobs.store import EventStore, StoreSettings
from forgelake.operators.erasure import ErasureSubjects
from forgelake.sources.table import Table
from tests.builders import (
    SLIM_SCHEMA,
    at,
    count_rows,
    event,
    make_df,
    parquet_files,
    stamp,
    make_string_df,
)


class SimulatedClusterError(Exception):
    """Injected error that simulates a cluster failure."""


def fail(*args, **options):
    raise SimulatedClusterError


def create_store(spark, path, *rows: dict, **settings) -> EventStore:
    """Create an event store and write ``rows`` as its first commit."""
    store = EventStore.create(spark, path, StoreSettings(**settings), SLIM_SCHEMA)
    store.upsert(make_df(spark, rows), stamp(1))
    return store


def state(df):
    return count_rows(df, "id", "type", "created_at", "commit_time")


def test_time_travel_returns_snapshot_of_each_retained_commit(spark, path):
    store = create_store(
        spark,
        path,
        event("1"),
        event("2", "B"),
        event("3", "C"),
        event(None),
        retain_commits=4,
    )
    operations = {
        stamp(2): lambda ts: store.upsert(
            make_df(spark, [event("1", "B", at(11)), event("2", "B", at(9))]), ts
        ),
        stamp(3): lambda ts: store.delete(make_string_df(spark, "id", ["3"]), ts),
        stamp(4): lambda ts: store.update(
            col("id") == "2", {"created_at": lit(at(10, day=5))}, ts
        ),
        stamp(5): lambda ts: store.restore(stamp(2), ts),
    }
    snapshots = {}
    for commit_time, operation in operations.items():
        operation(commit_time)
        snapshots[commit_time] = state(store.read())

    store = EventStore.open(spark, path)
    assert {
        commit_time: state(store.as_of(commit_time))
        for commit_time in store.recent_commits
    } == snapshots
    assert sorted(repr(row[:3]) for row in snapshots[stamp(5)]) == sorted(
        repr(row[:3]) for row in snapshots[stamp(2)]
    )
    assert set(count_rows(store.history.table().read(), "replaced_at")) == {
        stamp(3),
        stamp(4),
        stamp(5),
    }
    with pytest.raises(CommitNotRetained):
        store.as_of(stamp(1))


@pytest.mark.parametrize(
    ("settings", "cutoff"),
    [
        (StoreSettings(retain_commits=2), stamp(8)),
        (StoreSettings(retain_commits=5), ""),
        (StoreSettings(retain_commits=None, retain_hours=72), stamp(6)),
        (StoreSettings(retain_commits=3, retain_hours=72), stamp(1)),
    ],
)
def test_cutoff_uses_longest_retention_policy(settings, cutoff):
    assert settings.cutoff([stamp(1), stamp(8), stamp(9)]) == cutoff


def test_time_travel_raises_when_history_is_disabled(spark, path):
    with pytest.raises(CommitNotRetained, match="keeps no history"):
        create_store(spark, path, event("1"), retain_commits=None).as_of(stamp(1))


def test_commit_timestamps_must_strictly_increase(spark, path):
    store = EventStore.save(
        make_df(spark, [event("1")]).withColumn("commit_time", lit(stamp(2))), path
    )
    with pytest.raises(CommitOutOfOrder):
        store.delete(make_string_df(spark, "id", ["1"]), stamp(2))
    assert store.next_stamp(datetime(2025, 1, 1, tzinfo=UTC)) == "20250402000000001"
    assert store.read().count() == 1


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (Table, "apply"),
        (Table, "overwrite_partitions"),
        (EventStore, "_finish"),
        (EventStore, "publish"),
    ],
)
def test_upsert_can_be_retried_after_failure_at_any_step(
    spark, path, monkeypatch, owner, step
):
    store = create_store(
        spark, path, event("1"), event("2"), event("3", "C"), event(None)
    )
    initial_state = state(store.read())
    batch_df = make_df(
        spark,
        [
            event("1", "B", at(11)),
            event("3", "B", at(11)),
            event("", "B"),
            event("", "B"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedClusterError):
        patch.setattr(owner, step, fail)
        store.upsert(batch_df, stamp(2))

    store = EventStore.open(spark, path)
    store.upsert(batch_df, stamp(2))
    assert state(store.read()) == {
        ("1", "B", at(11), stamp(2)): 1,
        ("2", "PushEvent", at(10), stamp(1)): 1,
        ("3", "B", at(11), stamp(2)): 1,
        (None, "PushEvent", at(10), stamp(1)): 1,
        ("", "B", at(10), stamp(2)): 2,
    }
    assert state(store.as_of(stamp(1))) == initial_state


def test_partial_commit_blocks_reads_and_later_writes_and_can_be_rolled_back(
    spark, path, monkeypatch
):
    store = create_store(spark, path, event("1"), event("2"))
    initial_state = state(store.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedClusterError):
        patch.setattr(Table, "overwrite_partitions", fail)
        store.upsert(
            make_df(spark, [event("1", "B", at(11)), event(None, "B")]), stamp(2)
        )
    for operation in (
        store.read,
        lambda: store.as_of(stamp(1)),
        lambda: store.upsert(make_df(spark, []), stamp(3)),
    ):
        with pytest.raises(CommitUnfinished):
            operation()
    store.restore(stamp(1), stamp(3))
    assert state(store.read()) == state(store.as_of(stamp(1))) == initial_state


def test_task_failure_during_rewrite_preserves_existing_files(spark, path):
    store = create_store(spark, path, event("1"), event("2", "B"), retain_commits=None)
    files_before = parquet_files(path)
    with pytest.raises(PySparkException):
        store.update(
            lit(True),
            {"payload.action": when(col("id") == "2", raise_error("outage"))},
            stamp(2),
        )
    assert files_before <= parquet_files(path)
    assert count_rows(store.table.read(), "commit_time") == {stamp(1): 2}


def test_stale_store_picks_up_commits_from_other_writers(spark, path):
    stale_store = create_store(spark, path, event("1"))
    EventStore.open(spark, path).upsert(
        make_df(spark, [event("2")]).withColumn("note", lit("new")), stamp(2)
    )
    stale_store.delete(make_string_df(spark, "id", ["1"]), stamp(3))
    reopened_store = EventStore.open(spark, path)
    assert count_rows(reopened_store.read(), "id", "note") == {("2", "new"): 1}
    assert reopened_store.recent_commits == [stamp(1), stamp(2), stamp(3)]


def test_update_with_same_commit_time_is_idempotent(spark, path):
    store = create_store(spark, path, event("1", payload={"number": 1}))
    for _ in range(2):
        store.update(lit(True), {"payload.number": col("payload.number") + 1}, stamp(2))
    assert count_rows(store.read(), "payload.number") == {2: 1}


def test_upsert_rewrites_only_affected_date_partitions(spark, path, either_join):
    store = create_store(
        spark, path, event("1", time=at(10, day=3)), event("2", time=at(10, day=4))
    )
    unaffected_files = parquet_files(path, "type=PushEvent/event_date=2025-03-04")
    store.upsert(make_df(spark, [event("1", time=at(10, day=5))]), stamp(2))
    assert set(count_rows(store.read(), "id", dayofmonth("event_date"))) == {
        ("1", 5),
        ("2", 4),
    }
    assert len(unaffected_files) == 1
    assert unaffected_files <= parquet_files(path)


def test_upsert_prunes_partitions_when_key_includes_event_date(spark, path):
    store = create_store(
        spark,
        path,
        event("1", time=at(10, day=2)),
        event("1"),
        key=("event_date", "id"),
    )
    (pruned_file,) = parquet_files(path, "type=PushEvent/event_date=2025-03-02")
    original_bytes = pruned_file.read_bytes()
    # Temporarily corrupt the file so that the upsert fails if it reads this partition.
    pruned_file.write_bytes(original_bytes[::-1])
    store.upsert(make_df(spark, [event("1", "B", at(11))]), stamp(2))
    pruned_file.write_bytes(original_bytes)
    assert count_rows(store.read(), "type", "created_at") == {
        ("PushEvent", at(10, day=2)): 1,
        ("B", at(11)): 1,
    }


def test_upsert_rejects_incompatible_schema_before_writing(spark, path):
    store = create_store(spark, path, event("1"))
    files_before = parquet_files(path)
    with pytest.raises(BreakingSchemaChange):
        store.upsert(
            make_df(spark, [event("2")]).withColumn("actor", col("actor.login")),
            stamp(2),
        )
    assert (parquet_files(path), EventStore.open(spark, path).last_commit) == (
        files_before,
        stamp(1),
    )


def test_erasure_removes_subject_rows_from_all_files(spark, path, scratch):
    store = create_store(
        spark, path, event("1"), event("2", "B"), event("3", login="bo")
    )
    store.upsert(
        make_df(spark, [event("1", time=at(11)), event("3", time=at(11), login="bo")]),
        stamp(2),
    )
    assert (
        store.erase(
            ErasureSubjects(make_string_df(spark, "login", ["ann"]), scratch), stamp(3)
        ).removed
        == 2
    )

    actors = [
        actor
        for file in parquet_files(path)
        for actor in pq.ParquetFile(file).read()["actor"].to_pylist()
    ]
    assert actors == [{"login": "bo"}] * 2
    assert count_rows(store.as_of(stamp(1)), "id") == {"3": 1}


def test_erasure_removes_versions_under_previous_login_and_preserves_other_users(
    spark, path, scratch
):
    store = create_store(
        spark,
        path,
        event("1", login="old"),
        event("2", login="old"),
        event("3"),
        event("", login="bo"),
    )
    updates = [
        event("1", time=at(11)),
        event("2", time=at(11)),
        event("3", time=at(11), login="bo"),
        event(""),
    ]
    store.upsert(make_df(spark, updates), stamp(2))
    store.delete(make_string_df(spark, "id", ["2"]), stamp(3))
    store.erase(
        ErasureSubjects(make_string_df(spark, "login", ["ann"]), scratch), stamp(4)
    )
    assert count_rows(store.as_of(stamp(1)), "id", "actor.login") == {("", "bo"): 1}
    assert count_rows(store.as_of(stamp(2)), "id", "actor.login") == {
        ("", "bo"): 1,
        ("3", "bo"): 1,
    }


def test_rollup_recomputes_after_commit_is_rewritten(spark, path, scratch):
    store = create_store(spark, path, event("1"), event("2"))
    rollup = HourlyRollup(spark, scratch.path("hourly"))
    rollup.follow(store)
    store.upsert(make_df(spark, [event("1"), event("2"), event("late")]), stamp(1))
    rollup.follow(store)
    assert count_rows(rollup.read(), "events") == {3: 1}


def test_compaction_runs_every_fourth_commit_and_preserves_commit_times(spark, path):
    store = create_store(spark, path, event("1"), retain_commits=None)
    file_counts = []
    for day in (2, 3, 4):
        store.upsert(make_df(spark, [event(str(day))]), stamp(day))
        file_counts.append(len(parquet_files(path)))
    assert file_counts == [2, 3, 1]
    assert set(count_rows(store.read(), "id", "commit_time")) == {
        (str(day), stamp(day)) for day in (1, 2, 3, 4)
    }


def test_rollup_updates_incrementally_and_recomputes_only_when_required(
    spark, path, scratch, monkeypatch
):
    store = create_store(
        spark, path, event("1"), event("2", login="bo"), event("3", "", time="n/a")
    )
    rollup = HourlyRollup(spark, scratch.path("hourly"))

    def get_hourly_counts():
        return set(
            count_rows(
                rollup.read(), unix_seconds("hour_start") / 3600 % 24, "type", "events"
            )
        )

    rollup.follow(store)
    store.upsert(make_df(spark, [event("1", "B", at(11)), event("4")]), stamp(2))
    with monkeypatch.context() as patch:
        patch.setattr(HourlyRollup, "recount", fail)
        for _ in range(2):
            rollup.follow(store)
    assert get_hourly_counts() == {(10, "PushEvent", 2), (11, "B", 1), (None, None, 1)}

    store.erase(
        ErasureSubjects(make_string_df(spark, "login", ["ann"]), scratch), stamp(3)
    )
    rollup.follow(store)
    assert get_hourly_counts() == {(10, "PushEvent", 1)}
