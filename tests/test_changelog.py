"""Tests for retention, restore and erasure on a persisted change log."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from forgelake.errors import CommitNotRetained, CommitOutOfOrder
from forgelake.jobs.changelog import ChangeLog
from forgelake.operators.erasure import ErasureSubjects
from forgelake.schema import EVENT_COLUMNS
from forgelake.sources.dataset import load
from tests.builders import count_rows, parquet_files, stamp, make_string_df
from tests.odd_dataset import COMMITS


@pytest.fixture
def log(spark, odd_data, path) -> ChangeLog:
    return ChangeLog.save(load(spark, odd_data, "event_changes"), path)


def test_retention_preserves_recent_snapshots_and_rejects_expired_commits(spark, log):
    snapshots = {commit: count_rows(log.as_of(commit)) for commit in COMMITS[-3:]}
    assert log.retain_commits(3) > 0

    reopened = ChangeLog.open(spark, log.table.path)
    assert {
        commit: count_rows(reopened.as_of(commit)) for commit in snapshots
    } == snapshots
    assert reopened.retain_commits(3) == 0
    with pytest.raises(CommitNotRetained):
        reopened.as_of(COMMITS[-4])


def test_retention_cutoff_can_fall_between_commits_and_is_monotonic(log):
    now = datetime(2025, 3, 24, 12, tzinfo=UTC)
    cutoff = "20250322120000000"
    snapshot = count_rows(log.as_of(cutoff))
    log.retain_hours(now, 48)
    assert log.retain_hours(now, 96) == 0
    assert (log.retained_since, count_rows(log.as_of(cutoff))) == (cutoff, snapshot)
    with pytest.raises(CommitNotRetained):
        log.as_of("20250322115959999")


def test_restore_reverts_to_snapshot_and_preserves_history(log, either_join):
    history = count_rows(log.read())
    expected = count_rows(log.as_of(COMMITS[3]), *EVENT_COLUMNS)
    for _ in range(2):
        log.restore(COMMITS[3], stamp(1))
    assert count_rows(log.as_of(stamp(1)), *EVENT_COLUMNS) == expected
    assert count_rows(log.read().where(col("commit_time") < stamp(1))) == history
    assert set(count_rows(log.read(), "change_seq").values()) == {1}
    with pytest.raises(CommitOutOfOrder):
        log.restore(COMMITS[3], COMMITS[-1])


def test_erasure_physically_deletes_all_changes_for_matching_events(
    spark, log, scratch, either_join
):
    id_counts = count_rows(log.read(), "id")
    erased_ids = set(count_rows(log.read().where(col("actor.login") == "ann"), "id"))
    assert (
        log.erase(ErasureSubjects(make_string_df(spark, "login", ["ann"]), scratch))
        == len(erased_ids)
        > 0
    )
    ids_on_disk = [
        key
        for file in parquet_files(log.table.path)
        for key in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert sorted(ids_on_disk) == sorted(
        key for key in id_counts.elements() if key not in erased_ids
    )
