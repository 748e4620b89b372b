"""Tests for backlog batching, validation, recovery and reporting, using synthetic archives."""

import json
from datetime import UTC, datetime

import pytest

from forgelake.cli import main
from forgelake.errors import NothingToCommit, NoUsableArchive
from forgelake.jobs.backlog import BatchConfig, run_backlog
from forgelake.jobs.store import EventStore, StoreSettings
from forgelake.sources.dataset import TABLE_SCHEMAS
from forgelake.sources.table import Table
from tests.builders import at, count_rows, event, make_df

NOW = datetime(2025, 3, 4, tzinfo=UTC)


def name(hour: int | str) -> str:
    return f"2025-03-03-{hour}.json.gz"


def attempts(spark, *sizes: tuple[int | str, int | None]):
    rows = [{"file_name": name(hour), "size_bytes": size} for hour, size in sizes]
    return make_df(spark, rows, TABLE_SCHEMAS["archive_files"])


def make_attempts_and_lines(spark, lines_by_hour: dict[int, list[dict | str]]):
    """Build the download attempt and archive line DataFrames, sizing each archive to fill one batch."""
    raw_lines = [
        (hour, line if isinstance(line, str) else json.dumps(line))
        for hour in lines_by_hour
        for line in lines_by_hour[hour]
    ]
    rows = [
        {"line_seq": seq, "file_name": name(hour), "line": text}
        for seq, (hour, text) in enumerate(raw_lines)
    ]
    sizes = [(hour, BatchConfig.max_bytes) for hour in lines_by_hour]
    return attempts(spark, *sizes), make_df(spark, rows, TABLE_SCHEMAS["archive_lines"])


def test_batches_fill_to_limit_in_hour_order_and_allow_oversized_archives(
    spark, caplog
):
    sizes = [
        (2, 3072),
        (2, 7),
        (9, 1024),
        (10, 9000),
        (11, 1023),
        (12, None),
        (13, 2000),
        ("04", 2000),
        (24, 2000),
    ]
    batches = BatchConfig(max_bytes=4096).batches(attempts(spark, *sizes))
    assert batches == [[name(2), name(9)], [name(10)], [name(13)]]
    for warning in (
        f"6 archives between {name(2)}",
        f"{name(11)} is too small",
        f"{name(12)} is missing",
    ):
        assert warning in caplog.text


def test_backlog_fails_without_usable_archives_or_events(spark, path, tmp_path):
    store = EventStore.create(spark, path)
    staging_dir = str(tmp_path / "staging")
    # The only line is deliberately truncated.
    attempts_df, lines_df = make_attempts_and_lines(spark, {1: ['{"id":']})
    with pytest.raises(NoUsableArchive):
        run_backlog(store, attempts(spark, (1, 1023)), lines_df, staging_dir, NOW)
    with pytest.raises(NothingToCommit):
        run_backlog(store, attempts_df, lines_df, staging_dir, NOW)
    assert not store.recent_commits


def test_catch_up_continues_after_failed_checks_and_fails_after_writing_report(
    spark, path, tmp_path
):
    lines_by_hour = {
        8: [event("1"), event("")],
        9: [event("1", time=at(9))],
        10: [event("1", "B"), event("2")],
    }
    input_paths = [str(tmp_path / table) for table in ("attempts", "lines")]
    for df, input_path in zip(
        make_attempts_and_lines(spark, lines_by_hour), input_paths
    ):
        df.write.parquet(input_path)
    EventStore.create(spark, path)
    report_path = str(tmp_path / "report")
    assert (
        main(
            [
                "catch-up",
                path,
                *input_paths,
                str(tmp_path / "staging"),
                "--now",
                at(0, 4),
                "--output",
                report_path,
            ]
        )
        == 1
    )
    assert set(count_rows(spark.read.parquet(report_path))) == {
        (1, 1, 2, 2, 1, 0, 1, True),
        (2, 1, 2, 0, 0, 0, 0, False),
        (3, 1, 3, 2, 0, 0, 2, True),
    }


def test_backlog_resumes_from_failed_batch(spark, path, tmp_path, monkeypatch):
    lines_by_hour = {
        8: [event("1"), event(None)],
        9: [event("1", time=at(11)), event("2", "B")],
    }
    args = (
        *make_attempts_and_lines(spark, lines_by_hour),
        str(tmp_path / "staging"),
        NOW,
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "overwrite_partitions")
        run_backlog(EventStore.create(spark, path, StoreSettings(["type"])), *args)
    resumed_run = run_backlog(EventStore.open(spark, path), *args)
    resumed_run.certify()
    assert [batch.batch_no for batch in resumed_run.batches] == [2]
    assert count_rows(resumed_run.store.read(), "id", "created_at") == {
        ("1", at(11)): 1,
        ("2", at(10)): 1,
        (None, at(10)): 1,
    }
