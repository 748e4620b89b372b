"""Tests for streaming jobs: restarts, crash recovery, batch replay and out-of-order input."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from forgelake.errors import NothingToCommit
from forgelake.jobs.ingest import IngestConfig
from forgelake.jobs.store import EventStore, StoreSettings
from forgelake.plans import streams
from forgelake.schema import CHANGE_SCHEMA, DELIVERY_SCHEMA
from forgelake.sources.table import Table
from forgelake.streaming import monitors
from forgelake.streaming.ingest import ingest_new
from forgelake.streaming.replica import replicate
from forgelake.streaming.runner import StreamRun, stream_parquet
from tests.builders import (
    SLIM_SCHEMA,
    at,
    count_rows,
    event,
    parquet_files,
    stamp,
    write_archive,
)
from tests.compare import assert_matches_sql

SLIM_INTAKE = IngestConfig(SLIM_SCHEMA)


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def store(spark, path) -> EventStore:
    return EventStore.create(
        spark, path, StoreSettings(retain_commits=None), SLIM_SCHEMA
    )


def write_input_file(input_dir: Path, schema, *rows: dict) -> None:
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    pq.write_table(table, input_dir / f"{len(os.listdir(input_dir))}.parquet")


def simulate_crash_before_commit(run: StreamRun, batch_id: int) -> None:
    """Delete a batch's commit log entry so Spark replays it, as if the job crashed after writing the output."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(run.checkpoint, "commits", name).unlink()


def test_ingest_without_new_events_raises_and_does_not_commit(store, inbox, run):
    write_archive(inbox, "2025-03-03-9.json.gz", [event("1")])
    (commit,) = ingest_new(store, str(inbox), run, SLIM_INTAKE).commits
    files_before = parquet_files(store.table.path)
    # Synthetic archive with no valid events.
    write_archive(inbox, "2025-03-03-10.json.gz", ["", "<html>"])
    for _ in range(2):
        with pytest.raises(NothingToCommit):
            ingest_new(store, str(inbox), run, SLIM_INTAKE)
    assert (store.last_commit, parquet_files(store.table.path)) == (
        commit,
        files_before,
    )


def test_batch_replay_is_idempotent(spark, store, inbox, run):
    write_archive(inbox, "2025-03-03-9.json.gz", [event("1"), event(None)])
    ingest_new(store, str(inbox), run, SLIM_INTAKE)
    counts_before = count_rows(store.read(), "id", "commit_time")
    simulate_crash_before_commit(run, 0)
    write_archive(inbox, "2025-03-03-10.json.gz", [event("2")])
    progress = ingest_new(
        EventStore.open(spark, store.table.path), str(inbox), run, SLIM_INTAKE
    )
    assert count_rows(store.read(), "id", "commit_time") == {
        **counts_before,
        ("2", progress.commits[0]): 1,
    }


def test_retry_after_mid_batch_crash_creates_no_duplicates(
    spark, store, inbox, run, tmp_path, monkeypatch
):
    config = IngestConfig(SLIM_SCHEMA, quarantine=str(tmp_path / "quarantine"))
    write_archive(
        inbox, "2025-03-03-9.json.gz", [event("1"), event(None), event(None), "[]"]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(EventStore, "_finish")
        ingest_new(store, str(inbox), run, config)
    ingest_new(EventStore.open(spark, store.table.path), str(inbox), run, config)
    assert count_rows(store.read(), "id") == {"1": 1, None: 2}
    assert count_rows(Table.open(spark, config.quarantine).read(), "line") == {"[]": 1}


def test_tie_break_prefers_later_archive_regardless_of_arrival_order(store, inbox, run):
    for hour, login in [(10, "later"), (9, "earlier")]:
        write_archive(
            inbox,
            f"2025-03-03-{hour}.json.gz",
            [event("1", login="first line"), event("1", login=login)],
        )
        ingest_new(store, str(inbox), run, SLIM_INTAKE)
    assert count_rows(store.read(), "actor.login") == {"later": 1}


@pytest.mark.parametrize("max_batch_bytes", [1, 10**6])
def test_tie_break_prefers_last_part_file_regardless_of_read_order(
    store, inbox, run, max_batch_bytes
):
    archive_dir = inbox / "file_name=2025-03-03-9.json.gz"
    for part in (0, 1):
        write_archive(
            archive_dir,
            f"part-0000{part}-a.txt.gz",
            [event("1", login=f"{part}.{line}") for line in (0, 1)],
        )
        os.utime(archive_dir / f"part-0000{part}-a.txt.gz", (1e9 - part, 1e9 - part))
    ingest_new(store, str(inbox), run, SLIM_INTAKE, max_batch_bytes)
    assert count_rows(store.read(), "actor.login") == {"1.1": 1}


def test_ingests_late_archive_with_old_modification_time(store, inbox, run):
    write_archive(inbox, "2025-03-03-10.json.gz", [event("1")])
    ingest_new(store, str(inbox), run, SLIM_INTAKE)
    write_archive(inbox, "2020-01-01-0.json.gz", [event("2")])
    old_mtime = datetime(2020, 1, 1, 1, tzinfo=UTC).timestamp()
    os.utime(inbox / "2020-01-01-0.json.gz", (old_mtime, old_mtime))
    assert ingest_new(store, str(inbox), run, SLIM_INTAKE).loaded_lines == 1


def test_ingest_respects_batch_count_and_size_limits(store, inbox, run):
    for hour in range(3):
        write_archive(inbox, f"2025-03-03-{hour}.json.gz", [event(str(hour))])
    first_run = ingest_new(
        store,
        str(inbox),
        StreamRun(run.checkpoint, max_batches=1),
        SLIM_INTAKE,
        max_batch_bytes=1,
    )
    second_run = ingest_new(
        store, str(inbox), StreamRun(run.checkpoint, max_batches=5), SLIM_INTAKE
    )
    assert (first_run.loaded_lines, second_run.loaded_lines, store.read().count()) == (
        1,
        2,
        3,
    )


def test_out_of_order_upsert_does_not_restore_deleted_row(spark, inbox, path, run):
    def make_change(seq: int, op: str, event_id: str, event_type: str) -> dict:
        return event(
            event_id, event_type, change_seq=seq, commit_time=stamp(seq), op=op
        )

    changes_df = stream_parquet(spark, str(inbox), CHANGE_SCHEMA)
    write_input_file(
        inbox,
        CHANGE_SCHEMA,
        make_change(3, "D", "1", "A"),
        make_change(2, "U", "2", "A"),
    )
    replicate(changes_df, path, run)
    write_input_file(
        inbox,
        CHANGE_SCHEMA,
        make_change(1, "U", "1", "B"),
        make_change(4, "U", "2", "B"),
    )
    assert count_rows(replicate(changes_df, path, run), "id", "type") == {("2", "B"): 1}
    simulate_crash_before_commit(run, 1)
    assert count_rows(replicate(changes_df, path, run), "id", "type") == {("2", "B"): 1}


@pytest.mark.parametrize(
    ("monitor", "statement"),
    [
        (monitors.hourly_volume, streams.STREAM_HOURLY_VOLUME_SQL),
        (monitors.trending_repos, streams.STREAM_TRENDING_REPOS_SQL),
        (monitors.quality_by_hour, streams.STREAM_QUALITY_BY_HOUR_SQL),
        (monitors.pull_request_states, streams.STREAM_PULL_REQUEST_STATE_SQL),
    ],
    ids=["volume", "trending", "quality", "pull_requests"],
)
def test_monitor_matches_sql_after_each_batch_and_replay(
    spark, odd_data, tmp_path, path, run, monitor, statement
):
    rows = pq.read_table(f"{odd_data}/incoming_events.parquet").to_pylist()
    input_dir = tmp_path / "incoming_events.parquet"
    input_dir.mkdir()
    deliveries_df = stream_parquet(spark, str(input_dir), DELIVERY_SCHEMA)
    for batch_id in range(2):
        write_input_file(input_dir, DELIVERY_SCHEMA, *rows[batch_id::2])
        assert_matches_sql(monitor(deliveries_df, path, run), str(tmp_path), statement)
        simulate_crash_before_commit(run, batch_id)


def test_duplicates_across_files_and_batches_are_counted_once(
    spark, odd_data, tmp_path
):
    deliveries_df = spark.read.parquet(f"{odd_data}/incoming_events.parquet")
    deliveries_df.union(deliveries_df).repartition(9).write.parquet(
        str(tmp_path / "incoming_events.parquet")
    )
    report_df = streams.stream_quality_by_hour(spark, str(tmp_path))
    assert_matches_sql(report_df, str(tmp_path), streams.STREAM_QUALITY_BY_HOUR_SQL)


def test_watermark_drops_late_events_for_closed_windows(spark, inbox, path, run):
    deliveries_df = stream_parquet(spark, str(inbox), DELIVERY_SCHEMA)
    metadata = {"arrival_seq": 0, "received_at": datetime(2025, 3, 9, tzinfo=UTC)}
    for key in ("1", "2"):
        write_input_file(
            inbox,
            DELIVERY_SCHEMA,
            event(key, "old", at(10), **metadata),
            event(key, "new", at(10, 8), **metadata),
        )
        volume_df = monitors.hourly_volume(
            deliveries_df, path, run, lateness=timedelta(days=1)
        )
    assert dict(volume_df.select("type", "events").collect()) == {"old": 1, "new": 2}
