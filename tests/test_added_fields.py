"""Tests for backfilling newly added fields from synthetic archives."""

import pytest

from forgelake.cli import main
from forgelake.jobs.store import EventStore, StoreSettings
from forgelake.schema import LONG, with_fields
from tests.builders import (
    SLIM_SCHEMA,
    at,
    count_rows,
    event,
    make_df,
    parquet_files,
    stamp,
    write_archive,
)


def test_add_fields_updates_only_backfilled_rows_and_is_idempotent(
    spark, path, tmp_path, either_join
):
    stored_payload = {"action": "kept"}
    archive_payload = {"action": "other", "size": 3}
    stored_events = [
        event(key, payload=stored_payload)
        for key in ("tied", "newer", "dropped", "mistyped", " ")
    ]
    stored_events += [
        event("untimed", time=None, payload=stored_payload),
        event("bare"),
        event("apart", "B", payload=stored_payload),
    ]
    store = EventStore.create(spark, path, StoreSettings(["type"]), SLIM_SCHEMA)
    store.upsert(make_df(spark, stored_events), stamp(1))
    lines = [
        event(key, payload=archive_payload)
        for key in ("tied", "dropped", "mistyped", " ", "bare")
    ]
    lines += [
        event("newer", time=at(11), payload=archive_payload),
        event("untimed", time=None, payload=archive_payload),
    ]
    lines += [
        event("tied", payload={"size": 4}),
        event("dropped"),
        event("mistyped", payload={"size": "many"}),
    ]
    write_archive(tmp_path / "raw", "2025-03-03-10.json.gz", lines)
    command = [
        "add-fields",
        path,
        str(tmp_path / "raw"),
        "--field",
        "payload.size",
        "bigint",
        "--now",
    ]

    unaffected_files = parquet_files(path, "type=B")
    assert main([*command, "2025-04-02T00:00:00Z"]) == 0
    files_after_backfill = parquet_files(path)
    assert main([*command, "2025-04-03T00:00:00Z"]) == 0
    assert (
        unaffected_files
        and unaffected_files < files_after_backfill == parquet_files(path)
    )
    assert sorted(
        count_rows(store.read(), "id", "payload", "commit_time").elements()
    ) == [
        (" ", ("kept", None, None), stamp(1)),
        ("apart", ("kept", None, None), stamp(1)),
        ("bare", None, stamp(1)),
        ("dropped", ("kept", None, None), stamp(1)),
        ("mistyped", ("kept", None, 3), stamp(2)),
        ("newer", ("kept", None, None), stamp(1)),
        ("tied", ("kept", None, 4), stamp(2)),
        ("untimed", ("kept", None, 3), stamp(2)),
    ]
    assert count_rows(store.as_of(stamp(1)), "payload.size") == {None: 8}


def test_rejects_type_change_and_missing_parent_struct(spark, path, tmp_path):
    EventStore.create(spark, path, schema=SLIM_SCHEMA)
    write_archive(tmp_path / "raw", "2025-03-03-10.json.gz", [event("1")])
    assert (
        main(
            [
                "add-fields",
                path,
                str(tmp_path / "raw"),
                "--field",
                "payload.action",
                "bigint",
            ]
        )
        == 1
    )
    assert EventStore.open(spark, path).event_schema == SLIM_SCHEMA
    with pytest.raises(ValueError, match="no such record"):
        with_fields(SLIM_SCHEMA, {"payload.reactions.total": LONG})
