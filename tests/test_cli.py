"""End-to-end tests for CLI commands on small archives."""

import logging
from pathlib import Path

import pytest

from forgelake.cli import main
from forgelake.cli.reporting import REPORTS
from forgelake.jobs.dashboard import Dashboard
from forgelake.jobs.store import EventStore
from forgelake.operators.views import flatten
from forgelake.plans import dashboard, networks, streams
from forgelake.plans.common import EVENT_SUMMARY_COLUMNS, working_name
from forgelake.schema import DELIVERY_SCHEMA, EVENT_SCHEMA, TEXT, extended
from forgelake.sources.table import Table
from forgelake.streaming.replica import read_replica
from tests.builders import at, count_rows, event, make_df, make_string_df, write_archive
from tests.compare import assert_matches_sql
from tests.odd_dataset import COMMITS

NIGHTLY_ARGS = ("--now", "2025-03-30T00:30:00Z")


def run(*args) -> int:
    return main([str(arg) for arg in args])


def now(hour: int, day: int = 4) -> tuple[str, str]:
    return "--now", at(hour, day)


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Provide a helper that runs a command and returns its output as a DataFrame."""

    def run_and_read_output(*args):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        assert run(*args, "--output", output_path) == 0
        return spark.read.parquet(str(output_path))

    return run_and_read_output


@pytest.fixture
def saved(spark, tmp_path):
    """Provide a helper that writes a string column to Parquet and returns its path."""

    def write_column(column_name: str, *values: str) -> Path:
        make_string_df(spark, column_name, values).write.parquet(
            str(tmp_path / column_name)
        )
        return tmp_path / column_name

    return write_column


@pytest.fixture
def raw(tmp_path) -> Path:
    raw_dir = tmp_path / "raw"
    # The last line of the first archive is deliberately truncated.
    write_archive(
        raw_dir,
        "2025-03-03-9.json.gz",
        [event("1"), event("2", "IssuesEvent", login="bo"), '{"id":'],
    )
    write_archive(
        raw_dir,
        "2025-03-03-10.json.gz",
        [event("1", time=at(11), note="new"), event("3", login="cy")],
    )
    write_archive(raw_dir, "2025-03-01-0.json.gz", [event("0", time=at(0, day=1))])
    return raw_dir


@pytest.fixture
def table(spark, path, raw) -> str:
    assert run("create", path) == 0
    assert run("daily", path, raw, "--min-bytes", 1, *now(0)) == 0
    return path


def adopt_stored_events(data_dir: str, table_path: str) -> str:
    assert (
        run(
            "create",
            table_path,
            "--rows",
            f"{data_dir}/stored_events.parquet",
            "--partition-by",
            "type",
        )
        == 0
    )
    return table_path


@pytest.fixture(scope="module")
def odd_table(spark, odd_data, tmp_path_factory) -> str:
    return adopt_stored_events(odd_data, str(tmp_path_factory.mktemp("events")))


def ids(spark, table_path) -> list[str]:
    return sorted(
        count_rows(EventStore.open(spark, str(table_path)).read(), "id").elements()
    )


def test_daily_loads_window_and_registers_table(spark, path, raw, tmp_path):
    with working_name(spark) as name:
        assert run("create", path, "--catalog-name", name) == 0
        assert (
            run(
                "daily",
                path,
                raw,
                "--min-bytes",
                1,
                "--quarantine",
                tmp_path / "bad",
                *now(0),
            )
            == 0
        )
        assert set(count_rows(spark.table(name), "id", "created_at")) == {
            ("1", at(11)),
            ("2", at(10)),
            ("3", at(10)),
        }
    assert count_rows(Table.open(spark, str(tmp_path / "bad")).read(), "reason") == {
        "not_json": 1
    }


def test_create_registers_flat_view_and_warns_if_catalog_is_not_persistent(
    spark, odd_data, path, caplog
):
    events_path = f"{odd_data}/stored_events.parquet"
    with working_name(spark) as name:
        assert (
            run(
                "create",
                path,
                "--rows",
                events_path,
                "--partition-by",
                "type",
                "--catalog-name",
                name,
            )
            == 0
        )
        view_df = spark.table(f"{name}_flat")
        expected_df = flatten(spark.table(name))
        assert not spark.catalog.getTable(f"{name}_flat").isTemporary
        assert view_df.dtypes == expected_df.dtypes and count_rows(
            view_df
        ) == count_rows(expected_df)
    assert "spark.sql.catalogImplementation" in caplog.text
    assert not spark.catalog.tableExists(f"{name}_flat")


def test_incomplete_commit_blocks_quality_gate_dashboard_and_new_commits(
    table, raw, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "overwrite_partitions")
        run("backfill", table, raw, *now(1))
    assert run("gate", table, *now(1), "--min-types", 1, "--max-age", 999) == 1
    assert (
        run("dashboard", table, tmp_path / "charts")
        == run("backfill", table, raw, *now(2))
        == 1
    )
    assert run("backfill", table, raw, *now(1)) == run("gate", table, *now(1)) == 0


def test_incremental_ingest_validates_each_commit_independently(
    spark, path, raw, tmp_path, caplog
):
    assert run("create", path) == 0
    assert (
        run(
            "ingest",
            path,
            raw,
            tmp_path / "checkpoint",
            "--max-batch-bytes",
            1,
            *now(0),
        )
        == 1
    )
    assert (
        "check 'freshness' failed" in caplog.text
        and "check 'partitions' failed" in caplog.text
    )
    assert ids(spark, path) == ["0", "1", "2", "3"]


def test_rebuild_renames_retypes_and_drops_fields(spark, path, raw):
    migration_args = [
        "--rename",
        "actor.login",
        "actor.handle",
        "--set",
        "org",
        "length(id)",
    ]
    assert (
        run("rebuild", path, raw, *migration_args, "--drop", "payload", "actor.url")
        == 0
    )
    rebuilt_df = EventStore.open(spark, path).read()
    assert count_rows(rebuilt_df, "actor.handle", "org") == {
        ("ann", 1): 2,
        ("bo", 1): 1,
        ("cy", 1): 1,
    }
    assert not {"payload", "login", "url"} & {
        *rebuilt_df.columns,
        *rebuilt_df.select("actor.*").columns,
    }


def test_sql_filters_events_by_time_range(table, result_of):
    query = "SELECT id FROM events"
    assert count_rows(result_of("sql", table, query, "--last-hours", 24, *now(11))) == {
        "1": 1
    }
    time_range_args = ["--since", "2025-03-03T12:00+02:00", "--until", at(11)]
    assert count_rows(result_of("sql", table, query, *time_range_args)) == {
        "2": 1,
        "3": 1,
    }


def test_push_chains_retain_pushes_with_blank_and_duplicate_ids(
    spark, odd_data, odd_table, result_of
):
    chains_df = result_of("report", "push-chains", odd_table)
    assert count_rows(chains_df, "push.row_seq") == count_rows(
        networks.push_chain_lineage(spark, odd_data), "row_seq"
    )


def test_monitor_closes_windows_after_allowed_lateness(spark, path, tmp_path):
    input_dir = tmp_path / "inbox"
    delivery_fields = {"arrival_seq": 0}
    args = [input_dir, path, tmp_path / "checkpoint", "--lateness", 24]
    for key in ("1", "2"):
        rows = [
            event(key, "old", at(10), **delivery_fields),
            event(key, "new", at(10, 8), **delivery_fields),
        ]
        make_df(spark, rows, DELIVERY_SCHEMA).write.parquet(str(input_dir), "append")
        assert run("monitor", "volume", *args) == 0
    assert dict(Table.open(spark, path).read().select("type", "events").collect()) == {
        "old": 1,
        "new": 2,
    }
    assert run("monitor", "pull-requests", *args) == 1


def test_failed_check_fails_run_without_rolling_back_commit(
    spark, path, odd_data, tmp_path, caplog
):
    source_args = [
        f"{odd_data}/archive_files.parquet",
        f"{odd_data}/archive_lines.parquet",
        tmp_path / "staging",
    ]
    assert run("create", path, "--partition-by", "type") == 0
    with caplog.at_level(logging.INFO, "forgelake"):
        assert run("daily-staged", path, *source_args, *now(0, day=30)) == 1
    assert sum(message.startswith("check '") for message in caplog.messages) == 5
    assert caplog.messages[-1].startswith("daily-staged failed: check 'keys' failed")
    assert set(count_rows(EventStore.open(spark, path).read(), "commit_time")) == {
        "20250330000000000"
    }


def test_commands_fail_on_missing_or_empty_input(spark, path, raw, saved):
    assert run("serve-requests", path, saved("id", "1"), saved("login", "ann")) == 1
    assert run("create", path) == 0
    assert run("gate", path) == 1
    assert run("daily", path, raw, *now(0)) == 1
    assert run("plan", "no.such", path) == 1


def test_quality_gate_checks_freshness_relative_to_now(table):
    assert run("gate", table, *now(11)) == 0
    assert run("gate", table, *now(12)) == 1
    assert run("gate", table, *now(12), "--max-age", 48) == 0


def test_incremental_ingest_fails_without_new_data(spark, path, raw, tmp_path):
    assert run("create", path) == 0
    assert [
        run("ingest", path, raw, tmp_path / "checkpoint", *now(0)) for _ in range(2)
    ] == [0, 1]
    assert ids(spark, path) == ["0", "1", "2", "3"]


def test_time_travel_and_restore_after_update_and_delete(
    spark, table, saved, result_of
):
    assert (
        run(
            "update",
            table,
            "--where",
            "id = '2'",
            "--set",
            "payload.action",
            "'closed'",
            *now(1),
        )
        == 0
    )
    assert run("delete", table, saved("id", "1", "3"), *now(2)) == 0
    assert run("restore", table, "20250304000000000", *now(3)) == 0
    query = "SELECT id, action FROM events_flat"
    assert count_rows(
        result_of("sql", table, query, "--as-of", "20250304020000000")
    ) == {("2", "closed"): 1}
    assert set(count_rows(result_of("sql", table, query))) == {
        ("1", "action"),
        ("2", "action"),
        ("3", "action"),
    }


def test_monitor_writes_results_to_table(spark, odd_data, path, tmp_path):
    spark.read.parquet(f"{odd_data}/incoming_events.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    assert (
        run("monitor", "volume", tmp_path / "inbox", path, tmp_path / "checkpoint") == 0
    )
    assert_matches_sql(
        Table.open(spark, path).read().drop("day"),
        odd_data,
        streams.STREAM_HOURLY_VOLUME_SQL,
    )


def test_runs_plan_by_name(odd_data, result_of):
    assert_matches_sql(
        result_of("plan", "dashboard.top_repos", odd_data),
        odd_data,
        dashboard.TOP_REPOS_SQL,
    )


def test_backfill_and_rebuild_exclude_erased_users(spark, table, raw, saved, tmp_path):
    logins_path = saved("login", "ann", "nobody")
    assert (
        run("erase", table, logins_path, "--receipt", tmp_path / "receipt", *now(1))
        == 0
    )
    assert dict(spark.read.parquet(str(tmp_path / "receipt")).collect()) == {
        "ann": 1,
        "nobody": 0,
    }
    assert run("backfill", table, raw, "--erased", logins_path, *now(2)) == 0
    assert run("scrub-archives", raw, logins_path, tmp_path / "scrubbed") == 0
    assert run("rebuild", tmp_path / "rebuilt", tmp_path / "scrubbed") == 0
    assert ids(spark, table) == ids(spark, tmp_path / "rebuilt") == ["2", "3"]


def test_detects_schema_drift_then_evolves_schema_and_backfills(
    table, raw, tmp_path, result_of
):
    assert count_rows(result_of("schema-drift", raw), "field_path") == {"note": 1}
    assert count_rows(result_of("reconcile", table, raw), "status") == {
        "current": 3,
        "missing": 1,
    }
    assert (
        sum(count_rows(result_of("profile-archives", raw), "bad_lines").elements()) == 1
    )

    wider_schema_path = tmp_path / "wider.ddl"
    narrower_schema_path = tmp_path / "narrower.ddl"
    wider_schema_path.write_text(extended(EVENT_SCHEMA, note=TEXT).toDDL())
    narrower_schema_path.write_text("id STRING, type STRING")
    assert (
        run("evolve", table, narrower_schema_path),
        run("evolve", table, wider_schema_path),
    ) == (1, 0)
    assert run("backfill", table, raw, *now(1)) == 0
    assert count_rows(
        result_of("sql", table, "SELECT id FROM events WHERE note = 'new'")
    ) == {"1": 1}


def test_dashboard_publishes_all_charts_with_shared_filter(spark, table, tmp_path):
    assert (
        run(
            "dashboard",
            table,
            tmp_path / "charts",
            "--types",
            "PushEvent",
            "--first-date",
            "2025-03-03",
        )
        == 0
    )
    published_dashboard = Dashboard(spark, str(tmp_path / "charts"))
    assert len(published_dashboard.chart_names) == 15
    assert set(
        count_rows(published_dashboard.chart("total_events"), "total_events")
    ) == {2}
    assert set(
        count_rows(published_dashboard.chart("recent_events"), "place", "actor_login")
    ) == {(1, "ann"), (2, "cy")}


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_persisted_table(odd_table, result_of, name):
    now_args = now(0, day=10 if name == "merge-scores" else 20)
    assert not result_of(
        "report", name, odd_table, "--first-date", "2025-03-09", *now_args
    ).isEmpty()


def test_persisted_change_log_matches_replica(
    spark, odd_data, tmp_path, result_of, saved
):
    input_dir = tmp_path / "inbox"
    log_path = tmp_path / "log"
    spark.read.parquet(f"{odd_data}/event_changes.parquet").write.parquet(
        str(input_dir)
    )
    assert (
        run("replicate", input_dir, tmp_path / "replica", tmp_path / "checkpoint") == 0
    )
    assert run("log-add", log_path, input_dir) == 0
    assert run("log-clean", log_path, "--commits", 3) == 0
    replica_df = read_replica(spark, str(tmp_path / "replica"))
    assert count_rows(
        result_of("log-as-of", log_path, COMMITS[-1]), "change_seq"
    ) == count_rows(replica_df, "change_seq")

    assert run("log-as-of", log_path, COMMITS[0]) == 1
    assert run("log-restore", log_path, COMMITS[-2], *now(0, day=30)) == 0
    assert run("log-erase", log_path, saved("login", "ann")) == 0
    assert result_of("log-diff", log_path, COMMITS[-2]).isEmpty()
    assert (
        max(count_rows(result_of("log-timeline", log_path), "commit_time"))
        == "20250330000000000"
    )
