"""Check that every plan with a reference SQL query matches it on sample, edge-case and empty data."""

import importlib
import inspect
import pkgutil
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from forgelake import plans
from forgelake.errors import NothingToCommit, NoUsableArchive
from forgelake.plans import ingest, layout
from tests.compare import assert_matches_sql, dataset_path

# These plans must fail on empty input so that an outage is not mistaken for a day with no activity.
EXPECTED_ERRORS_WITHOUT_INPUT = {
    "daily_ingest_run": NoUsableArchive,
    "stage_hourly_archives": NoUsableArchive,
    "gated_backlog_run": NoUsableArchive,
    "ingest_archives": NothingToCommit,
    "ingest_overlapping_runs": NothingToCommit,
    "rebuild_after_breaking_change": NothingToCommit,
}


def _collect_plans_with_sql() -> dict:
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, plan in inspect.getmembers(module, inspect.isfunction):
            if reference_sql := getattr(module, f"{name.upper()}_SQL", None):
                plans_by_name[name] = plan, reference_sql
    return plans_by_name


PLANS = _collect_plans_with_sql()


@pytest.fixture(scope="module")
def data_dirs(odd_data, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(odd_data).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), empty_dir / table_path.name
        )
    return {"sample": dataset_path("sf0.01"), "odd": odd_data, "empty": str(empty_dir)}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark, data_dirs) -> tuple[str, dict[str, Future]]:
    """Run the selected plans' comparisons on one dataset concurrently, since each leaves most cores idle."""
    data_dir = data_dirs[request.param]
    tests = [
        test
        for test in request.session.items
        if test.originalname == test_plan_matches_its_sql.__name__
    ]
    plan_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def compare(plan, reference_sql: str) -> None:
        assert_matches_sql(plan(spark, data_dir), data_dir, reference_sql)

    with ThreadPoolExecutor(6) as pool:
        return request.param, {
            name: pool.submit(compare, *PLANS[name]) for name in plan_names
        }


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_its_sql(comparisons, name):
    dataset, futures = comparisons
    if dataset == "empty" and name in EXPECTED_ERRORS_WITHOUT_INPUT:
        assert isinstance(
            futures[name].exception(), EXPECTED_ERRORS_WITHOUT_INPUT[name]
        )
    else:
        futures[name].result()


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_resumed_ingest_keeps_latest_record_per_event(spark, data_dirs, data):
    table = ingest.ingest_resume_after_stop(spark, data_dirs[data])
    assert_matches_sql(
        table.drop("commit_time"), data_dirs[data], ingest.NEWEST_ARCHIVED_EVENTS_SQL
    )
    commit_times = [
        commit_time
        for (commit_time,) in table.select("commit_time").distinct().collect()
    ]
    assert len(commit_times) >= 3
    assert all(
        len(commit_time) == 17 and commit_time.isdigit() for commit_time in commit_times
    )


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_compaction_leaves_one_file_per_type_and_preserves_rows(spark, data_dirs, data):
    counts = layout.compact_small_files(spark, data_dirs[data])
    assert_matches_sql(
        counts.drop("files_before", "files_after"),
        data_dirs[data],
        layout.ROWS_PER_TYPE_AND_COMMIT_SQL,
    )
    for row in (
        counts.groupBy("type", "files_before", "files_after")
        .agg(count("*").alias("commits"))
        .collect()
    ):
        assert row.files_before >= row.commits
        assert row.files_after == 1
