"""Fault injection tests: retrying a write that failed at any step must give the same result as a clean run."""

import shutil
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit, zeroifnull

from forgelake.jobs.store import EventStore
from forgelake.operators.erasure import ErasureSubjects
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table
from tests.builders import at, count_rows, event, make_df, stamp, make_string_df
from tests.test_store import SimulatedClusterError, create_store

WRITE_OPERATIONS = (
    "append",
    "overwrite_partitions",
    "empty_partitions",
    "set_properties",
)


def upsert(store: EventStore) -> None:
    batch = [
        event("alone", "B", at(11, 5)),
        event("paired", time=at(12)),
        event(None, "B"),
    ]
    store.upsert(make_df(store.spark, batch), stamp(3))


def update(store: EventStore) -> None:
    assignments = {
        "created_at": lit(at(11, 5)),
        "payload.number": zeroifnull("payload.number") + 1,
    }
    store.update(col("id").isin("alone", "paired"), assignments, stamp(3))


def correct(store: EventStore) -> None:
    columns = [
        "id",
        "1 AS request_id",
        f"timestamp('{at(11, 5)}') AS requested_at",
        "'closed' AS new_action",
    ]
    store.correct(
        make_string_df(store.spark, "id", ["alone", "paired"]).selectExpr(*columns),
        stamp(3),
    )


def fill(store: EventStore) -> None:
    source_rows = [
        event("alone", time=at(10, 4), payload={"number": 1}),
        event("paired", payload={"number": 2}),
    ]
    store.fill(
        make_df(store.spark, source_rows), ["payload"], stamp(3), arrival=["type"]
    )


def delete(store: EventStore) -> None:
    store.delete(make_string_df(store.spark, "id", ["alone", "paired"]), stamp(3))


def erase(store: EventStore) -> None:
    with Scratch(store.spark) as scratch:
        store.erase(
            ErasureSubjects(make_string_df(store.spark, "login", ["ann"]), scratch),
            stamp(3),
        )


def restore(store: EventStore) -> None:
    store.restore(stamp(1), stamp(3))


def collect_all_states(store: EventStore):
    snapshots = [
        store.as_of(stamp(day)).withColumn("day", lit(day)) for day in (1, 2, 3)
    ]
    return count_rows(snapshots[0].union(snapshots[1]).union(snapshots[2]))


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> str:
    """Return the path of a table with commit history, a single-row partition and a two-row partition."""
    path = str(tmp_path_factory.mktemp("original"))
    store = create_store(
        spark,
        path,
        event("alone", "A", login="old"),
        event("paired"),
        event("stays", login="bo"),
    )
    store.upsert(make_df(spark, [event("alone", "A", at(10, 4))]), stamp(2))
    return path


@pytest.mark.parametrize(
    "write", [upsert, update, correct, fill, delete, erase, restore]
)
def test_write_can_be_retried_after_failure_at_any_step(
    spark, original, tmp_path, monkeypatch, write
):
    progress = threading.local()

    def inject_failure(operation):
        def wrapper(table, *args, **kwargs):
            if args != ([],):
                progress.steps += 1
                if progress.steps == progress.failing_step:
                    raise SimulatedClusterError
            return operation(table, *args, **kwargs)

        return wrapper

    def run_with_retry(failing_step: int) -> tuple[int, dict]:
        path = str(shutil.copytree(original, tmp_path / str(failing_step)))
        progress.steps, progress.failing_step = 0, failing_step
        if failing_step:
            with pytest.raises(SimulatedClusterError):
                write(EventStore.open(spark, path))
        write(EventStore.open(spark, path))
        return progress.steps, collect_all_states(EventStore.open(spark, path))

    for name in WRITE_OPERATIONS:
        monkeypatch.setattr(Table, name, inject_failure(getattr(Table, name)))
    step_count, expected = run_with_retry(0)
    with ThreadPoolExecutor(step_count) as pool:
        results = [
            snapshots
            for _, snapshots in pool.map(run_with_retry, range(1, step_count + 1))
        ]
    # A fill never moves rows between partitions, so it skips the steps that truncate a partition.
    assert step_count >= (4 if write is fill else 6)
    assert results == [expected] * step_count
