"""Tests for physical execution: scans, shuffles, broadcasts and storage of intermediate results."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    rand,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from forgelake.errors import LakeError
from forgelake.jobs.store import EventStore
from forgelake.operators import charts, views
from forgelake.operators.erasure import ErasureSubjects
from forgelake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    materialize_lookup,
    prepare_for_skew_join,
)
from forgelake.operators.mutations import apply_corrections, delete_keys, upsert
from forgelake.plans import dashboard, raw
from forgelake.plans.dashboard import CODING_WEEK_FILTER
from forgelake.session import default_settings
from forgelake.sources import scratch as scratch_space
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table
from tests.builders import event, make_df, parquet_files, make_string_df

# Thresholds low enough for a few megabytes to count as skewed.
SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
ROW_COUNT = 120_000


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def steps(df: DataFrame) -> list[str]:
    """Return the physical operator names, starting from the scan."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def session_with_checkpoint_dir(
    spark: SparkSession, checkpoint_dir: str
) -> SparkSession:
    """Return a new session that simulates a cluster configured with ``checkpoint_dir``."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return session


def largest_task_share(df: DataFrame) -> float:
    tasks = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("noise"))
        .collect()
    )
    return max(task.rows for task in tasks) / ROW_COUNT


@pytest.fixture(scope="module")
def store(spark, odd_data, tmp_path_factory) -> EventStore:
    return EventStore.save(
        load(spark, odd_data, "stored_events"), str(tmp_path_factory.mktemp("events"))
    )


@pytest.fixture
def hot_events(spark, no_broadcast):
    """Yield skewed events where one login accounts for a third of the rows."""
    login = when(col("id") % 3 == 0, "busy").otherwise(col("id").cast("string"))
    df = spark.range(ROW_COUNT, numPartitions=16).select(
        struct(login.alias("login")), rand(0)
    )
    with default_settings(spark, SMALL_TASK_SETTINGS):
        yield df.toDF("actor", "noise")


def test_leaderboard_prunes_nested_columns_and_aggregates_before_shuffle(
    spark, odd_data
):
    leaderboard_df = dashboard.top_developers(spark, odd_data)
    assert "ReadSchema: struct<actor:struct<login:string>>" in get_query_plan(
        leaderboard_df
    )
    assert "HashAggregate Exchange HashAggregate TakeOrderedAndProject" in " ".join(
        steps(leaderboard_df)
    )
    assert steps(leaderboard_df).count("Exchange") == 1


def test_dashboard_filters_prune_partitions_through_flattened_view(store):
    plan = get_query_plan(
        charts.events_by_type(CODING_WEEK_FILTER.apply(views.flatten(store.read())))
    )
    (partition_filters,) = re.findall(r"PartitionFilters: .*", plan)
    assert "type#" in partition_filters
    assert "event_date#" in partition_filters
    assert "ReadSchema: struct<>" in plan


def test_read_for_update_prunes_partitions(store):
    plan = get_query_plan(
        store.table.read_for_update().where(
            col("_partition").isin('{"type":"ForkEvent"}')
        )
    )
    assert re.search(r"PartitionFilters: .*ForkEvent", plan)


@pytest.mark.parametrize("kind", ["upsert", "delete", "correct"])
def test_mutations_shuffle_stored_rows_once_by_file(
    spark, odd_data, store, scratch, no_broadcast, kind
):
    stored_df = store.table.read_for_update()
    changes = {
        "upsert": lambda: upsert(
            stored_df,
            load(spark, odd_data, "incoming_events"),
            scratch,
            stored_order=["_position"],
        ),
        "delete": lambda: delete_keys(
            stored_df, load(spark, odd_data, "delete_requests"), scratch
        ),
        "correct": lambda: apply_corrections(
            stored_df, load(spark, odd_data, "update_requests"), "c2", scratch
        ),
    }[kind]()
    rewritten_df = changes.remaining.where(
        col("_partition").isin('{"type":"ForkEvent"}')
    )
    assert steps(rewritten_df).count("Exchange") == 1 and not any(
        "Join" in step for step in steps(rewritten_df)
    )
    assert re.search(
        r"hashpartitioning\(_partition#\d+, _file#", get_query_plan(rewritten_df)
    )
    assert re.search(r"PartitionFilters: .*ForkEvent", get_query_plan(rewritten_df))


def test_upsert_scans_stored_keys_once_with_id_range_pushdown(
    spark, store, scratch, monkeypatch
):
    saved_dfs, round_trip = [], scratch._round_trip
    monkeypatch.setattr(
        scratch,
        "_round_trip",
        lambda df, *args: saved_dfs.append(df) or round_trip(df, *args),
    )
    batch_df = make_df(spark, [event("41000000"), event("41000900"), event(None)])
    changes = upsert(
        store.table.read_for_update(), batch_df, scratch, stored_order=["_position"]
    )
    (scan_plan,) = [
        get_query_plan(df)
        for df in (*saved_dfs, changes.vacated)
        if store.table.path in str(df.inputFiles())
    ]
    assert "GreaterThanOrEqual(id,41000000), LessThanOrEqual(id,41000900)" in scan_plan
    assert (
        "ReadSchema: struct<id:string,created_at:string,_tmp_metadata_row_index:bigint>"
        in scan_plan
    )


def test_time_travel_does_not_shuffle(store):
    assert "Exchange" not in steps(store.as_of(store.last_commit))


def test_archive_parsing_uses_no_python_udf_or_shuffle(spark, odd_data):
    operators = steps(raw.read_archive_events(spark, odd_data))
    assert set(operators) <= {"Scan", "Project", "Generate", "Filter"}
    assert operators.count("Generate") == 1


def test_broadcast_threshold_uses_uncompressed_lookup_size(spark, scratch):
    compressible_df = spark.range(2000).select(repeat(lit("x"), 1000).alias("text"))
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "1000000"}):
        assert not materialize_lookup(compressible_df, scratch).is_broadcast
        assert materialize_lookup(compressible_df.limit(500), scratch).is_broadcast


def test_skewed_login_is_split_when_erasure_list_is_not_broadcast(
    spark, scratch, hot_events
):
    remaining_df = ErasureSubjects(
        make_string_df(spark, "login", ["1", "2"]), scratch
    ).excluded_from(hot_events)
    assert largest_task_share(remaining_df) < 0.1


def test_skewed_key_is_split_when_joined_with_its_aggregate(hot_events):
    df = hot_events.select("actor.login", "noise")
    assert (
        largest_task_share(
            df.join(prepare_for_skew_join(df.groupBy("login").count()), "login")
        )
        < 0.1
    )


def test_write_splits_skewed_partition_and_keeps_small_partition_in_one_file(
    hot_events, path
):
    Table.save(
        hot_events.withColumn(
            "type", when(col("noise") < 0.001, "rare").otherwise("hot")
        ),
        path,
    )
    assert len(parquet_files(path, "type=hot")) >= 8
    assert len(parquet_files(path, "type=rare")) == 1


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    session = session_with_checkpoint_dir(spark, str(tmp_path))
    with Scratch(session) as scratch:
        assert scratch.save(session.range(3)).count() == 3
        assert parquet_files(str(tmp_path))
    assert os.listdir(tmp_path) == ["notes.txt"]


def test_scratch_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch_space, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        Scratch(session_with_checkpoint_dir(spark, ""))
