"""Materialized hourly counts, updated incrementally from the event table's commits."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, trunc
from pyspark.sql.types import DateType

from forgelake.errors import CommitNotRetained, LakeError
from forgelake.functions.times import event_time, hour_start, utc_date
from forgelake.jobs.store import EventStore
from forgelake.operators.mutations import Changes
from forgelake.schema import LONG, TEXT, TIME, record
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table

log = logging.getLogger(__name__)

_SCHEMA = record(hour_start=TIME, type=TEXT, events=LONG, month=DateType())


class HourlyRollup:
    """Event counts per ``hour_start`` and ``type``, stored at ``path`` and partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table.open_or_create(spark, path, _SCHEMA, ["month"])

    @property
    def commit_time(self) -> str | None:
        """The last commit applied to the rollup, or None before the first refresh or after a partially failed write."""
        return self.table.properties.get("commit_time")

    def read(self) -> DataFrame:
        """Return the rollup rows with a positive event count."""
        return self.table.read().where(col("events") > 0).drop("month")

    def follow(self, store: EventStore) -> None:
        """Refresh up to the store's last commit: incrementally if its changes are available, otherwise in full.

        A replayed commit may have changed since it was counted, so it also triggers a full refresh.
        """
        events = store.read()
        if (
            self.commit_time is not None
            and self.table.properties.get("repeated_commits") == store.repeated_commits
        ):
            try:
                self.update(store.changes_since(self.commit_time), store.last_commit)
                return
            except CommitNotRetained as exc:
                log.info("recounting the table: %s", exc)
        self.recount(events, store.last_commit)
        self.table.set_properties(repeated_commits=store.repeated_commits)

    def recount(self, events: DataFrame, commit_time: str = "") -> None:
        """Recompute all counts from ``events``, replacing the existing values."""
        negated_counts = self.table.read().select("hour_start", "type", -col("events"))
        self._add(_to_weighted_counts(events, 1).union(negated_counts), commit_time)

    def update(self, changes: Changes, commit_time: str) -> None:
        """Add the rows written up to ``commit_time`` and subtract those removed. No-op if already applied."""
        if self.commit_time is None:
            raise LakeError(
                f"the counts at {self.table.path} need a recount before they can be updated"
            )
        if commit_time <= self.commit_time:
            return
        deltas = _to_weighted_counts(changes.removed, -1)
        for written_df in (changes.updated, changes.inserted):
            if written_df is not None:
                deltas = deltas.union(_to_weighted_counts(written_df, 1))
        self._add(deltas, commit_time)

    def _add(self, deltas: DataFrame, commit_time: str) -> None:
        with Scratch(self.table.spark) as scratch:
            net_deltas = scratch.save(
                _aggregate_hourly_counts(deltas).where(col("events") != 0)
            )
            self.table.set_properties(commit_time=None)
            self.table.merge_partitions(
                net_deltas,
                lambda existing, incoming: _aggregate_hourly_counts(
                    existing.unionByName(incoming)
                ),
            )
        self.table.set_properties(commit_time=commit_time)


def _to_weighted_counts(events: DataFrame, weight: int) -> DataFrame:
    group_keys = [hour_start(event_time()), nullif("type", lit(""))]
    return events.select(*group_keys, lit(weight)).toDF("hour_start", "type", "events")


def _aggregate_hourly_counts(weighted_counts: DataFrame) -> DataFrame:
    hourly_counts = weighted_counts.groupBy("hour_start", "type").agg(
        F.sum("events").alias("events")
    )
    return hourly_counts.withColumn("month", trunc(utc_date("hour_start"), "month"))
