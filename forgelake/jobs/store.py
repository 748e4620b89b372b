"""Keyed event table with timestamped commits, history, maintenance and catalog registration."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import DateType, StructType

from forgelake.errors import CommitNotRetained, CommitOutOfOrder, CommitUnfinished
from forgelake.functions.times import (
    parse_commit_time,
    format_commit_time,
    event_time,
    utc_date,
)
from forgelake.jobs.compaction import TARGET_FILE_BYTES, compact
from forgelake.jobs.history import History
from forgelake.operators import mutations
from forgelake.operators.erasure import ErasureSubjects
from forgelake.operators.mutations import EVENT_KEY, Changes, RecordKey
from forgelake.operators.positions import POSITION
from forgelake.operators.views import flat_view_sql
from forgelake.schema import EVENT_SCHEMA, TEXT, extended
from forgelake.sources import catalog
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import WriteImpact, Table

log = logging.getLogger(__name__)

# Columns that a table may have in addition to the event schema.
METADATA_COLUMNS = ("commit_time", "event_date", "feed_position", "row_seq")

Mutation = Callable[[DataFrame, Scratch], Changes]


@dataclass(frozen=True)
class StoreSettings:
    """Layout and maintenance settings, persisted with the table so that every job uses the same values.

    ``partition_by`` may include ``event_date``, which is derived from ``created_at``. Partitions are rewritten as a
    whole, so with the default a load rewrites only the days that it modifies.

    ``key`` may include partition columns, as in ``("type", "id")`` or ``("event_date", "id")``. Ids are then unique
    only within those columns, but a load can prune its scan to the partitions of the incoming rows.

    Earlier snapshots stay readable for ``retain_commits`` commits or ``retain_hours`` hours, whichever is longer.
    If neither is set, no history is kept.
    """

    partition_by: Sequence[str] = ("type", "event_date")
    key: Sequence[str] = ("id",)
    catalog_name: str | None = None
    retain_commits: int | None = 5
    retain_hours: float | None = None
    compact_every: int | None = 4
    target_file_bytes: int = TARGET_FILE_BYTES

    def cutoff(self, commits: Sequence[str]) -> str:
        """Return the earliest commit time to retain, given ``commits`` oldest first. An empty string retains all."""
        retain_count = self.retain_commits or 1
        by_count = commits[-retain_count] if len(commits) >= retain_count else ""
        if not self.retain_hours:
            return by_count
        return min(
            by_count,
            format_commit_time(
                parse_commit_time(commits[-1]) - timedelta(hours=self.retain_hours)
            ),
        )


class EventStore:
    """A persisted event table. Every row has the ``commit_time`` of the commit that wrote it.

    Commit times must be strictly increasing, except that the last write may be retried with the same commit time.
    Retries are idempotent, whether or not the original write failed. A failed write blocks reads and writes until it
    is retried or rolled back with :meth:`restore`.
    """

    def __init__(self, table: Table):
        self.table = table
        self.spark = table.spark
        self.settings = StoreSettings(**table.properties["settings"])
        self.history = (
            History(table)
            if self.settings.retain_commits or self.settings.retain_hours
            else None
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        settings: StoreSettings = StoreSettings(),
        schema: StructType = EVENT_SCHEMA,
    ) -> "EventStore":
        """Create an empty table at ``path``, which must not contain any files."""
        if settings.catalog_name:
            catalog.warn_unless_persistent(spark, settings.catalog_name)
        derived_fields = (
            {"event_date": DateType()} if "event_date" in settings.partition_by else {}
        )
        schema = extended(schema, commit_time=TEXT, **derived_fields)
        return cls(
            Table.create(
                spark, path, schema, settings.partition_by, settings=asdict(settings)
            )
        )

    @classmethod
    def save(
        cls,
        events: DataFrame,
        path: str,
        settings: StoreSettings = StoreSettings(),
        same_clock: bool = True,
    ) -> "EventStore":
        """Create a table from ``events`` without merging them, preserving their existing commit times.

        History starts at the latest of those commit times. If ``same_clock`` is set, new commits must come after it.
        """
        store = cls.create(events.sparkSession, path, settings, events.schema)
        store.table.append(store._with_derived_columns(events))
        if store.history and (
            latest_commit := store.read().agg(F.max("commit_time")).first()[0]
        ):
            last_write = (
                {"last_write": ["save", latest_commit], "finished": True}
                if same_clock
                else {}
            )
            store.table.set_properties(
                retained_since=latest_commit, expired_until=latest_commit, **last_write
            )
        store.publish()
        return store

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "EventStore":
        """Open the existing table at ``path``."""
        return cls(Table.open(spark, path))

    @property
    def event_schema(self) -> StructType:
        """The declared event schema, excluding the table's metadata columns."""
        return StructType(
            [field for field in self.table.schema if field.name not in METADATA_COLUMNS]
        )

    @property
    def recent_commits(self) -> list[str]:
        """The times of the last ``retain_commits`` completed commits, oldest first, including delete-only commits."""
        return self.table.properties.get("commits", [])

    @property
    def last_commit(self) -> str:
        """The commit time of the current snapshot, or an empty string if there is none yet."""
        return max(self.recent_commits, default=self.retained_since)

    @property
    def retained_since(self) -> str:
        """The earliest commit time available for time travel."""
        return self.table.properties.get("retained_since", "")

    @property
    def repeated_commits(self) -> int:
        """The number of times a completed commit was replayed. Consumers must fully reload when this changes."""
        return self.table.properties.get("repeated_commits", 0)

    def unfinished(self, operation: str, notes: Mapping | None = None) -> str | None:
        """Return the commit time to retry if the last write failed and matches ``operation`` and any ``notes``."""
        self.table.refresh()
        if self.table.properties.get("finished", True):
            return None
        last_op, last_time = self.table.properties["last_write"]
        return (
            last_time
            if operation == last_op
            and notes in (None, self.table.properties.get("last_notes"))
            else None
        )

    def next_stamp(self, now: datetime) -> str:
        """Return the next commit time: ``now`` or one millisecond after the last write, whichever is later."""
        if "last_write" not in self.table.properties:
            return format_commit_time(now)
        _, last_time = self.table.properties["last_write"]
        return max(
            format_commit_time(now),
            format_commit_time(
                parse_commit_time(last_time) + timedelta(milliseconds=1)
            ),
        )

    def read(self) -> DataFrame:
        """Return the current rows. Raises if a write is unfinished, so partial data is never certified or published."""
        self._require_finished()
        return self.table.read()

    def as_of(self, commit_time: str) -> DataFrame:
        """Return the snapshot at a retained commit time, excluding rows erased since. Requires no shuffle."""
        return (
            self.read()
            .where(~_written_after(commit_time))
            .unionByName(self._replaced_since(commit_time))
        )

    def changes_since(self, commit_time: str) -> Changes:
        """Return the net changes since a retained commit time, for incremental consumers.

        Erased rows are not tracked, so a commit time before an erasure is rejected and the consumer must fully reload.
        """
        df = self.read()
        is_new = _written_after(commit_time)
        if commit_time < (erased_at := self.table.properties.get("erased_at", "")):
            raise CommitNotRetained(commit_time, erased_at)
        return Changes(
            df.where(~is_new),
            removed=self._replaced_since(commit_time),
            inserted=df.where(is_new),
        )

    def upsert(
        self,
        batch: DataFrame,
        commit_time: str,
        arrival: Sequence[str] | None = None,
        version: Sequence[str] = EVENT_KEY.version,
        notes: Mapping[str, object] | None = None,
    ) -> WriteImpact:
        """Insert new events and replace older versions; see :func:`forgelake.operators.mutations.upsert`.

        The table schema evolves to include fields that the batch adds or widens; an incompatible batch is rejected
        before anything is written. ``notes`` are saved as table properties in the step that finalizes the commit.
        """
        overrides = {"type": nullif("type", lit("")), "commit_time": lit(commit_time)}
        batch = self._with_derived_columns(batch.withColumns(overrides))
        self.table.make_room_for(batch.drop(POSITION, *arrival or ()).schema)
        key = RecordKey(tuple(self.settings.key), tuple(version))

        def merge(df: DataFrame, scratch: Scratch) -> Changes:
            pruned_df = self.table.reachable(df, batch, key.columns)
            return mutations.upsert(
                pruned_df, batch, scratch, key, arrival, self._stored_order()
            )

        return self._commit("upsert", commit_time, merge, notes)

    def deduplicate(self, commit_time: str) -> WriteImpact:
        """Keep only the latest row for each key, to repair a table that was loaded without merging."""
        key = RecordKey(tuple(self.settings.key))
        order = self._stored_order()
        return self._commit(
            "repair",
            commit_time,
            lambda df, scratch: mutations.deduplicate(df, scratch, key, order),
        )

    def update(
        self,
        condition: Column,
        assignments: Mapping[str, Column],
        commit_time: str,
        keys: DataFrame | None = None,
    ) -> WriteImpact:
        """Apply ``assignments`` to the rows that match ``condition``, restricted to the ids in ``keys`` if given."""
        # Skip rows already updated by an earlier attempt at this commit, since assignments may not be idempotent.
        condition = condition & ~col("commit_time").eqNullSafe(commit_time)

        def apply_assignments(df: DataFrame, scratch: Scratch) -> Changes:
            if keys is None:
                return mutations.update_where(df, condition, assignments, commit_time)
            return mutations.update_keys(
                df, keys, condition, assignments, commit_time, scratch
            )

        return self._commit("update", commit_time, apply_assignments)

    def correct(self, requests: DataFrame, commit_time: str) -> WriteImpact:
        """Apply a table of corrections; see :func:`forgelake.operators.mutations.apply_corrections`."""
        return self._commit(
            "correct",
            commit_time,
            lambda df, scratch: mutations.apply_corrections(
                df, requests, commit_time, scratch
            ),
        )

    def fill(
        self,
        sources: DataFrame,
        paths: Sequence[str],
        commit_time: str,
        arrival: Sequence[str],
    ) -> WriteImpact:
        """Backfill null fields from copies of the events; see :func:`forgelake.operators.mutations.backfill_fields`."""

        def backfill(df: DataFrame, scratch: Scratch) -> Changes:
            return mutations.backfill_fields(
                df, sources, paths, commit_time, scratch, arrival
            )

        return self._commit("fill", commit_time, backfill)

    def delete(self, keys: DataFrame, commit_time: str) -> WriteImpact:
        """Delete the rows whose ``id`` is in ``keys``. They remain in the history for the retention period."""
        return self._commit(
            "delete",
            commit_time,
            lambda df, scratch: mutations.delete_keys(df, keys, scratch),
        )

    def erase(self, subjects: ErasureSubjects, commit_time: str) -> WriteImpact:
        """Permanently delete the data subjects' events from the table's files and history.

        Earlier versions under a different login are also erased, unless another user's current row still has the id.
        """

        def erase_subjects(df: DataFrame, scratch: Scratch) -> Changes:
            if (
                self.history
                and (history_df := self.history.table().read()).inputFiles()
            ):
                ids = subjects.ids_left_empty(df, history_df, scratch)
                self.history.remove(
                    lambda old_df: mutations.delete_matching(
                        old_df, ids, col("id") == col("_id")
                    )
                )
                self.history.remove(subjects.erase)
            return subjects.erase(df)

        return self._commit(
            "erase",
            commit_time,
            erase_subjects,
            {"erased_at": commit_time},
            keep_removed=False,
        )

    def restore(self, target_commit: str, commit_time: str) -> WriteImpact:
        """Roll back to ``target_commit`` by writing a new commit. The reverted snapshots stay readable."""

        def roll_back(df: DataFrame, scratch: Scratch) -> Changes:
            # A failed write is not a valid restore point.
            restore_to = min(target_commit, self.last_commit)
            restored_df = scratch.save(
                self._replaced_since(restore_to).withColumn(
                    "commit_time", lit(commit_time)
                )
            )
            return replace(
                mutations.delete_where(df, _written_after(restore_to)),
                inserted=restored_df,
            )

        return self._commit("restore", commit_time, roll_back)

    def evolve(self, schema: StructType) -> None:
        """Evolve to a new event schema, which may only add or widen fields. Metadata columns are preserved."""
        metadata_types = {
            field.name: field.dataType
            for field in self.table.schema
            if field.name in METADATA_COLUMNS
        }
        self.table.evolve(extended(schema, **metadata_types))
        self.publish()

    def compact(self) -> int:
        """Compact small files and return the number of partitions rewritten. Does not create a commit."""
        num_rewritten = compact(self.table, self.settings.target_file_bytes)
        if num_rewritten:
            self.publish()
        return num_rewritten

    def publish(self, impact: WriteImpact | None = None) -> None:
        """Sync the table and its flat view ``<name>_flat`` to the catalog, if a catalog name is configured.

        If there was only one write since the last call, pass its ``impact`` to sync just the affected partitions.
        """
        if name := self.settings.catalog_name:
            is_new = catalog.register(self.table, name, impact)
            if is_new and (
                query := flat_view_sql(
                    catalog.quote_identifier(name), self.table.schema
                )
            ):
                catalog.register_flat_view(self.spark, name, query)
            self.table.set_properties(published=True)

    def _commit(
        self,
        op: str,
        commit_time: str,
        mutation: Mutation,
        notes: Mapping | None = None,
        keep_removed: bool = True,
    ) -> WriteImpact:
        """Mark the write as started, copy replaced versions to the history, apply the changes and mark it finished."""
        self.table.refresh()
        was_published = self.table.properties.get("published", False)
        is_retry = self.table.properties.get("last_write") == [op, commit_time]
        self._settle_last_write(op, commit_time, is_retry)
        with Scratch(self.spark) as scratch:
            changes = mutation(self.table.read_for_update(), scratch)
            if changes.updated is not None:
                remaining_df, updated_df = map(
                    self._with_derived_columns, (changes.remaining, changes.updated)
                )
                changes = replace(changes, remaining=remaining_df, updated=updated_df)
            impact = self.table.impact(changes)
            self.table.set_properties(
                last_write=[op, commit_time],
                last_notes=notes,
                finished=False,
                published=False,
            )
            if self.history and keep_removed and impact.removed:
                self.history.record(
                    changes.removed.where(impact.affects()), commit_time
                )
            self.table.apply(changes, impact)
        self._finish(commit_time, notes or {})
        rows_written = impact.inserted + impact.updated
        log.info(
            "%s %s: %d rows written, %d versions removed",
            op,
            commit_time,
            rows_written,
            impact.removed,
        )
        self.publish(impact if was_published and not is_retry else None)
        self._keep_up()
        return impact

    def _settle_last_write(self, op: str, commit_time: str, is_retry: bool) -> None:
        """Validate commit order and clean up data that a failed or retried write would otherwise duplicate."""
        if "last_write" not in self.table.properties:
            return
        last_op, last_time = self.table.properties["last_write"]
        has_failed = not self.table.properties["finished"]
        if not is_retry and not (op == "restore" and self.history):
            self._require_finished()
        if commit_time <= last_time and not is_retry:
            raise CommitOutOfOrder(
                f"commit {commit_time} does not follow the {last_op} at {last_time}"
            )
        self.table.finish_emptying()
        if self.history and has_failed:
            self.history.forget_unreplaced(last_time)
        if last_op == "upsert" and (is_retry or has_failed):
            # Keyed rows merge with their earlier copies when reloaded; rows without a key would be duplicated.
            self.table.set_properties(finished=False)
            is_keyless_leftover = (
                col("commit_time") == last_time
            ) & EVENT_KEY.is_missing()
            self.table.apply(
                mutations.delete_where(
                    self.table.read_for_update(), is_keyless_leftover
                )
            )

    def _finish(self, commit_time: str, notes: Mapping) -> None:
        is_new = commit_time not in self.recent_commits
        commits = sorted({*self.recent_commits, commit_time})
        self.table.set_properties(
            finished=True,
            commits=commits[-(self.settings.retain_commits or 1) :],
            commit_count=self.table.properties.get("commit_count", 0) + is_new,
            repeated_commits=self.repeated_commits + (not is_new),
            retained_since=max(self.settings.cutoff(commits), self.retained_since),
            **notes,
        )

    def _keep_up(self) -> None:
        if self.history and self.retained_since > self.table.properties.get(
            "expired_until", ""
        ):
            self.history.expire(self.retained_since)
            self.table.set_properties(expired_until=self.retained_since)
        if (
            self.settings.compact_every
            and self.table.properties["commit_count"] % self.settings.compact_every == 0
        ):
            self.compact()

    def _require_finished(self) -> None:
        self.table.refresh()
        if not self.table.properties.get("finished", True):
            op, commit_time = self.table.properties["last_write"]
            raise CommitUnfinished(
                f"the {op} at {commit_time} has not finished; wait for it, repeat it or restore"
            )

    def _replaced_since(self, commit_time: str) -> DataFrame:
        """Return the row versions that were current at ``commit_time`` and have since been replaced or deleted."""
        if not self.history or commit_time < self.retained_since:
            raise CommitNotRetained(
                commit_time, self.retained_since if self.history else None
            )
        return self.history.replaced_after(commit_time).where(
            ~_written_after(commit_time)
        )

    def _stored_order(self) -> list[str]:
        return (
            ["row_seq", POSITION]
            if "row_seq" in self.table.schema.names
            else [POSITION]
        )

    def _with_derived_columns(self, events: DataFrame) -> DataFrame:
        if "event_date" in self.settings.partition_by:
            return events.withColumn("event_date", utc_date(event_time()))
        return events


def _written_after(commit_time: str) -> Column:
    """Match rows written after ``commit_time``. Rows with a null commit time count as older than every commit."""
    return col("commit_time").isNotNull() & (col("commit_time") > commit_time)
