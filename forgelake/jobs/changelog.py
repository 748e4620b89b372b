"""A persisted change log with time travel, retention cleanup, user erasure and restore."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from forgelake.errors import CommitNotRetained, CommitOutOfOrder
from forgelake.functions.times import format_commit_time
from forgelake.operators import changelog
from forgelake.operators.erasure import ErasureSubjects
from forgelake.operators.mutations import delete_matching
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table


class ChangeLog:
    """The change feed of an event table, stored with one partition per commit."""

    def __init__(self, table: Table):
        self.table = table

    @classmethod
    def save(cls, changes: DataFrame, path: str) -> "ChangeLog":
        """Write complete commits to the log at ``path``, creating it if needed. Replayed commits are overwritten."""
        table = Table.open_or_create(
            changes.sparkSession, path, changes.schema, ["commit_time"]
        )
        table.make_room_for(changes.schema)
        table.overwrite_partitions(changes)
        return cls(table)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ChangeLog":
        """Open the change log at ``path``."""
        return cls(Table.open(spark, path))

    @property
    def retained_since(self) -> str:
        """The earliest readable commit time, or an empty string if retention cleanup has never run."""
        self.table.refresh()
        return self.table.properties.get("retained_since", "")

    def read(self) -> DataFrame:
        """Return all retained changes."""
        return self.table.read()

    def nth_newest_commit(self, n: int) -> str:
        """Return the ``n``-th newest commit time, or the oldest if there are fewer. Reads only partition names."""
        return changelog.nth_newest_commit(self.table.data_files(), n)

    def as_of(self, commit_time: str) -> DataFrame:
        """Return the table snapshot as of a retained ``commit_time``. Partitions of later commits are pruned."""
        self._require_retained(commit_time)
        return changelog.as_of(self.read(), commit_time)

    def net_changes(
        self, since: str, scratch: Scratch, until: str | None = None
    ) -> DataFrame:
        """Return net changes since a retained commit time; see :func:`forgelake.operators.changelog.net_changes`."""
        self._require_retained(since)
        return changelog.net_changes(self.read(), since, scratch, until)

    def retain_commits(self, num_commits: int = 5) -> int:
        """Expire changes not needed to read the last ``num_commits`` commits, and return the number removed."""
        return self._retain_since(self.nth_newest_commit(num_commits))

    def retain_hours(self, now: datetime, hours: float = 72) -> int:
        """Expire changes not needed for time travel within the last ``hours`` hours, and return the number removed."""
        return self._retain_since(format_commit_time(now - timedelta(hours=hours)))

    def erase(self, subjects: ErasureSubjects) -> int:
        """Purge all changes to the subjects' events, regardless of each change's actor, and return the event count."""
        log_df = self.table.read_for_update()
        with Scratch(self.table.spark) as scratch:
            event_ids = changelog.find_subject_event_ids(log_df, subjects, scratch)
            self.table.apply(
                delete_matching(log_df, event_ids, col("id") == col("_id"))
            )
            return event_ids.rows.count()

    def restore(self, target_commit: str, commit_time: str) -> DataFrame:
        """Append a commit that restores the state at ``target_commit``, and return its changes.

        Rerunning with the same ``commit_time`` overwrites that commit.
        """
        self._require_retained(target_commit)
        if commit_time < (latest_commit := self.nth_newest_commit(1)):
            raise CommitOutOfOrder(
                f"commit {commit_time} does not follow the log's last, {latest_commit}"
            )
        log_df = self.read().where(col("commit_time") != commit_time)
        next_seq = (
            log_df.agg(F.max("change_seq") + 1).scalar() + monotonically_increasing_id()
        )
        with Scratch(self.table.spark) as scratch:
            changes = changelog.build_restore_changes(
                log_df, target_commit, commit_time, scratch
            )
            self.table.overwrite_partitions(changes.withColumn("change_seq", next_seq))
        return self.read().where(col("commit_time") == commit_time)

    def _retain_since(self, cutoff: str) -> int:
        # Record the cutoff first so that a partially failed cleanup cannot cause incorrect reads.
        self.table.set_properties(retained_since=max(cutoff, self.retained_since))
        with Scratch(self.table.spark) as scratch:
            deletions = changelog.expire(
                self.table.read_for_update(), self.retained_since, scratch
            )
            return self.table.apply(deletions).removed

    def _require_retained(self, commit_time: str) -> None:
        if commit_time < self.retained_since:
            raise CommitNotRetained(commit_time, self.retained_since)
