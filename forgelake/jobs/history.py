"""Store replaced and deleted row versions to support time travel.

Live rows are not copied here, so the history grows with change volume rather than table size. It is partitioned by
``replaced_at``, the commit that removed each version from the live table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2, struct, to_json

from forgelake.operators.joins import materialize_lookup
from forgelake.operators.mutations import Changes, delete_matching
from forgelake.schema import TEXT, extended
from forgelake.sources import files
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table

# Spark and other engines skip folders that start with an underscore when they read the live table.
HISTORY_FOLDER = "_history/versions"


class History:
    """The superseded row versions of ``live_table``."""

    def __init__(self, live_table: Table):
        self._live = live_table

    def table(self) -> Table:
        """Open or create the history table, evolving its schema to match the live table."""
        schema = extended(self._live.schema, replaced_at=TEXT)
        path = files.join(self._live.path, HISTORY_FOLDER)
        history = Table.open_or_create(self._live.spark, path, schema, ["replaced_at"])
        history.evolve(schema)
        return history

    def record(self, versions: DataFrame, commit_time: str) -> None:
        """Append the row ``versions`` that the commit at ``commit_time`` is about to remove from the live table."""
        self.table().append(versions.withColumn("replaced_at", lit(commit_time)))

    def replaced_after(self, commit_time: str) -> DataFrame:
        """Return the row versions replaced or deleted after ``commit_time``."""
        return (
            self.table()
            .read()
            .where(col("replaced_at") > commit_time)
            .drop("replaced_at")
        )

    def remove(self, delete_fn: Callable[[DataFrame], Changes]) -> None:
        """Apply the deletions returned by ``delete_fn`` to the history table."""
        history = self.table()
        history.apply(delete_fn(history.read_for_update()))

    def expire(self, cutoff: str) -> None:
        """Expire versions not visible to reads at or after ``cutoff``. Clears entire partitions without a data scan."""
        history = self.table()
        history.empty_partitions(
            history.labels_of(history.data_files().where(col("replaced_at") <= cutoff))
        )

    def forget_unreplaced(self, commit_time: str) -> None:
        """Delete the versions that a failed commit recorded but never removed from the live table."""
        row_hash = sha2(to_json(struct(*self._live.schema.names)), 256)
        in_commit = col("replaced_at") == commit_time
        recorded_hashes = (
            self.table().read().where(in_commit).select(row_hash.alias("_content"))
        )
        with Scratch(self._live.spark) as scratch:
            live_hashes = materialize_lookup(
                self._live.read()
                .select(row_hash.alias("_content"))
                .intersect(recorded_hashes),
                scratch,
            )
            is_unreplaced = in_commit & (row_hash == col("_content"))
            self.remove(
                lambda versions: delete_matching(versions, live_hashes, is_unreplaced)
            )
