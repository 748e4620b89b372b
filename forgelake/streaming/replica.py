"""A downstream replica of an event table, kept in sync by consuming its change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelake.functions.times import event_time, utc_date
from forgelake.operators.changelog import CHANGE_KEY, OP_DELETE
from forgelake.operators.mutations import upsert
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table
from forgelake.streaming.runner import StreamRun


def replicate(
    changes: DataFrame,
    path: str,
    run: StreamRun,
    layout: Sequence[str] = ("type", "event_date"),
) -> DataFrame:
    """Apply a stream of changes to the replica at ``path``, partitioned by the ``layout`` columns, and return its rows.

    The replica stores the latest change per id and keeps deletes as tombstones. A late-arriving older write therefore
    cannot undo a delete, and neither arrival order nor batch replays affect the result. Each batch rewrites only the
    partitions in which it replaces a row.
    """
    changes = changes.withColumn("event_date", utc_date(event_time()))
    replica = Table.open_or_create(changes.sparkSession, path, changes.schema, layout)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(replica.spark) as scratch:
            replica.apply(
                upsert(
                    replica.read_for_update(),
                    batch_df,
                    scratch,
                    CHANGE_KEY,
                    (),
                    ["_position"],
                )
            )

    run.consume(changes, upsert_batch)
    return read_replica(replica.spark, path)


def read_replica(spark: SparkSession, path: str) -> DataFrame:
    """Read the replica at ``path``, excluding tombstones."""
    return Table.open(spark, path).read().where(col("op") != OP_DELETE).drop("op")
