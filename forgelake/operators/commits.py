"""Commit queries based on the ``commit_time`` of live rows. Delete-only and fully overwritten commits do not appear."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from forgelake.operators.ranking import rank_rows


def status(events: DataFrame) -> DataFrame:
    """Return one row with ``total_records`` and ``latest_commit``, which is null for an empty table."""
    return events.agg(
        count("*").alias("total_records"), F.max("commit_time").alias("latest_commit")
    )


def count_rows_per_commit(events: DataFrame, limit: int | None = None) -> DataFrame:
    """Return ``place``, ``commit_time`` and ``live_rows`` per commit, newest first, up to an optional ``limit``."""
    counts = events.groupBy("commit_time").agg(count("*").alias("live_rows"))
    return rank_rows(counts, desc("commit_time"), limit=limit)


def get_commit_rows(events: DataFrame, commit_time: str | None = None) -> DataFrame:
    """Return the rows written by a commit, by default the latest. The filter is pushed down to the Parquet reader."""
    target_commit = (
        events.agg(F.max("commit_time")).scalar()
        if commit_time is None
        else lit(commit_time)
    )
    return events.where(col("commit_time") == target_commit)
