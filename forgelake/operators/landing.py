"""Determine which hourly archives a run expects and check for missing or undersized files."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from forgelake.functions.times import as_utc
from forgelake.sources.archives import archive_hour, archive_name

OK = "ok"
TOO_SMALL = "too_small"
MISSING = "missing"

PUBLISHING_LAG = timedelta(hours=3)


@dataclass(frozen=True)
class LoadWindow:
    """The range of hours loaded by a run at ``now``. It ends ``lag`` earlier to allow for the feed's publishing delay."""

    now: datetime
    hours: int = 24
    lag: timedelta = PUBLISHING_LAG
    min_bytes: int = 1024

    def file_names(self) -> list[str]:
        """Return the expected archive file names, oldest first."""
        window_end = as_utc(self.now) - self.lag
        return [
            archive_name(window_end - timedelta(hours=offset))
            for offset in reversed(range(self.hours))
        ]


def audit_window(attempts: DataFrame, window: LoadWindow) -> DataFrame:
    """Return ``hour_start``, ``file_name``, ``size_bytes`` and ``status`` for each archive expected in ``window``.

    ``attempts`` has a ``file_name`` and ``size_bytes`` for each download attempt. The largest size per file is used.
    """
    file_names = window.file_names()
    expected_files = attempts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(file_names)).alias("file_name")
    )
    window_attempts = attempts.where(col("file_name").isin(file_names)).select(
        "file_name", "size_bytes"
    )
    return _classify_archives(
        window_attempts.unionByName(expected_files, allowMissingColumns=True),
        window.min_bytes,
    )


def audit_backlog(
    attempts: DataFrame, min_bytes: int = LoadWindow.min_bytes
) -> DataFrame:
    """Like :func:`audit_window`, but for all archives in ``attempts``. Files with non-archive names are ignored."""
    return _classify_archives(
        attempts.where(archive_hour("file_name").isNotNull()), min_bytes
    )


def _classify_archives(attempts: DataFrame, min_bytes: int) -> DataFrame:
    max_size = F.max("size_bytes")
    status = (
        when(max_size.isNull(), MISSING)
        .when(max_size < min_bytes, TOO_SMALL)
        .otherwise(OK)
    )
    return (
        attempts.groupBy("file_name")
        .agg(max_size.alias("size_bytes"), status.alias("status"))
        .select(archive_hour("file_name").alias("hour_start"), "*")
    )
