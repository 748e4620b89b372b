"""Spark session settings that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that can only be set at session startup. The jobs run unattended and execute many small, similar queries.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

JOB_SETTINGS = {
    # A single bot or repository can dominate the feed, so split skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "forgelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Unspecified settings fall back to ``spark-submit`` and the cluster defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default job settings without overriding values already set on the session."""
    _set_defaults(spark, JOB_SETTINGS | _shuffle_partition_settings(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block without overriding values already set on the session."""
    applied_keys = _set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _shuffle_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Size shuffle partitions by core count: Spark's default of 200 is too many locally, too few on a large cluster."""
    cores = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        return {"spark.sql.shuffle.partitions": str(max(200, 4 * cores))}
    return {
        "spark.sql.shuffle.partitions": str(cores),
        # In local mode, listing directories on the driver is faster than launching a task for each.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }


def _set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
