"""Run a streaming query in bounded micro-batches until the input is exhausted or a batch limit is reached."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from forgelake.session import default_settings
from forgelake.sources import files

MAX_BATCH_BYTES = 1024**3

# Exact counts keep a state entry per distinct value, so use RocksDB to store state on executor disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 0.05


def stream_parquet(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``source_dir``. Each micro-batch reads at least one file, regardless of size."""
    return (
        spark.readStream.schema(schema)
        .options(**files.stream_options(max_batch_bytes))
        .parquet(source_dir)
    )


@dataclass(frozen=True)
class StreamRun:
    """A streaming job run that resumes from ``checkpoint`` and optionally stops after ``max_batches``."""

    checkpoint: str
    max_batches: int | None = None

    def consume(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` on each batch of new or updated rows. The last batch may be replayed after a crash."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", self.checkpoint)
        with default_settings(stream_df.sparkSession, STATE_SETTINGS):
            if self.max_batches is None:
                writer.trigger(availableNow=True).start().awaitTermination()
                return
            for _ in range(self.max_batches):
                if not _run_one_batch(writer):
                    return


def _run_one_batch(writer: DataStreamWriter) -> bool:
    """Run a single micro-batch and return whether input data was available.

    ``Trigger.Once`` ignores the batch size limit. A processing-time trigger respects it and fires immediately, so
    use an effectively infinite interval and stop the query after the first batch.
    """
    query = writer.trigger(processingTime="100000 days").start()
    try:
        while query.lastProgress is None and not query.awaitTermination(_POLL_SECONDS):
            pass
        return query.status["isDataAvailable"]
    finally:
        query.stop()
