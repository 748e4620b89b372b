"""Tests for library distribution and Arrow batch sizes on Python workers."""

import sys

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, repeat

from forgelake.llm.workers import distribute_library


def test_workers_receive_library_and_size_limited_batches(spark):
    def inspect_worker(texts: pa.Array) -> pa.Array:
        has_library = any(entry.endswith("forgelake-source.zip") for entry in sys.path)
        return pa.array(
            [{"has_library": has_library, "batch_bytes": texts.nbytes}] * len(texts)
        )

    for _ in range(2):
        distribute_library(spark)
    texts_df = spark.range(40, numPartitions=1).select(
        repeat(col("id").cast("string"), 500_000).alias("text")
    )
    results = texts_df.select(
        arrow_udf(inspect_worker, "has_library boolean, batch_bytes long")("text")
    ).collect()
    assert all(
        has_library and batch_bytes < 8 * 1024**2
        for ((has_library, batch_bytes),) in results
    )
