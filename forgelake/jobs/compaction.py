"""Compact the small files produced by successive commits."""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    from_json,
    lit,
    pmod,
    struct,
    substring_index,
    try_divide,
    xxhash64,
)

from forgelake.operators.joins import materialize_lookup
from forgelake.sources.scratch import Scratch
from forgelake.sources.table import Table

TARGET_FILE_BYTES = 120 * 1024**2

# A file is considered full once it reaches this fraction of the target size.
_FULL_FILE_RATIO = 0.75
# Spark overwrites entire partitions, so compacting small files also rewrites the partition's full files. To limit
# write amplification, allow at most this many full-file rewrites per file eliminated.
_MAX_REWRITES_PER_FILE_SAVED = 4


def append_by_commit(
    table: Table, events: DataFrame, rows_per_task: int = 500_000
) -> None:
    """Append ``events`` in one job, with separate files per ``commit_time`` as if each commit were written separately.

    Each commit gets dedicated tasks in proportion to its row count.
    """
    commits = events.groupBy("commit_time").agg(
        ceil(count("*") / rows_per_task).alias("_tasks")
    )
    commits = commits.withColumn(
        "_end", F.sum("_tasks").over(Window.orderBy("commit_time"))
    )
    with Scratch(table.spark) as scratch:
        commits = materialize_lookup(commits, scratch)
        num_tasks = commits.rows.agg(F.max("_end")).first()[0] or 1
        task_id = (col("_end") - 1 - pmod(xxhash64(*events.columns), "_tasks")).cast(
            "int"
        )
        table.append(
            events.join(commits.side, "commit_time").repartitionById(
                num_tasks, task_id
            ),
            arranged=True,
        )


def file_counts(table: Table) -> DataFrame:
    """Return the number of ``files`` and their total ``bytes`` for each partition."""
    partitions = table.data_files().groupBy(*table.partition_by)
    return partitions.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact small files into files of about ``target_bytes``, and return the number of partitions rewritten.

    Only rows from small files are shuffled, with one task per compacted file. Full files in the same partition are
    copied without a shuffle, and a partition is skipped if that cost outweighs the reduction in file count. Row
    contents are unchanged.
    """
    table.refresh()
    table.finish_emptying()
    min_full_bytes = int(_FULL_FILE_RATIO * target_bytes)
    with Scratch(table.spark) as scratch:
        plan = materialize_lookup(
            _plan_compaction(table, target_bytes, min_full_bytes), scratch
        )
        per_partition = plan.rows.select("_file.*", "_slot").groupBy(
            table.partition_label()
        )
        output_counts = dict(per_partition.agg(F.max("_slot") + 1).collect())
        if output_counts:
            output_offsets = dict(
                zip(output_counts, accumulate(output_counts.values(), initial=0))
            )
            offset = from_json(lit(json.dumps(output_offsets)), "map<string, int>")[
                table.partition_label()
            ]
            assignments = plan.side.select("_file.*", "*").select(
                "_file", (offset + col("_slot")).alias("_output")
            )
            file_size = col("_metadata.file_size").alias("_size")
            df = table.within(
                table.read(_file(table, col("_metadata.file_name")), file_size),
                list(output_counts),
            )
            compacted = df.where(col("_size") < target_bytes).join(assignments, "_file")
            compacted = compacted.repartitionById(
                sum(output_counts.values()), "_output"
            ).select(*table.schema.names)
            copied = df.where(col("_size") >= min_full_bytes).join(
                assignments, "_file", "left_anti"
            )
            table.overwrite_partitions(
                compacted.union(copied.select(*table.schema.names)), arranged=True
            )
    return len(output_counts)


def _plan_compaction(table: Table, target_bytes: int, min_full_bytes: int) -> DataFrame:
    """Map each ``_file`` to be compacted to a ``_slot``, the index of its output file within the partition.

    If a partition fits in one file, all of its files are treated as small. Files are merged in write order, which keeps
    each commit's rows clustered for readers that filter by commit, time or id. Only the file listing is read, so the
    windows hold one row per file.
    """
    window = Window.partitionBy(*table.partition_by)
    is_small = (col("length") < min_full_bytes) | (
        F.sum("length").over(window) <= target_bytes
    )
    total_bytes = F.sum("length").over(window)
    num_outputs = ceil(total_bytes / target_bytes)
    midpoint = (
        F.sum("length").over(window.orderBy("modificationTime", "path"))
        - col("length") / 2
    )
    return (
        table.data_files()
        .withColumn("_is_small", is_small)
        .withColumn("_full_files", count_if(~col("_is_small")).over(window))
        .where("_is_small")
        .withColumn(
            "_slot", floor(try_divide(midpoint * num_outputs, total_bytes)).cast("int")
        )
        .withColumn("_saved", count("*").over(window) - num_outputs)
        .where(
            (col("_saved") > 0)
            & (col("_saved") * _MAX_REWRITES_PER_FILE_SAVED >= col("_full_files"))
        )
        .select(_file(table, substring_index("path", "/", -1)), "_slot")
    )


def _file(table: Table, file_name: Column) -> Column:
    return struct(*table.partition_by, file_name.alias("_name")).alias("_file")
