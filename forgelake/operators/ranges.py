"""Window operations for groups that are too large for a single task.

A standard window processes each group in one task. These operators range-partition the rows by sort order, apply the
window within each partition, and carry one value per partition forward to subsequent partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from forgelake.sources.scratch import Scratch

RANGE_COLUMN = "_range"


def assign_range_partitions(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and add the partition id, with at most one range per shuffle partition.

    Range boundaries are sampled, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_COLUMN, spark_partition_id()
    )


def add_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add ``earlier``: the last non-null ``value_col`` in preceding rows with the same ``keys``, by ``order_by``."""
    local_window = (
        Window.partitionBy(RANGE_COLUMN, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partitioned = assign_range_partitions(df, *keys, *order_by).withColumn(
        "earlier", last(value_col, ignorenulls=True).over(local_window)
    )
    partitioned = scratch.save(partitioned)
    entry = struct(
        struct(*keys).alias("key"),
        struct(*order_by).alias("order"),
        col(value_col).alias("value"),
    )
    preceding_ranges = Window.orderBy(RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_values = (
        partitioned.groupBy(RANGE_COLUMN)
        .agg(F.max(when(col(value_col).isNotNull(), entry)).alias("last"))
        .select(RANGE_COLUMN, F.max("last").over(preceding_ranges).alias("_carried"))
    )
    carried_value = when(col("_carried.key") == struct(*keys), col("_carried.value"))
    return (
        partitioned.join(broadcast(boundary_values), RANGE_COLUMN)
        .withColumn("earlier", coalesce("earlier", carried_value))
        .drop(RANGE_COLUMN, "_carried")
    )


def rank_within_groups(
    df: DataFrame, group_col: str, *order_by: Column, scratch: Scratch
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. Scales to any number and size of groups."""
    local_window = Window.partitionBy(RANGE_COLUMN, group_col).orderBy(*order_by)
    ranked = scratch.save(
        assign_range_partitions(df, group_col, *order_by).withColumn(
            "place", row_number().over(local_window)
        )
    )
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(RANGE_COLUMN)
    ) - col("count")
    join_key = struct(RANGE_COLUMN, group_col)
    offsets = (
        ranked.groupBy(RANGE_COLUMN, group_col)
        .count()
        .select(join_key.alias("_cell"), offset.alias("_offset"))
    )
    # Only a partition's first group can start in an earlier partition, so each has at most one non-zero offset.
    return (
        ranked.join(
            broadcast(offsets.where(col("_offset") > 0)),
            join_key == col("_cell"),
            "left",
        )
        .withColumn("place", col("place") + zeroifnull("_offset"))
        .drop(RANGE_COLUMN, "_cell", "_offset")
    )
