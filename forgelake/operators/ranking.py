"""Ranking and top-N helpers for reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc


def rank_rows(df: DataFrame, *order_by: Column, limit: int | None = None) -> DataFrame:
    """Sort ``df`` by ``order_by`` and prepend a 1-based row number, ``place``.

    With a ``limit``, each task emits only its local top N rows. Without one, all rows are shuffled to a single
    partition, which is only suitable for small aggregated results.
    """
    top_rows = df if limit is None else df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def leaderboard_order(count_col: str, name_col: str) -> tuple[Column, Column]:
    """Return the leaderboard sort order: ``count_col`` descending, then ``name_col`` ascending with nulls last."""
    return desc(count_col), asc_nulls_last(name_col)


def top_n_per_group(
    df: DataFrame, group_col: str, *order_by: Column, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``place``. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= limit)
