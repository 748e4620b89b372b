"""Percentage expressions that return null on division by zero instead of raising an error."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``."""
    return try_divide(numerator * 100.0, denominator)


def grand_total(count_column: str) -> Column:
    """Sum a column over all rows. The window uses a single partition, so use it only on small, pre-aggregated data."""
    return F.sum(count_column).over(Window.partitionBy())


def percent_of_total(count_column: str) -> Column:
    """Return each row's percentage of the :func:`grand_total`."""
    return percent(col(count_column), grand_total(count_column))
