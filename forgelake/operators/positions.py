"""Identify rows by storage position, so that row-level changes can be computed from a few narrow columns.

A row's ``_position`` consists of its ``file`` and ``row`` index, and is unique even for duplicate rows. Rows of a
persisted table also have a ``_partition`` label.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, lag, lit, struct, xxhash64

from forgelake.operators.joins import Lookup
from forgelake.sources.scratch import Scratch

POSITION, PARTITION = "_position", "_partition"


def make_position(file_id: Column, row_index: Column) -> Column:
    """Build a position struct from two long columns."""
    return struct(file_id.alias("file"), row_index.alias("row")).alias(POSITION)


def stored_position() -> Column:
    """Return the position of a row read directly from a Parquet scan."""
    return make_position(xxhash64("_metadata.file_path"), col("_metadata.row_index"))


def materialize_with_positions(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Write ``df`` to scratch storage and read it back with row positions."""
    return scratch.save(df).select("*", stored_position())


def get_location_columns(df: DataFrame) -> list[str]:
    """Return whichever of ``_partition`` and ``_position`` are present in ``df``."""
    return [name for name in (PARTITION, POSITION) if name in df.columns]


def join_by_position(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Left join ``lookup`` by position, flagging matches with ``_is_noted``. Each row must have at most one match.

    Rows from the same file stay together and in order, so they can be written without re-sorting. A lookup too large
    to broadcast is unioned with ``df`` and sorted so each lookup row directly precedes its match, in a single shuffle
    by file.
    """
    location_columns = get_location_columns(df)
    value_columns = [
        name for name in lookup.rows.columns if name not in (PARTITION, POSITION)
    ]
    lookup_struct = struct(lit(True).alias("_is_noted"), *value_columns).alias("_note")
    if lookup.is_broadcast:
        joined = df.join(lookup.side.select(POSITION, lookup_struct), POSITION, "left")
    else:
        combined = df.unionByName(
            lookup.rows.select(*location_columns, lookup_struct),
            allowMissingColumns=True,
        )
        combined = combined.withColumns(
            {"_is_row": isnull("_note"), "_file": col(f"{POSITION}.file")}
        )
        file_window = Window.partitionBy(*location_columns[:-1], "_file").orderBy(
            f"{POSITION}.row", "_is_row"
        )
        joined = combined.withColumn("_note", lag("_note").over(file_window)).where(
            "_is_row"
        )
    return joined.select(*df.columns, "_note.*")
