"""Hourly archives: gzip files named ``YYYY-MM-DD-H.json.gz`` that contain one JSON event per line.

The feed publishes them as plain files, while Spark writes them as ``file_name=<archive name>/part-*.gz``. The readers
in this module support both layouts.

An archive is always a single file of unmodified lines that any tool can read. Line order breaks ties between equal
versions of an event; lines are ordered by hour, name, part and position in the file. If a collector sequenced the lines
of some archives differently, their sequence numbers are stored in the sidecar table ``_order``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    last,
    lit,
    monotonically_increasing_id,
    overlay,
    regexp_like,
    struct,
    substring_index,
    try_to_timestamp,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from forgelake.functions.times import as_utc, epoch_hour
from forgelake.sources import files

# An archive name consists of a date and an unpadded hour.
ARCHIVE_NAME_PATTERN = r"\A\d{4}-\d{2}-\d{2}-(1?\d|2[0-3])\.json\.gz\z"

_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.gz",
    "lineSep": "\n",
}
_STAGING_MARKER = "_staging.json"
_ORDER_TABLE = "_order/lines"


def archive_name(hour: datetime) -> str:
    """Return the name of the archive for the UTC hour that contains ``hour``."""
    hour = as_utc(hour)
    return f"{hour:%Y-%m-%d}-{hour.hour}.json.gz"


def archive_hour(file_name: Column | str) -> Column:
    """Parse the start of the hour from an archive name, or null if invalid. Names do not sort chronologically."""
    return when(
        regexp_like(file_name, lit(ARCHIVE_NAME_PATTERN)), _parse_hour_prefix(file_name)
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``file_name`` and ``size_bytes`` of each archive under ``directory`` without opening any."""
    listing = spark.read.format("binaryFile").options(**_READ_OPTIONS).load(directory)
    return listing.groupBy(_archive_name_from_path(col("path")).alias("file_name")).agg(
        F.sum("length").alias("size_bytes")
    )


def read_lines(
    spark: SparkSession, directory: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read archives as ``file_name``, ``line_seq`` and ``line``, opening only ``file_names`` if given."""
    lines = _with_source_metadata(spark.read.options(**_READ_OPTIONS).text(directory))
    selected_lines = (
        lines
        if file_names is None
        else lines.where(col("file_name").isin(list(file_names)))
    )
    return add_line_seq(selected_lines, directory)


def stream_lines(
    spark: SparkSession, directory: str, max_batch_bytes: int
) -> DataFrame:
    """Stream the lines of new archives. Pass each micro-batch through :func:`add_line_seq`."""
    return _with_source_metadata(
        spark.readStream.options(
            **_READ_OPTIONS, **files.stream_options(max_batch_bytes)
        ).text(directory)
    )


def add_line_seq(raw_lines: DataFrame, directory: str) -> DataFrame:
    """Add ``line_seq``, a struct of ``feed_position`` and ``row``, to lines just scanned from ``directory``.

    The feed position is independent of which other files are in the scan. A single task reads each gzip file from the
    start, so the task's row counter preserves line order.
    """
    spark = raw_lines.sparkSession
    order_path = files.join(directory, _ORDER_TABLE)
    lines = raw_lines.withColumns(
        {"row": monotonically_increasing_id(), "digest": xxhash64("line")}
    )
    archive = col("file_name")
    seq_number = lit(None).cast("long")
    if files.exists(spark, order_path):
        order_df = (
            spark.read.parquet(order_path)
            .groupBy("file_name", "digest")
            .agg(F.max("place").alias("place"))
        )
        lines = lines.join(order_df.hint("rebalance"), ["file_name", "digest"], "left")
        archive = coalesce("place.archive", "file_name")
        seq_number = col("place.number")
    hour = epoch_hour(_parse_hour_prefix(archive))
    position = struct(
        hour.alias("hour"),
        archive.alias("archive"),
        seq_number.alias("number"),
        "part",
        "written_at",
    )
    return lines.select(
        "file_name",
        struct(position.alias("feed_position"), "row").alias("line_seq"),
        "line",
    )


def append_lines(lines: DataFrame, directory: str) -> None:
    """Append ``lines`` (``file_name``, ``line_seq``, ``line``) to ``directory``, preserving their content and order."""
    _write_archives(lines, directory, "append")


def stage_lines(lines: DataFrame, staging_dir: str) -> str:
    """Overwrite a staging directory with ``lines`` and return the directory that contains the archives.

    ``staging_dir`` must be new, empty or initialized by this function, so only staged archives are ever overwritten.
    """
    spark = lines.sparkSession
    marker_path = files.join(staging_dir, _STAGING_MARKER)
    if not files.exists(spark, marker_path):
        files.require_empty_folder(spark, staging_dir)
        files.write_json(
            spark, marker_path, {"contents": "hourly archives, replaced by each run"}
        )
    archive_dir = files.join(staging_dir, "hours")
    _write_archives(lines, archive_dir, "overwrite")
    return archive_dir


def _write_archives(lines: DataFrame, directory: str, mode: str) -> None:
    """Write one file per archive. A gzip stream has one writer, so one task sorts each archive, spilling as needed."""
    (
        lines.repartition(
            int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "file_name",
        )
        .sortWithinPartitions("file_name", "line_seq")
        .select("file_name", "line")
        .write.mode(mode)
        .options(compression="gzip", partitionOverwriteMode="static")
        .partitionBy("file_name")
        .text(directory)
    )
    if not (out_of_order_archives := _find_out_of_order_archives(lines)).isEmpty():
        has_struct_seq = isinstance(lines.schema["line_seq"].dataType, StructType)
        seq_number = col(
            "line_seq.feed_position.number" if has_struct_seq else "line_seq"
        ).cast("long")
        # Identical lines in an archive are the same event, so a line's text is enough to look up its sequence number.
        columns = [
            xxhash64("line").alias("digest"),
            struct("archive", seq_number.alias("number")).alias("place"),
        ]
        order_df = lines.join(out_of_order_archives, "file_name").select(
            "file_name", *columns
        )
        order_df.write.parquet(files.join(directory, _ORDER_TABLE), "append")


def _find_out_of_order_archives(lines: DataFrame) -> DataFrame:
    """Return the archives whose lines are not sequenced in hour order.

    Archives with overlapping or inverted ``line_seq`` ranges form a group; ``archive`` is the group's earliest member.
    """
    hour_window = Window.orderBy(_parse_hour_prefix("file_name"), "file_name")
    max_preceding_seq = F.max("last").over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    min_remaining_seq = F.min("first").over(
        Window.orderBy(desc(_parse_hour_prefix("file_name")), desc("file_name"))
    )
    group_start = when(
        coalesce(max_preceding_seq < min_remaining_seq, lit(True)), col("file_name")
    )
    return (
        lines.groupBy("file_name")
        .agg(F.min("line_seq").alias("first"), F.max("line_seq").alias("last"))
        .withColumn("opener", group_start)
        .select(
            "file_name",
            last("opener", ignorenulls=True).over(hour_window).alias("archive"),
        )
        .withColumn("members", count("*").over(Window.partitionBy("archive")))
        .where(col("members") > 1)
    )


def _parse_hour_prefix(file_name: Column | str) -> Column:
    """Parse the date and hour at the start of a file name, allowing a zero-padded hour or a different extension."""
    date_and_hour = overlay(
        substring_index(file_name, ".", 1), lit("T"), len("YYYY-MM-DD-")
    )
    return try_to_timestamp(concat(date_and_hour, lit(":00:00Z")))


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's archive name, part number (for Spark part files) and file modification time."""
    file_name = col("_metadata.file_name")
    part = when(
        file_name.startswith("part-"),
        substring_index(substring_index(file_name, "-", 2), "-", -1).try_cast("int"),
    )
    metadata_columns = [
        _archive_name_from_path(col("_metadata.file_path")),
        part,
        "_metadata.file_modification_time",
    ]
    return text_df.select(*metadata_columns, "value").toDF(
        "file_name", "part", "written_at", "line"
    )


def _archive_name_from_path(path: Column) -> Column:
    """Extract the archive name from the ``file_name=`` partition directory, falling back to the file's own name."""
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)
    return when(
        parent_dir.startswith("file_name="), substring_index(parent_dir, "=", -1)
    ).otherwise(substring_index(path, "/", -1))
