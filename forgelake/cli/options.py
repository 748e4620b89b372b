"""Shared CLI arguments and helpers for defining commands."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgelake.functions.times import format_commit_time
from forgelake.schema import EVENT_SCHEMA
from forgelake.streaming.runner import MAX_BATCH_BYTES

Argument = tuple[str, dict]
Action = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand."""

    name: str
    summary: str
    arguments: tuple[Argument, ...]
    run: Action


def command(*arguments: Argument) -> Callable[[Action], Command]:
    """Turn a function into a command, using its name in kebab-case and its docstring as the help text."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), func.__doc__, arguments, func
    )


def argument(flag: str, text: str, **options) -> Argument:
    """Define an argument with help ``text``. Additional ``options`` are passed to :mod:`argparse`."""
    return flag, {"help": text, **options}


def hours(text: str) -> timedelta:
    """Parse a number of hours into a timedelta."""
    return timedelta(hours=float(text))


TABLE_ARG = argument("table", "folder of the event table")
ARCHIVES_ARG = argument("archives", "folder of hourly gzip JSON-lines archives")
LOGINS_ARG = argument("logins", "Parquet table with the login of each person to forget")
NOW_ARG = argument(
    "--now",
    "the clock, in ISO 8601; give the same again to repeat a run",
    type=datetime.fromisoformat,
)
SCHEMA_ARG = argument(
    "--schema",
    "local file with an event schema in Spark's DDL, instead of the declared one",
    type=Path,
)
OUTPUT_ARG = argument(
    "--output",
    "new folder to write the result to as Parquet; otherwise its first rows are shown",
)
STREAMING_ARGS = (
    argument("checkpoint", "folder that remembers which files were consumed"),
    argument("--max-batch-bytes", "input per batch", type=int, default=MAX_BATCH_BYTES),
    argument("--max-batches", "stop after this many batches", type=int),
)


def get_run_time(args: Namespace) -> datetime:
    """Return ``--now`` if set, otherwise the current UTC time."""
    return args.now or datetime.now(UTC)


def get_commit_time(args: Namespace) -> str:
    """Return the commit timestamp for this run."""
    return format_commit_time(get_run_time(args))


def resolve_schema(
    args: Namespace, default_schema: StructType = EVENT_SCHEMA
) -> StructType:
    """Return the event schema from the ``--schema`` file if set, otherwise ``default_schema``."""
    return (
        StructType.fromDDL(args.schema.read_text()) if args.schema else default_schema
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` as Parquet to ``--output`` if set, otherwise show its first 100 rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(100, truncate=False)
