"""Helpers for event times and commit timestamps. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    get,
    lit,
    pmod,
    regexp_like,
    regexp_replace,
    timestamp_add,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Matches an ISO 8601 timestamp with an explicit time zone.
ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)
# The subset that the feed emits and Spark parses directly: seconds are required and the decimal separator is a dot.
_COMMON_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)
# Matches the insertion point for seconds in timestamps that omit them.
MISSING_SECONDS_PATTERN = r"(?<=T\d{2}:\d{2})(?!:)"

# Weekday labels, numbered so that charts sort them from Monday.
DAY_NAMES = ("1. Mon", "2. Tue", "3. Wed", "4. Thu", "5. Fri", "6. Sat", "7. Sun")


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_commit_time(dt: datetime) -> str:
    """Format ``dt`` as a lexicographically sortable commit timestamp, ``yyyyMMddHHmmssSSS``."""
    return as_utc(dt).strftime("%Y%m%d%H%M%S%f")[:-3]


def parse_commit_time(commit_time: str) -> datetime:
    """Parse a commit timestamp into a UTC datetime."""
    return as_utc(datetime.strptime(commit_time, "%Y%m%d%H%M%S%f"))


def datetime_to_epoch_hour(dt: datetime) -> int:
    """Convert ``dt`` to whole hours since the Unix epoch. See :func:`epoch_hour` for the column equivalent."""
    return int(as_utc(dt).timestamp() // HOUR_SECONDS)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return lit(as_utc(dt))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 string with ``Z`` or an offset into a timestamp. Return null for any other input.

    Seconds are optional, and a comma is accepted as the decimal separator. The format is validated first because
    Spark's cast also accepts dates and timestamps without a zone, interpreting them in the session time zone.
    """
    normalized = regexp_replace(
        translate(text, ",", "."), MISSING_SECONDS_PATTERN, ":00"
    )
    is_common_format, is_iso_format = (
        regexp_like(text, lit(pattern))
        for pattern in (_COMMON_TIMESTAMP_PATTERN, ISO_TIMESTAMP_PATTERN)
    )
    return when(is_common_format, try_to_timestamp(text)).when(
        is_iso_format, try_to_timestamp(normalized)
    )


def event_time() -> Column:
    """Return ``created_at`` as a timestamp, or null if it cannot be parsed."""
    return parse_iso_timestamp("created_at")


def commit_time_to_timestamp(commit_time: Column | str) -> Column:
    """Convert a column of commit time strings to timestamps."""
    pattern = r"\A(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})\z"
    return parse_iso_timestamp(
        regexp_replace(commit_time, pattern, "$1-$2-$3T$4:$5:$6.$7Z")
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """A timestamp cut to seconds and written the way the feed writes it: ``2025-03-03T10:00:00Z``."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("Z"))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / HOUR_SECONDS)


def from_epoch_hour(hour: Column) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_seconds(hour * HOUR_SECONDS)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return from_epoch_hour(epoch_hour(timestamp))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(epoch_hour(timestamp), 24)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def day_name(timestamp: Column | str) -> Column:
    """Return the UTC weekday label of a timestamp."""
    return get(lit(list(DAY_NAMES)), weekday(utc_date(timestamp)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, or null if ``end`` is before ``start``."""
    seconds = seconds_between(start, end)
    return when(seconds >= 0, floor(seconds))
