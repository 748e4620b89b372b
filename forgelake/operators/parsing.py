"""Parse raw JSON lines against a declared schema and report why invalid lines are rejected."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from forgelake.functions.events import is_blank
from forgelake.schema import EVENT_SCHEMA, TEXT, extended, record

ACCEPTED = "accepted"
BLANK = "blank"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"
REJECTED_STATUSES = (NOT_JSON, NOT_OBJECT, WRONG_TYPE)

# Extracts the actor's login from a truncated or malformed line.
ACTOR_LOGIN_PATTERN = r'"actor"\s*:\s*\{[^{}]*?"login"\s*:\s*"([^"\\]+)"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Randomized on each run so the field name cannot collide with input data.
_END_FIELD = f"end_{secrets.token_hex(8)}"
_END_MARKER = f'{{"{_END_FIELD}":true}}'


def parse_lines(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse each ``line``, adding a ``status`` and, for ``accepted`` lines, the parsed ``event``.

    A line is accepted if it is exactly one JSON object whose declared fields are absent, null or of their declared
    type. String fields accept any other value as JSON text, and undeclared fields are dropped. Only rejected lines
    are parsed a second time, to determine the rejection reason.
    """
    parsed = _parse_to_end("line", extended(schema, **{_END_FIELD: BooleanType()}))
    # Use a generator to parse once per row; Spark would inline a plain column into every filter that references it.
    lines = lines.withColumn("_parsed", explode_outer(array(parsed)))
    event = get("_parsed.values", 0)
    end_marker = get("_parsed.values", 1)
    is_valid = (
        col("_parsed.error").isNull()
        & (size("_parsed.values") == 2)
        & event.isNotNull()
        & end_marker[_END_FIELD]
    )
    status = (
        when(is_valid, ACCEPTED)
        .when(is_blank("line"), BLANK)
        .when(~_is_one_json_value("line"), NOT_JSON)
        .when(~col("line").rlike(r"\A\s*\{"), NOT_OBJECT)
        .otherwise(WRONG_TYPE)
    )
    return lines.withColumns(
        {"status": status, "event": when(is_valid, event.dropFields(_END_FIELD))}
    ).drop("_parsed")


def get_accepted_events(parsed: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the event fields of accepted lines, followed by ``extra_columns``."""
    return parsed.where(col("status") == ACCEPTED).select("event.*", *extra_columns)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return ``line_seq``, ``file_name``, ``reason`` and ``line`` for lines that are neither accepted nor blank."""
    rejected = parsed.where(col("status").isin(*REJECTED_STATUSES))
    return rejected.select(
        "line_seq", "file_name", col("status").alias("reason"), "line"
    )


def with_actors(lines: DataFrame) -> DataFrame:
    """Add an ``actor`` struct containing only ``login``, and an ``is_unreadable`` flag, to each ``line``.

    The login is parsed from any JSON object, regardless of its other fields. Malformed JSON falls back to a regex
    search, and is flagged as unreadable if no login is found.
    """
    parsed = parse_lines(lines, record(actor=record(login=TEXT)))
    is_malformed = col("status") == NOT_JSON
    fallback_login = nullif(regexp_extract("line", ACTOR_LOGIN_PATTERN, 1), lit(""))
    login = when(is_malformed, fallback_login).otherwise(col("event.actor.login"))
    actor = struct(login.alias("login")).alias("actor")
    return parsed.select(
        *lines.columns, actor, (is_malformed & login.isNull()).alias("is_unreadable")
    )


def with_documents(lines: DataFrame) -> DataFrame:
    """Parse each full ``line`` into a ``document`` variant, which is null unless the line is exactly one JSON value."""
    is_fully_parsed = try_variant_get(
        "document", f"$.values[1].{_END_FIELD}", "boolean"
    )
    parsed = lines.withColumn("document", try_parse_json(_wrap_with_end_marker("line")))
    return parsed.withColumn(
        "document",
        when(is_fully_parsed, try_variant_get("document", "$.values[0]", "variant")),
    )


def _wrap_with_end_marker(line_column: str) -> Column:
    """Wrap a line in a two-element JSON array whose second element is the end marker.

    Spark's JSON parsers stop after one value. They only reach the marker if the line has no trailing content.
    """
    return concat(lit('{"values":['), line_column, lit(f",{_END_MARKER}]}}"))


def _parse_to_end(line_column: str, value_type: DataType) -> Column:
    return from_json(
        _wrap_with_end_marker(line_column),
        record(values=ArrayType(value_type), error=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def _is_one_json_value(line_column: str) -> Column:
    return get(_parse_to_end(line_column, TEXT)["values"], 1).eqNullSafe(_END_MARKER)
