"""DuckDB SQL fragments shared by the plans' ``..._SQL`` queries."""

from pyspark.sql.types import BooleanType, DataType, LongType, StructType

from forgelake.schema import EVENT_SCHEMA, walk_fields


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses an ISO 8601 string with a time zone to a UTC timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"
    with_seconds = f"{expr}[:16] || if({expr}[17] = ':', '', ':00') || replace({expr}[17:], ',', '.')"
    utc_timestamp = f"make_timestamp(epoch_us(try_cast({with_seconds} AS TIMESTAMPTZ)))"
    return f"if(regexp_full_match({expr}, '{pattern}'), {utc_timestamp}, NULL)"


def blank(expr: str) -> str:
    """Build a predicate that is true if ``expr`` is null, empty or only ASCII whitespace."""
    return rf"coalesce(regexp_full_match({expr}, '[ \t\n\v\f\r]*'), true)"


def seconds(start: str, end: str) -> str:
    """Build an expression for the whole seconds between two timestamps, or null if ``end`` is before ``start``."""
    return (
        f"if({end} >= {start}, (epoch_us({end}) - epoch_us({start})) // 1000000, NULL)"
    )


EVENT_TIME = parse_timestamp("created_at")
HOUR_START = f"date_trunc('hour', {EVENT_TIME})"
RECEIVED_AT = "make_timestamp(epoch_us(received_at))"
BLANK_ID = blank("id")
IS_BOT = "coalesce(contains(actor.login, '[bot]') OR actor.login IN ('Copilot', 'web-flow', 'github-actions'), false)"
ACTOR_TYPE = f"if({IS_BOT}, 'Automation & Bots', 'Human Developers')"

ALIASED_COLUMNS = (
    "actor.login AS actor_login, repo.name AS repo_name, payload.action AS action"
)
EVENT_DIGEST = f"id, type, created_at, {ALIASED_COLUMNS}"
SAVED_SUMMARY_COLUMNS = f"id, nullif(type, '') AS type, created_at, {ALIASED_COLUMNS}"

IS_SUBJECT = "coalesce(actor.login IN (SELECT login FROM erasure_requests), false)"


def _json_type_check(path: str, data_type: DataType) -> str | None:
    actual_type = f"coalesce(json_type(document, '$.{path}'), 'NULL')"
    if isinstance(data_type, StructType):
        return f"{actual_type} IN ('NULL', 'OBJECT')"
    if isinstance(data_type, BooleanType):
        return f"{actual_type} IN ('NULL', 'BOOLEAN')"
    if isinstance(data_type, LongType):
        in_range = f"try_cast(document ->> '$.{path}' AS BIGINT) IS NOT NULL"
        return f"({actual_type} = 'NULL' OR {actual_type} IN ('BIGINT', 'UBIGINT') AND {in_range})"
    return None


def _json_structure(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return (
            "{"
            + ", ".join(
                f'"{field.name}": {_json_structure(field.dataType)}'
                for field in data_type
            )
            + "}"
        )
    return f'"{data_type.simpleString()}"'


def validated_lines(schema: StructType) -> str:
    """Build a subquery of raw lines, each with its JSON document (null if invalid) and whether it matches ``schema``."""
    type_checks = " AND ".join(
        filter(
            None,
            (
                _json_type_check(path, data_type)
                for path, data_type in walk_fields(schema)
            ),
        )
    )
    return f"""(
        SELECT *, coalesce(json_type(document) = 'OBJECT' AND {type_checks}, false) AS fits
        FROM (SELECT *, if(json_valid(line), line, NULL) AS document FROM archive_lines)
    )"""


def archived_events(schema: StructType) -> str:
    """Build a subquery of events parsed from lines that match ``schema``, with their ``line_seq`` and ``file_name``."""
    event = f"json_transform(document, '{_json_structure(schema)}')"
    return f"""(
        SELECT line_seq, file_name, event.* FROM (SELECT *, {event} AS event FROM {validated_lines(schema)} WHERE fits)
    )"""


VALIDATED_LINES = validated_lines(EVENT_SCHEMA)
ARCHIVED_EVENTS = archived_events(EVENT_SCHEMA)


def latest_per_key(relation: str, tiebreaker: str, key: str = "id") -> str:
    """Build a subquery that deduplicates ``relation`` to the latest row per key, keeping all rows with a blank id."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY created_at DESC NULLS LAST, {tiebreaker})"
    return f"(SELECT * FROM {relation} QUALIFY {BLANK_ID} OR {row_number} = 1)"


def upserted(
    target: str,
    source: str,
    arrival_order: str,
    commit_time: str,
    key: str = "id",
    columns: str = SAVED_SUMMARY_COLUMNS,
) -> str:
    """Build a query that selects ``columns`` and ``commit_time`` after upserting ``source`` into ``target``."""
    return f"""
    SELECT * EXCLUDE (is_incoming, seq) FROM (
        SELECT {columns}, commit_time, false AS is_incoming, row_seq AS seq FROM {target}
        UNION ALL
        SELECT {columns}, '{commit_time}', true, {arrival_order} FROM {source}
    )
    QUALIFY {BLANK_ID}
        OR NOT bool_or(is_incoming) OVER (PARTITION BY {key})
        OR row_number() OVER (PARTITION BY {key} ORDER BY created_at DESC NULLS LAST, is_incoming DESC, seq DESC) = 1
    """


GATE_METRICS = f"""
    count(*) AS batch_rows,
    count(*) FILTER ({BLANK_ID}) AS blank_ids,
    count(id) - count(DISTINCT id) AS duplicate_ids,
    min(created_at) AS min_created_at,
    max(created_at) AS max_created_at,
    count(DISTINCT type) AS types
"""


def fresh(now: str) -> str:
    """Build a predicate that is true if ``max_created_at`` is at most 24 hours before the timestamp ``now``."""
    return f"coalesce({parse_timestamp('max_created_at')} >= {now} - INTERVAL 24 HOUR, false)"


def first_failure(now: str) -> str:
    """Build an expression that names the first failed check for a row of quality gate metrics."""
    return f"""
    CASE WHEN batch_rows = 0 THEN 'volume' WHEN blank_ids > 0 THEN 'keys' WHEN duplicate_ids > 0 THEN 'duplicates'
         WHEN NOT {fresh(now)} THEN 'freshness' WHEN types < 2 THEN 'partitions' END
    """


def pull_request_transitions(events: str) -> str:
    """Build a subquery of pull request state transitions in ``events`` with a valid timestamp, adding ``new_state``."""
    return f"""(
        SELECT *, payload.pull_request.id AS pull_request_id, {EVENT_TIME} AS event_time,
               if(payload.action LIKE '%opened', 'open', payload.action) AS new_state
        FROM {events}
        WHERE type = 'PullRequestEvent' AND payload.action IN ('opened', 'reopened', 'merged', 'closed')
          AND pull_request_id IS NOT NULL AND event_time IS NOT NULL
    )"""
