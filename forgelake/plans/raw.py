"""Plans that read and profile the raw archives."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.jobs.ingest import split_lines
from forgelake.operators import profiling
from forgelake.operators.parsing import get_accepted_events, parse_lines
from forgelake.operators.views import flatten_leaf_columns
from forgelake.plans import sql
from forgelake.plans.common import write_scratch_archives, new_scratch_path
from forgelake.schema import EVENT_SCHEMA, leaf_paths, structs_by_prefix
from forgelake.sources import archives
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch


def read_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the gzip archives with the declared schema: one row per valid line, one column per leaf field."""
    return flatten_leaf_columns(
        get_accepted_events(
            parse_lines(
                archives.read_lines(spark, write_scratch_archives(spark, data_dir))
            )
        )
    )


_LEAVES_SQL = ", ".join(
    f"{path} AS {path.replace('.', '_')}" for path in leaf_paths(EVENT_SCHEMA)
)
READ_ARCHIVE_EVENTS_SQL = f"SELECT {_LEAVES_SQL} FROM {sql.ARCHIVED_EVENTS}"


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid events, quarantine malformed lines, and return the quarantined lines with rejection reasons."""
    lines = load(spark, data_dir, "archive_lines")
    return split_lines(
        lines,
        new_scratch_path(spark, "accepted"),
        new_scratch_path(spark, "quarantine"),
    )


QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_seq, file_name,
       CASE WHEN document IS NULL THEN 'not_json' WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            ELSE 'wrong_type' END AS reason,
       line
FROM {sql.VALIDATED_LINES}
WHERE NOT fits AND NOT {sql.blank("line")}
"""


def archive_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archive file for valid lines, duplicates and events outside the file's hour."""
    return profiling.archive_profile(load(spark, data_dir, "archive_lines"))


ARCHIVE_FILE_PROFILE_SQL = f"""
WITH lines AS (
    SELECT file_name, line, fits, if(fits, document ->> '$.id', NULL) AS id,
           if(fits, document ->> '$.created_at', NULL) AS created_at,
           try_strptime(file_name, '%Y-%m-%d-%-H.json.gz') AS hour_start
    FROM {sql.VALIDATED_LINES}
)
SELECT file_name, hour_start, count(*) AS total_lines,
       count(*) FILTER ({sql.blank("line")}) AS blank_lines,
       count(*) FILTER (NOT fits AND NOT {sql.blank("line")}) AS bad_lines,
       count(*) FILTER (fits) AS events,
       count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (fits AND {sql.EVENT_TIME} IS NULL) AS untimed,
       count(*) FILTER ({sql.EVENT_TIME} < hour_start) AS before_hour,
       count(*) FILTER ({sql.EVENT_TIME} >= hour_start + INTERVAL 1 HOUR) AS after_hour
FROM lines
GROUP BY file_name, hour_start
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw fields missing from the declared schema, to help decide which ones to add."""
    return profiling.schema_drift(
        load(spark, data_dir, "archive_lines"), Scratch(spark)
    )


_UNDECLARED_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT line_seq, file_name, '{prefix}' || key AS field_path, json_type(holder, '$."' || key || '"') AS value_type
    FROM (
        SELECT *, unnest(list_distinct(json_keys(holder))) AS key
        FROM (SELECT line_seq, file_name, document -> '{f"$.{prefix}".rstrip(".")}' AS holder FROM objects)
    )
    WHERE key NOT IN {declared_struct.names}
    """ for prefix, declared_struct in structs_by_prefix(EVENT_SCHEMA).items())
SCHEMA_DRIFT_REPORT_SQL = f"""
WITH objects AS (SELECT * FROM {sql.VALIDATED_LINES} WHERE json_type(document) = 'OBJECT')
SELECT field_path, count(*) AS line_count, count(*) FILTER (value_type = 'NULL') AS null_count,
       arg_min(file_name, line_seq) AS first_file
FROM ({_UNDECLARED_KEYS_SQL})
GROUP BY field_path
"""


def archive_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived event is missing from the table or stored in an older, equal or newer version."""
    archived = get_accepted_events(parse_lines(load(spark, data_dir, "archive_lines")))
    return profiling.reconcile(archived, load(spark, data_dir, "stored_events"))


ARCHIVE_TABLE_RECONCILIATION_SQL = f"""
WITH archived AS (
    SELECT id, count(*) AS archive_rows, max(created_at) AS archive_created_at
    FROM {sql.ARCHIVED_EVENTS} WHERE NOT {sql.BLANK_ID} GROUP BY id
),
saved AS (SELECT id, count(*) AS copies, max(created_at) AS table_created_at FROM stored_events GROUP BY id)
SELECT id, archive_rows, coalesce(copies, 0) AS table_rows, archive_created_at, table_created_at,
       CASE WHEN copies IS NULL THEN 'missing'
            WHEN table_created_at IS NOT DISTINCT FROM archive_created_at THEN 'current'
            WHEN archive_created_at IS NULL OR table_created_at > archive_created_at THEN 'ahead'
            ELSE 'stale' END AS status
FROM archived LEFT JOIN saved USING (id)
"""
