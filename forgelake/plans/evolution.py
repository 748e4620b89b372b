"""Schema evolution plans that migrate a table from an older event schema to a newer one."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when
from pyspark.sql.types import BooleanType, DataType

from forgelake.functions.times import format_commit_time
from forgelake.jobs.added_fields import add_and_backfill_fields
from forgelake.plans import sql
from forgelake.plans.common import (
    BY_TYPE,
    COMMIT,
    Layout,
    create_populated_store,
    new_scratch_path,
)
from forgelake.schema import EVENT_SCHEMA, LONG, leaf_paths, record, with_fields
from forgelake.sources.dataset import load
from forgelake.sources.table import Table

# Default commit time: the nightly run after the sample's last delivery under the newer schema.
EVOLUTION_COMMIT = format_commit_time(datetime(2025, 2, 28, 0, 30, tzinfo=UTC))

# Fields present in the raw archives but omitted from the event schema.
DROPPED_FIELDS = {
    "payload.size": LONG,
    "payload.pull_request.draft": BooleanType(),
    "payload.reactions": record(total=LONG, up=LONG, down=LONG),
}
_BACKFILL_OUTPUT_FIELDS = {
    "push_size": "payload.size",
    "draft": "payload.pull_request.draft",
    "reactions_total": "payload.reactions.total",
}


def _append_evolved_and_read(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    """Append the evolved events without rewriting the legacy files, then read ``columns`` from both in one scan."""
    table = Table.save(
        load(spark, data_dir, "legacy_events"), new_scratch_path(spark, "events")
    )
    evolved_events = load(spark, data_dir, "evolved_events")
    table.make_room_for(evolved_events.schema)
    table.append(evolved_events)
    return table.read().select(
        when(isnull("arrival_seq"), "legacy").otherwise("evolved").alias("origin"),
        coalesce("arrival_seq", "row_seq").alias("seq"),
        "id",
        *[column.alias(name) for name, column in columns.items()],
    )


def add_nullable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fields that the newer schema adds at several nesting levels; they are null in the legacy files."""
    return _append_evolved_and_read(
        spark,
        data_dir,
        actor_login=col("actor.login"),
        display_login=col("actor.display_login"),
        repository_id=col("payload.repository_id"),
        head_ref=col("payload.pull_request.head.ref"),
        head_sha=col("payload.pull_request.head.sha"),
        release_tag=col("payload.release.tag_name"),
        reactions_total=col("payload.reactions.total"),
        has_payload=isnotnull("payload"),
    )


ADD_NULLABLE_FIELDS_SQL = """
SELECT 'evolved' AS origin, arrival_seq AS seq, id, actor.login AS actor_login, actor.display_login AS display_login,
       payload.repository_id AS repository_id, payload.pull_request.head.ref AS head_ref,
       payload.pull_request.head.sha AS head_sha, payload.release.tag_name AS release_tag,
       payload.reactions.total AS reactions_total, payload IS NOT NULL AS has_payload
FROM evolved_events
UNION ALL
SELECT 'legacy', row_seq, id, actor.login, NULL, NULL, payload.pull_request.head.ref, NULL, NULL, NULL,
       payload IS NOT NULL
FROM legacy_events
"""


def widen_int_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read as longs the three integer fields that are 32-bit in the legacy files and 64-bit in the newer ones."""
    return _append_evolved_and_read(
        spark,
        data_dir,
        payload_number=col("payload.number"),
        issue_number=col("payload.issue.number"),
        pull_request_number=col("payload.pull_request.number"),
    )


WIDEN_INT_FIELDS_SQL = """
SELECT 'evolved' AS origin, arrival_seq AS seq, id, payload.number AS payload_number,
       payload.issue.number AS issue_number, payload.pull_request.number AS pull_request_number
FROM evolved_events
UNION ALL
SELECT 'legacy', row_seq, id, payload.number, payload.issue.number, payload.pull_request.number FROM legacy_events
"""


def reconcile_batch_schema(
    spark: SparkSession,
    data_dir: str,
    commit_time: str = EVOLUTION_COMMIT,
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Upsert a batch with added fields, missing fields and widened numeric types, and return the saved table."""
    store = create_populated_store(spark, data_dir, layout, "legacy_events")
    store.upsert(
        load(spark, data_dir, "evolved_events").drop("received_at"),
        commit_time,
        arrival=["arrival_seq"],
    )
    return store.read().select(
        "id",
        "created_at",
        "actor.display_login",
        "actor.avatar_url",
        col("payload.issue.number").alias("issue_number"),
        col("payload.reactions.total").alias("reactions_total"),
        "commit_time",
    )


_RECONCILED_COLUMNS_SQL = (
    "id, created_at, display_login, avatar_url, issue_number, reactions_total"
)
RECONCILE_BATCH_SCHEMA_SQL = f"""
WITH older AS (
    SELECT *, NULL AS display_login, actor.avatar_url, payload.issue.number AS issue_number, NULL AS reactions_total
    FROM legacy_events
),
newer AS (
    SELECT *, actor.display_login, NULL AS avatar_url, payload.issue.number AS issue_number,
           payload.reactions.total AS reactions_total
    FROM evolved_events
)
{sql.upserted("older", "newer", "arrival_seq", EVOLUTION_COMMIT, columns=_RECONCILED_COLUMNS_SQL)}
"""


def backfill_added_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, DataType] = DROPPED_FIELDS,
    commit_time: str = COMMIT,
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Add ``fields`` to the schema, backfill them from the raw archive lines, and return the saved table.

    The output includes the push size, pull request draft flag and reaction total when they are in the schema.
    """
    store = create_populated_store(spark, data_dir, layout)
    add_and_backfill_fields(
        store, load(spark, data_dir, "archive_lines"), fields, commit_time
    )
    added_columns = [
        col(path).alias(name)
        for name, path in _BACKFILL_OUTPUT_FIELDS.items()
        if path in leaf_paths(store.event_schema)
    ]
    return store.read().select(
        "row_seq",
        "id",
        "type",
        "created_at",
        "payload.action",
        *added_columns,
        "commit_time",
    )


BACKFILL_ADDED_FIELDS_SQL = f"""
WITH sources AS (
    SELECT id AS source_id, created_at AS source_time, payload AS offer
    FROM {sql.archived_events(with_fields(EVENT_SCHEMA, DROPPED_FIELDS))}
    WHERE NOT {sql.BLANK_ID}
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY line_seq DESC) = 1
),
filled AS (
    SELECT *, if(payload IS NULL, NULL, offer.size) AS push_size,
           if(payload IS NULL, NULL, offer.reactions) AS reactions,
           if(payload.pull_request IS NULL, NULL, offer.pull_request.draft) AS draft
    FROM stored_events LEFT JOIN sources ON id = source_id AND created_at IS NOT DISTINCT FROM source_time
)
SELECT row_seq, id, nullif(type, '') AS type, created_at, payload.action AS action, push_size, draft,
       reactions.total AS reactions_total,
       if(push_size IS NULL AND draft IS NULL AND reactions IS NULL, commit_time, '{COMMIT}') AS commit_time
FROM filled
"""
