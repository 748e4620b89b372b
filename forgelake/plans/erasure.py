"""Right-to-erasure plans for every dataset that stores events."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forgelake.functions.times import format_commit_time
from forgelake.jobs.requests import erase_people, scrub_archives
from forgelake.operators.erasure import ErasureSubjects
from forgelake.operators.parsing import ACTOR_LOGIN_PATTERN, with_actors
from forgelake.plans import sql
from forgelake.plans.common import (
    BY_TYPE,
    CHANGE_SUMMARY_COLUMNS,
    COMMIT,
    EVENT_SUMMARY_COLUMNS,
    NOW,
    Layout,
    select_columns,
    create_populated_store,
    create_scratch_change_log,
    new_scratch_path,
)
from forgelake.sources import archives
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch

log = logging.getLogger(__name__)

_LINES_WITH_ACTORS_SQL = f"""(
    SELECT file_name, line, struct_pack(login := if(
        document IS NULL, nullif(regexp_extract(line, '{ACTOR_LOGIN_PATTERN}', 1), ''), document ->> '$.actor.login'
    )) AS actor
    FROM {sql.VALIDATED_LINES}
)"""


def _load_subjects(spark: SparkSession, data_dir: str) -> ErasureSubjects:
    return ErasureSubjects(load(spark, data_dir, "erasure_requests"), Scratch(spark))


def subject_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of all stored events belonging to data subjects who requested erasure."""
    events = _load_subjects(spark, data_dir).events_in(
        load(spark, data_dir, "stored_events")
    )
    return select_columns(events, "row_seq", "actor_login", "id", "type", "created_at")


SUBJECT_KEYS_SQL = f"""
SELECT row_seq, actor.login AS actor_login, id, type, created_at FROM stored_events WHERE {sql.IS_SUBJECT}
"""


def erasure_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each data subject's remaining rows in the table, change log, pending deliveries and archives."""
    datasets = {
        "table_rows": load(spark, data_dir, "stored_events"),
        "logged_changes": load(spark, data_dir, "event_changes"),
        "pending_deliveries": load(spark, data_dir, "incoming_events"),
        "archived_lines": with_actors(load(spark, data_dir, "archive_lines")),
    }
    return _load_subjects(spark, data_dir).row_counts(datasets)


ERASURE_INVENTORY_SQL = f"""
SELECT login,
       (SELECT count(*) FROM stored_events WHERE actor.login = login) AS table_rows,
       (SELECT count(*) FROM event_changes WHERE actor.login = login) AS logged_changes,
       (SELECT count(*) FROM incoming_events WHERE actor.login = login) AS pending_deliveries,
       (SELECT count(*) FROM {_LINES_WITH_ACTORS_SQL} WHERE actor.login = login) AS archived_lines
FROM (SELECT DISTINCT login FROM erasure_requests WHERE login IS NOT NULL)
"""


def erase_subjects(
    spark: SparkSession,
    data_dir: str,
    commit_time: str = COMMIT,
    layout: Layout = BY_TYPE,
) -> DataFrame:
    """Erase the data subjects' events, write a receipt with row counts per subject, and return the saved table."""
    store = create_populated_store(spark, data_dir, layout)
    erase_people(
        store,
        load(spark, data_dir, "erasure_requests"),
        commit_time,
        new_scratch_path(spark, "receipt"),
    )
    return select_columns(
        store.read(), "row_seq", *EVENT_SUMMARY_COLUMNS, "commit_time"
    )


ERASE_SUBJECTS_SQL = f"SELECT row_seq, {sql.SAVED_SUMMARY_COLUMNS}, commit_time FROM stored_events WHERE NOT {sql.IS_SUBJECT}"


def erase_subjects_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the data subjects' events from the saved change log and return the remaining changes."""
    change_log = create_scratch_change_log(spark, data_dir)
    erased_count = change_log.erase(_load_subjects(spark, data_dir))
    log.info("erased %d events from the history", erased_count)
    return select_columns(change_log.read(), *CHANGE_SUMMARY_COLUMNS, "actor_login")


ERASE_SUBJECTS_FROM_HISTORY_SQL = f"""
SELECT {", ".join(CHANGE_SUMMARY_COLUMNS)}, actor.login AS actor_login
FROM event_changes ANTI JOIN (SELECT id FROM event_changes WHERE {sql.IS_SUBJECT}) USING (id)
"""


def erase_subjects_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the raw archives without the data subjects' events and read its lines back."""
    output_dir = new_scratch_path(spark, "scrubbed")
    scrub_archives(
        load(spark, data_dir, "archive_lines"),
        load(spark, data_dir, "erasure_requests"),
        output_dir,
    )
    return archives.read_lines(spark, output_dir).select("file_name", "line")


ERASE_SUBJECTS_FROM_ARCHIVES_SQL = (
    f"SELECT file_name, line FROM {_LINES_WITH_ACTORS_SQL} WHERE NOT {sql.IS_SUBJECT}"
)


def reload_without_erased(
    spark: SparkSession, data_dir: str, now: datetime = NOW, layout: Layout = BY_TYPE
) -> DataFrame:
    """Erase the data subjects' events, upsert all other incoming events at ``now``, and return the saved table."""
    store = create_populated_store(spark, data_dir, layout)
    subjects = _load_subjects(spark, data_dir)
    incoming_events = load(spark, data_dir, "incoming_events").drop("received_at")
    store.erase(subjects, format_commit_time(now - timedelta(seconds=1)))
    store.upsert(
        subjects.excluded_from(incoming_events),
        format_commit_time(now),
        arrival=["arrival_seq"],
    )
    return select_columns(store.read(), *EVENT_SUMMARY_COLUMNS, "commit_time")


RELOAD_WITHOUT_ERASED_SQL = sql.upserted(
    f"stored_events WHERE NOT {sql.IS_SUBJECT}",
    f"incoming_events WHERE NOT {sql.IS_SUBJECT}",
    "arrival_seq",
    COMMIT,
)
