"""Apply ticket update and user erasure requests to the event table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forgelake.functions.events import ISSUE, PULL_REQUEST
from forgelake.functions.times import timestamp_literal, format_iso_timestamp
from forgelake.jobs.store import EventStore
from forgelake.operators.commits import count_rows_per_commit
from forgelake.operators.erasure import ErasureSubjects
from forgelake.operators.parsing import with_actors
from forgelake.sources import archives, files
from forgelake.sources.scratch import Scratch

log = logging.getLogger(__name__)


def erase_people(
    store: EventStore,
    requests: DataFrame,
    commit_time: str,
    audit_path: str | None = None,
) -> int:
    """Erase the events of every requested ``login``, and return the number of live rows removed.

    If ``audit_path`` is set, row counts per login are written to that new folder before the erasure.
    """
    with Scratch(store.spark) as scratch:
        subjects = ErasureSubjects(requests, scratch)
        if audit_path:
            subjects.row_counts({"events": store.read()}).write.parquet(audit_path)
            log.info("rows per requested login are listed in %s", audit_path)
        return store.erase(subjects, commit_time).removed


def scrub_archives(
    lines: DataFrame, requests: DataFrame, folder: str, drop_unreadable: bool = False
) -> int:
    """Copy the archives to a new ``folder``, excluding the lines of every requested ``login``.

    Rebuilding from the copy cannot reintroduce those users. All other lines keep their text and order, whether or not
    they match the schema, and the originals are not modified. Malformed lines with no identifiable login are also kept
    unless ``drop_unreadable`` is set; their count is logged and returned.
    """
    files.require_empty_folder(lines.sparkSession, folder)
    with Scratch(lines.sparkSession) as scratch:
        scrubbed = scratch.save(
            ErasureSubjects(requests, scratch)
            .excluded_from(with_actors(lines))
            .drop("actor")
        )
        archives.append_lines(
            scrubbed.where(~col("is_unreadable")) if drop_unreadable else scrubbed,
            folder,
        )
        if unreadable_count := scrubbed.where("is_unreadable").count():
            action = "dropped" if drop_unreadable else "kept"
            log.warning(
                "%d broken lines show no login and are %s", unreadable_count, action
            )
    return unreadable_count


def update_and_erase(
    spark: SparkSession,
    path: str,
    ticket_ids: DataFrame,
    erasure_requests: DataFrame,
    now: datetime,
) -> DataFrame:
    """Set ``created_at`` to ``now`` for the listed issue and pull request events, then erase users in a second commit.

    Returns the five latest commits among the remaining rows, each with its ``live_rows`` and the run's totals. If a
    previous run failed during either commit, this run resumes that commit.
    """
    store = EventStore.open(spark, path)
    totals = {"rows_before": store.table.read().count(), "rows_updated": 0}
    if not store.unfinished("erase"):
        is_ticket = col("type").isin(PULL_REQUEST, ISSUE)
        assignments = {"created_at": format_iso_timestamp(timestamp_literal(now))}
        commit_time = store.unfinished("update") or store.next_stamp(now)
        totals["rows_updated"] = store.update(
            is_ticket, assignments, commit_time, keys=ticket_ids
        ).updated
    totals["rows_erased"] = erase_people(
        store, erasure_requests, store.unfinished("erase") or store.next_stamp(now)
    )
    latest_commits = count_rows_per_commit(store.read(), limit=5).drop("place")
    return latest_commits.withColumns(
        {name: lit(total).cast("long") for name, total in totals.items()}
    )
