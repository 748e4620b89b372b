"""Queries over a change log: event rows with ``commit_time``, ``change_seq`` and an ``op`` of ``U`` or ``D``.

``U`` upserts a full row and ``D`` deletes an id. An id's state as of a commit is its latest change at or before that
commit; ``created_at`` does not affect the ordering.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from forgelake.operators.erasure import ErasureSubjects
from forgelake.operators.joins import Lookup, materialize_lookup
from forgelake.operators.mutations import (
    Changes,
    RecordKey,
    delete_matching,
    deduplicate_by_key,
)
from forgelake.sources.scratch import Scratch

OP_UPSERT = "U"
OP_DELETE = "D"
LOG_COLUMNS = ("change_seq", "commit_time", "op")
CHANGE_KEY = RecordKey(version=("commit_time", "change_seq"), required=None)


def nth_newest_commit(log: DataFrame, n: int) -> str:
    """Return the ``n``-th newest commit time, the oldest if there are fewer, or an empty string for an empty log."""
    latest_commits = (
        log.select("commit_time").distinct().orderBy(desc("commit_time")).take(n)
    )
    return latest_commits[-1].commit_time if latest_commits else ""


def as_of(log: DataFrame, commit_time: str) -> DataFrame:
    """Return the snapshot as of ``commit_time``: the latest version of each id, excluding deleted ids."""
    return deduplicate_by_key(
        log.where(col("commit_time") <= commit_time), CHANGE_KEY
    ).where(col("op") != OP_DELETE)


def net_changes(
    log: DataFrame, since: str, scratch: Scratch, until: str | None = None
) -> DataFrame:
    """Return ``id``, ``change_kind`` and the ``old`` and ``new`` event for each id that differs between two commits.

    ``until`` defaults to the latest commit. Upserts that leave the content unchanged are ignored.
    """
    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    states = _get_before_after_states(
        log.where(col("commit_time") <= until) if until else log, since, scratch
    )
    return states.where(~col("old").eqNullSafe(col("new"))).select(
        "id", change_kind.alias("change_kind"), "old", "new"
    )


def build_restore_changes(
    log: DataFrame, target_commit: str, commit_time: str, scratch: Scratch
) -> DataFrame:
    """Build the upserts and deletes that restore the state at ``target_commit``, without assigning ``change_seq``."""
    states = _get_before_after_states(log, target_commit, scratch).where(
        isnotnull("old") | isnotnull("new")
    )
    states = scratch.save(states.select("old", "id", "new.type", "new.created_at"))
    upserts = states.where(isnotnull("old")).select("old.*", lit(OP_UPSERT).alias("op"))
    deletes = states.where(isnull("old")).select(
        "id", "type", "created_at", lit(OP_DELETE).alias("op")
    )
    return upserts.unionByName(deletes, allowMissingColumns=True).withColumn(
        "commit_time", lit(commit_time)
    )


def _get_before_after_states(
    log: DataFrame, commit_time: str, scratch: Scratch
) -> DataFrame:
    """Return the before and after state of each id changed after ``commit_time``.

    ``old`` is the event as of that commit and ``new`` is its latest state. Each is null if the id is absent then.
    """
    event = when(
        col("op") != OP_DELETE,
        struct(*[name for name in log.columns if name not in LOG_COLUMNS]),
    )
    log_before = log.where(col("commit_time") <= commit_time)
    log_after = log.where(col("commit_time") > commit_time)
    changed_ids = materialize_lookup(log_after.select("id").distinct(), scratch)
    if changed_ids.is_broadcast:
        # Most rows in a long log belong to unchanged ids, so filter them out before the shuffle.
        log_before = log_before.join(changed_ids.side, "id", "left_semi")
    old_states = deduplicate_by_key(log_before, CHANGE_KEY).select(
        "id", event.alias("old")
    )
    return (
        deduplicate_by_key(log_after, CHANGE_KEY)
        .select("id", event.alias("new"))
        .join(old_states, "id", "left")
    )


def build_commit_timeline(log: DataFrame) -> DataFrame:
    """Return per-commit counts of ``changes`` and of ids ``inserted``, ``updated`` and ``deleted``.

    ``table_rows`` counts the ids present after the commit, and ``live_rows`` counts its upserts that are still current.
    Changes are first aggregated per id and commit, so each window partition has at most one row per commit.
    """
    id_window = Window.partitionBy("id").orderBy("commit_time")
    transitions = (
        log.groupBy("id", "commit_time")
        .agg(
            count("*").alias("changes"),
            max_by(col("op") != OP_DELETE, "change_seq").alias("present"),
        )
        .withColumn("was_present", lag("present", 1, False).over(id_window))
        .withColumn("is_last", lead("present").over(id_window).isNull())
    )
    is_present = col("present")
    was_present = col("was_present")
    commits = transitions.groupBy("commit_time").agg(
        F.sum("changes").alias("changes"),
        count_if(is_present & ~was_present).alias("inserted"),
        count_if(is_present & was_present).alias("updated"),
        count_if(~is_present & was_present).alias("deleted"),
        count_if(is_present & col("is_last")).alias("live_rows"),
    )
    table_rows = (
        F.sum(col("inserted") - col("deleted"))
        .over(Window.orderBy("commit_time"))
        .alias("table_rows")
    )
    return commits.select(
        "commit_time",
        "changes",
        "inserted",
        "updated",
        "deleted",
        table_rows,
        "live_rows",
    )


def expire(log: DataFrame, cutoff: str, scratch: Scratch) -> Changes:
    """Remove changes that are not needed for reads at or after ``cutoff``.

    Of the changes at or before the cutoff, only the latest per id is retained, and only if it is an upsert.
    """
    is_at_or_before_cutoff = col("commit_time") <= cutoff
    version = struct(*CHANGE_KEY.version, "op")
    ids_to_compact = (
        log.where(is_at_or_before_cutoff)
        .groupBy(col("id").alias("_id"))
        .agg(F.max(version).alias("_last"), count("*").alias("changes"))
        .where((col("changes") > 1) | (col("_last.op") == OP_DELETE))
        .drop("changes")
    )
    is_expired = is_at_or_before_cutoff & (
        (version < col("_last")) | (col("op") == OP_DELETE)
    )
    return delete_matching(
        log,
        materialize_lookup(ids_to_compact, scratch),
        (col("id") == col("_id")) & is_expired,
    )


def find_subject_event_ids(
    log: DataFrame, subjects: ErasureSubjects, scratch: Scratch
) -> Lookup:
    """Return a lookup of event ids (``_id``) with at least one version belonging to one of ``subjects``."""
    return materialize_lookup(
        subjects.events_in(log).select(col("id").alias("_id")).distinct(), scratch
    )
