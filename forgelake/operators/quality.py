"""Data quality gate: five checks that validate a commit, plus a report of row-level violations."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forgelake.errors import QualityGateFailed
from forgelake.functions.events import is_blank
from forgelake.functions.times import (
    commit_time_to_timestamp,
    event_time,
    timestamp_literal,
    parse_iso_timestamp,
    seconds_between,
)
from forgelake.operators.joins import materialize_lookup
from forgelake.sources.scratch import Scratch

log = logging.getLogger(__name__)

# The count metric reported by each check. Freshness has none.
CHECK_METRICS = {
    "volume": "batch_rows",
    "keys": "blank_ids",
    "duplicates": "duplicate_ids",
    "partitions": "types",
}


@dataclass(frozen=True)
class QualityGate:
    """Check thresholds and the expressions that apply them to the output of :func:`compute_quality_metrics`."""

    max_age: timedelta = timedelta(hours=24)
    min_types: int = 2

    def verdicts(self, now: Column) -> dict[str, Column]:
        """Return the pass condition for each check, in evaluation order.

        Freshness is based on the latest event in the batch. A future timestamp counts as fresh.
        """
        age = seconds_between(parse_iso_timestamp("max_created_at"), now)
        return {
            "volume": col("batch_rows") > 0,
            "keys": col("blank_ids") == 0,
            "duplicates": col("duplicate_ids") == 0,
            "freshness": coalesce(age <= self.max_age.total_seconds(), lit(False)),
            "partitions": col("types") >= self.min_types,
        }

    def first_failure(self, now: Column) -> Column:
        """Return the name of the first failing check, or null if all pass."""
        return coalesce(
            *[when(~passed, name) for name, passed in self.verdicts(now).items()]
        )


def compute_quality_metrics(
    events: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quality metrics for a batch, optionally grouped by ``group_cols``, which must be non-null.

    ``duplicate_ids`` is the number of non-null ids minus the number of distinct ids. Only the ids are shuffled to
    compute it; all other metrics are rolled up from per-type aggregates.
    """
    per_type = events.groupBy(*group_cols, "type").agg(
        count("*").alias("rows"),
        count_if(is_blank("id")).alias("blank_ids"),
        count("id").alias("ids"),
        F.min("created_at").alias("earliest"),
        F.max("created_at").alias("latest"),
    )
    distinct_counts = events.groupBy(*group_cols).agg(
        count_distinct("id").alias("distinct_ids")
    )
    partial_metrics = per_type.unionByName(distinct_counts, allowMissingColumns=True)
    totals = partial_metrics.groupBy(*group_cols).agg(
        F.sum("rows").alias("batch_rows"),
        F.sum("blank_ids").alias("blank_ids"),
        (F.sum("ids") - F.sum("distinct_ids")).alias("duplicate_ids"),
        F.min("earliest").alias("min_created_at"),
        F.max("latest").alias("max_created_at"),
        count("type").alias("types"),
    )
    return totals.fillna(0)


def check_batch(
    batch: DataFrame, now: datetime, gate: QualityGate = QualityGate()
) -> DataFrame:
    """Return one row per check with ``check_no``, ``check_name``, ``observed`` and ``passed``.

    The freshness check reports the event time range instead of an observed count.
    """
    time_range_cols = ("min_created_at", "max_created_at")
    check_structs = [
        struct(
            lit(check_no).alias("check_no"),
            lit(name).alias("check_name"),
            (col(CHECK_METRICS[name]) if name in CHECK_METRICS else lit(None)).alias(
                "observed"
            ),
            *[
                (lit(None) if name in CHECK_METRICS else col(column)).alias(column)
                for column in time_range_cols
            ],
            passed.alias("passed"),
        )
        for check_no, (name, passed) in enumerate(
            gate.verdicts(timestamp_literal(now)).items(), start=1
        )
    ]
    return compute_quality_metrics(batch).select(inline(array(*check_structs)))


def certify(
    batch: DataFrame, now: datetime, gate: QualityGate = QualityGate()
) -> list[Row]:
    """Log and return a commit's check results, raising :class:`QualityGateFailed` for the first failed check."""
    report = sorted(
        check_batch(batch, now, gate).collect(), key=lambda check: check.check_no
    )
    for check in report:
        log.info(_describe(check))
    for check in report:
        if not check.passed:
            message = (
                "there is no commit with rows to certify"
                if check.check_name == "volume"
                else _describe(check)
            )
            raise QualityGateFailed(check.check_name, message, report)
    return report


def _describe(check: Row) -> str:
    if check.check_name in CHECK_METRICS:
        detail = f"{CHECK_METRICS[check.check_name]} = {check.observed}"
    else:
        detail = f"events from {check.min_created_at!r} to {check.max_created_at!r}"
    return (
        f"check '{check.check_name}' {'passed' if check.passed else 'failed'}: {detail}"
    )


def check_every_commit(
    events: DataFrame, gate: QualityGate = QualityGate()
) -> DataFrame:
    """Return each commit's quality metrics, whether it was ``fresh`` at commit time, and its ``first_failure``."""
    committed_at = commit_time_to_timestamp("commit_time")
    return compute_quality_metrics(events, ["commit_time"]).select(
        "commit_time",
        "batch_rows",
        "blank_ids",
        "duplicate_ids",
        "min_created_at",
        "max_created_at",
        gate.verdicts(committed_at)["freshness"].alias("fresh"),
        "types",
        gate.first_failure(committed_at).alias("first_failure"),
    )


def offending_rows(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each invalid row once per ``problem``. Every row with a duplicate id is listed, including the first."""
    id_commits = (
        events.where(~is_blank("id"))
        .groupBy("id", "commit_time")
        .agg((count("*") > 1).alias("_within"))
    )
    duplicate_keys = id_commits.withColumn(
        "_across", count("*").over(Window.partitionBy("id")) > 1
    )
    duplicate_keys = materialize_lookup(
        duplicate_keys.where(col("_within") | col("_across")), scratch
    )
    row_checks = {
        "blank_id": is_blank("id"),
        "unreadable_time": event_time().isNull(),
        "no_type": isnull("type") | (col("type") == ""),
    }
    key_checks = {
        "duplicate_in_commit": col("_within"),
        "duplicate_across_commits": col("_across"),
    }
    duplicates = events.join(duplicate_keys.side, ["id", "commit_time"])
    return _find_violations(events, row_checks).unionByName(
        _find_violations(duplicates, key_checks).drop("_within", "_across")
    )


def _find_violations(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    violations = array(*[when(condition, name) for name, condition in checks.items()])
    return df.withColumn("problem", explode(violations)).where(isnotnull("problem"))
