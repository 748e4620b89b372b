"""Find, count and delete the events of data subjects with right-to-be-forgotten requests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from forgelake.functions.events import is_blank
from forgelake.operators.joins import Lookup, materialize_lookup
from forgelake.operators.mutations import Changes, delete_matching
from forgelake.sources.scratch import Scratch


class ErasureSubjects:
    """Data subjects who requested erasure, built from a requests table with a ``login`` column.

    Logins are matched exactly, and null logins are ignored. Methods accept any DataFrame with an ``actor.login`` field.
    """

    def __init__(self, requests: DataFrame, scratch: Scratch):
        self._logins = materialize_lookup(
            requests.select(col("login").alias("_login")).dropna().distinct(), scratch
        )

    def events_in(self, events: DataFrame) -> DataFrame:
        """Return the events that belong to a subject."""
        return events.join(self._logins.side, _matches_subject_login(), "left_semi")

    def excluded_from(self, events: DataFrame) -> DataFrame:
        """Return the events that do not belong to any subject."""
        return events.join(self._logins.side, _matches_subject_login(), "left_anti")

    def erase(self, current: DataFrame) -> Changes:
        """Delete the subjects' events. Other users' rows are retained, even if they share an id with a deleted row."""
        return delete_matching(current, self._logins, _matches_subject_login())

    def ids_left_empty(
        self, current: DataFrame, history: DataFrame, scratch: Scratch
    ) -> Lookup:
        """Return the subjects' event ids (``_id``) in ``current`` or ``history`` that have no live row after erasure."""
        versions = current.select("id", "actor").union(history.select("id", "actor"))
        subject_event_ids = (
            self.events_in(versions)
            .where(~is_blank("id"))
            .select(col("id").alias("_id"))
        )
        subject_event_ids = materialize_lookup(subject_event_ids.distinct(), scratch)
        shared_ids = self.excluded_from(
            current.join(subject_event_ids.side, col("id") == col("_id"))
        ).select("_id")
        return materialize_lookup(
            subject_event_ids.rows.subtract(shared_ids.distinct()), scratch
        )

    def row_counts(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return each subject's ``login`` with one row count column per key in ``tables``, 0 if no rows match."""
        matches = [
            self.events_in(df).select("actor.login", lit(name))
            for name, df in tables.items()
        ]
        all_subjects = self._logins.rows.select(
            col("_login").alias("login"), lit("").alias("place")
        )
        counts = [count_if(col("place") == name).alias(name) for name in tables]
        return (
            reduce(DataFrame.union, matches, all_subjects).groupBy("login").agg(*counts)
        )


def _matches_subject_login() -> Column:
    return col("actor.login") == col("_login")
