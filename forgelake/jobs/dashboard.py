"""Publishing the data of all fifteen charts from one snapshot of the event table."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad, substring, translate
from pyspark.sql.types import StructType

from forgelake.functions.times import format_iso_timestamp
from forgelake.operators import charts
from forgelake.operators.views import EventFilter, flatten, register_flat_view
from forgelake.sources import files
from forgelake.sources.scratch import Scratch

# Each summary of the table, and the charts that are drawn from it.
SUMMARIES = {
    charts.activity_summary: (
        charts.total_events,
        charts.activity_heatmap,
        charts.events_by_type,
        charts.hourly_volume,
        charts.type_share,
        charts.pull_request_lifecycle,
        charts.issue_resolution,
        charts.human_bot_share,
    ),
    charts.actor_summary: (charts.top_developers, charts.top_bots),
    charts.repo_summary: (
        charts.top_repos,
        charts.top_orgs,
        charts.trending_repos,
        charts.most_forked_repos,
    ),
}

_CONCURRENT_JOBS = 8

CURRENT = "current.json"


class Dashboard:
    """One published edition of the charts: a Parquet folder per chart."""

    def __init__(self, spark: SparkSession, folder: str):
        """Open the edition that ``current.json`` in ``folder`` names."""
        current = files.read_json(spark, files.join(folder, CURRENT))
        self._spark = spark
        self._edition = files.join(folder, current["edition"])
        self._schemas = {
            name: StructType.fromJson(schema)
            for name, schema in current["charts"].items()
        }

    @property
    def chart_names(self) -> list[str]:
        """The names that :meth:`chart` takes."""
        return list(self._schemas)

    def chart(self, name: str) -> DataFrame:
        """The data of one chart."""
        return self._spark.read.schema(self._schemas[name]).parquet(
            files.join(self._edition, name)
        )

    def overview(self) -> DataFrame:
        """The counts that the charts show, as one table of ``chart``, ``label`` and ``events``."""
        hours = self.chart("total_events")
        hour = translate(substring(format_iso_timestamp("hour_start"), 1, 13), "T", " ")
        cell = concat(
            "day_name", lit(" "), lpad(col("event_hour").cast("string"), 2, "0")
        )
        pull_requests = self.chart("pull_request_lifecycle")
        issues = self.chart("issue_resolution")
        counts = {
            "total": hours.select(lit("all"), "total_events").distinct(),
            "hours": hours.select(hour, "events"),
            "heatmap": self.chart("activity_heatmap").select(cell, "events"),
            "types": self.chart("events_by_type"),
            "actor_types": self.chart("human_bot_share").drop("share_pct"),
            "pull_requests": pull_requests.unpivot(
                [], charts.PULL_REQUEST_ACTIONS, "action", "events"
            ),
            "issues": issues.unpivot([], charts.ISSUE_ACTIONS, "action", "events"),
            "repos": self.chart("top_repos").drop("place"),
            "stars": self.chart("trending_repos").drop("place"),
            "forks": self.chart("most_forked_repos").drop("place"),
            "orgs": self.chart("top_orgs").drop("place"),
            "bots": self.chart("top_bots").drop("place"),
            "developers": self.chart("top_developers").drop("place"),
        }
        parts = [
            rows.select(lit(name), "*").toDF("chart", "label", "events")
            for name, rows in counts.items()
        ]
        return reduce(DataFrame.union, parts).where(col("events") > 0)


def refresh(
    events: DataFrame, folder: str, filters: EventFilter = EventFilter()
) -> Dashboard:
    """Compute all charts over the flat view of ``events`` and publish them as a new edition in ``folder``.

    The charts share the file listing that ``events`` was opened with, and ``current.json`` moves on only when all are
    written, so readers never see a mix of two states. The table is scanned four times, each for a few columns.
    """
    spark = events.sparkSession
    flat = filters.apply(register_flat_view(events))
    edition = f"edition-{uuid.uuid4().hex}"

    @inheritable_thread_target(spark)
    def publish(chart, rows: DataFrame) -> tuple[str, dict]:
        data = chart(rows)
        data.write.parquet(files.join(folder, edition, chart.__name__))
        return chart.__name__, data.schema.jsonValue()

    # The order of writing is no part of the flat view, but settles ties among the latest events.
    in_order = (
        filters.apply(flatten(events, "row_seq"))
        if "row_seq" in events.columns
        else flat
    )
    with Scratch(spark) as scratch, ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        writes = [pool.submit(publish, charts.recent_events, in_order)]
        saved = pool.map(
            inheritable_thread_target(spark)(scratch.save),
            [summarise(flat) for summarise in SUMMARIES],
        )
        for summary, drawn in zip(saved, SUMMARIES.values()):
            writes += [pool.submit(publish, chart, summary) for chart in drawn]
        schemas = dict(write.result() for write in writes)
    files.write_json(
        spark, files.join(folder, CURRENT), {"edition": edition, "charts": schemas}
    )
    return Dashboard(spark, folder)
