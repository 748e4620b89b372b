"""Name history of accounts, repositories and organizations, so that reports and erasures can track renames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from forgelake.functions.times import event_time
from forgelake.operators.joins import materialize_lookup
from forgelake.operators.ranges import RANGE_COLUMN, assign_range_partitions
from forgelake.sources.scratch import Scratch

# Maps each entity kind (an event struct with an id) to the field that holds its name.
NAME_FIELDS = {"actor": "login", "repo": "name", "org": "login"}

_ENTITY_KEY = ["kind", "entity_id"]


def build_name_history(
    events: DataFrame, scratch: Scratch, sequence: str = "id"
) -> DataFrame:
    """Build an SCD Type 2 name history for each ``kind`` and ``entity_id``.

    Each run of consecutive events with the same ``name`` is one ``version``, valid from its first event to the first
    event of the next version. It includes its ``events`` count and the entity's ``current_name``. Reverting to an
    earlier name starts a new version. Events missing a timestamp, entity id or name are ignored, and events with the
    same timestamp are ordered by the ``sequence`` column.

    Most entities are never renamed and need only an aggregation. Only the events of renamed entities are sorted.
    """
    observations = _extract_name_observations(events, sequence)
    name_stats = observations.groupBy(*_ENTITY_KEY, "name").agg(
        F.min("time").alias("time"), count("*").alias("events")
    )
    entities = scratch.save(
        name_stats.groupBy(*_ENTITY_KEY).agg(
            (count("*") > 1).alias("is_renamed"),
            F.min("name").alias("name"),
            F.min("time").alias("valid_from"),
            F.sum("events").alias("events"),
        )
    )
    renamed = materialize_lookup(
        entities.where("is_renamed").select(*_ENTITY_KEY), scratch
    )
    runs = _find_runs_within_ranges(
        scratch.save(observations.join(renamed.side, _ENTITY_KEY, "left_semi"))
    )
    unchanged = entities.where(~col("is_renamed")).withColumns(
        {"version": lit(1), "current_name": col("name")}
    )
    return _merge_runs_into_versions(scratch.save(runs)).unionByName(
        unchanged.drop("is_renamed"), allowMissingColumns=True
    )


def _extract_name_observations(events: DataFrame, sequence: str) -> DataFrame:
    entity_structs = [
        struct(
            lit(kind).alias("kind"),
            col(kind)["id"].alias("entity_id"),
            col(kind)[field].alias("name"),
        )
        for kind, field in NAME_FIELDS.items()
    ]
    event_entities = events.select(
        event_time().alias("time"),
        col(sequence).alias("sequence"),
        array(*entity_structs).alias("named"),
    )
    return event_entities.select("time", "sequence", inline("named")).where(
        isnotnull("time") & isnotnull("entity_id") & (col("name") != "")
    )


def _find_runs_within_ranges(observations: DataFrame) -> DataFrame:
    """Find each entity's same-name runs within balanced range partitions, which spread hot keys across tasks."""
    sort_columns = ["time", "sequence", "name"]
    range_window = Window.partitionBy(RANGE_COLUMN, *_ENTITY_KEY)
    return (
        assign_range_partitions(observations, *_ENTITY_KEY, *sort_columns)
        .withColumn(
            "is_first",
            ~col("name").eqNullSafe(
                lag("name").over(range_window.orderBy(*sort_columns))
            ),
        )
        .withColumn(
            "run", count_if("is_first").over(range_window.orderBy(*sort_columns))
        )
        .groupBy(RANGE_COLUMN, *_ENTITY_KEY, "run", "name")
        .agg(F.min("time").alias("valid_from"), count("*").alias("events"))
        .withColumn("valid_to", lead("valid_from").over(range_window.orderBy("run")))
    )


def _merge_runs_into_versions(runs: DataFrame) -> DataFrame:
    """Number runs across ranges and merge those split by a range boundary. Windows process one row per range."""
    range_summaries = runs.groupBy(RANGE_COLUMN, *_ENTITY_KEY).agg(
        count("*").alias("runs"),
        F.min("valid_from").alias("start"),
        min_by("name", "run").alias("first_name"),
        max_by("name", "run").alias("last_name"),
    )
    entity_window = Window.partitionBy(*_ENTITY_KEY).orderBy(RANGE_COLUMN)
    unbounded_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_summaries = range_summaries.withColumn(
        "continues", col("first_name").eqNullSafe(lag("last_name").over(entity_window))
    )
    range_offsets = range_summaries.select(
        RANGE_COLUMN,
        *_ENTITY_KEY,
        (
            F.sum(col("runs") - col("continues").cast("int")).over(entity_window)
            - col("runs")
        ).alias("before"),
        lead(when(~col("continues"), col("start")))
        .over(entity_window)
        .alias("next_start"),
        last("last_name").over(unbounded_window).alias("current_name"),
    )
    return (
        runs.join(range_offsets, [RANGE_COLUMN, *_ENTITY_KEY])
        .groupBy(
            *_ENTITY_KEY,
            (col("before") + col("run")).cast("int").alias("version"),
            "name",
            "current_name",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max(coalesce("valid_to", "next_start")).alias("valid_to"),
            F.sum("events").alias("events"),
        )
        .select(
            *_ENTITY_KEY,
            "version",
            "name",
            "valid_from",
            "valid_to",
            "events",
            "current_name",
        )
    )
