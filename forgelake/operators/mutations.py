"""Key-based table mutations: deduplicate, upsert, update and delete.

Each mutation returns :class:`Changes`. Callers use it to get the new table contents, and persisted tables use it to
rewrite only the affected partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from forgelake.functions.events import is_blank
from forgelake.functions.times import format_iso_timestamp
from forgelake.operators.joins import Lookup, materialize_lookup, prepare_for_skew_join
from forgelake.operators.positions import (
    PARTITION,
    POSITION,
    get_location_columns,
    make_position,
    materialize_with_positions,
    join_by_position,
)
from forgelake.sources.scratch import Scratch

# Maximum number of id ranges pushed down to the table scan, and number of trailing characters ignored when bucketing
# ids. Ids that differ only in those characters fall in the same range.
_ID_RANGES, _NEARBY_CHARACTERS = 16, 6


@dataclass(frozen=True)
class RecordKey:
    """The key columns that identify a record and the version columns that order its rows.

    Rows with equal ``columns`` (null-safe) belong to the same record. The row with the greatest ``version`` columns is
    the latest, with nulls sorting lowest. A row whose ``required`` column is blank has no key and is never merged.
    """

    columns: tuple[str, ...] = ("id",)
    version: tuple[str, ...] = ("created_at",)
    required: str | None = "id"

    def identity(self) -> Column:
        """Return the key columns as a struct."""
        return struct(*self.columns)

    def age_order(self) -> Column:
        """Return the version columns as a struct that sorts higher for newer rows."""
        return struct(*self.version)

    def is_missing(self) -> Column:
        """Return whether a row's required key column is blank."""
        return is_blank(self.required) if self.required else lit(False)


EVENT_KEY = RecordKey()


@dataclass(frozen=True)
class Changes:
    """The effect of a mutation on a table, as lazy DataFrames.

    ``remaining`` holds the retained rows, with updates applied. ``removed`` holds the deleted rows and the pre-images
    of updated rows. ``updated`` holds the rows of ``remaining`` that changed, and ``inserted`` holds the new rows.
    ``vacated`` lists the ``_partition`` of each removed row, when that is known without rescanning the table.
    """

    remaining: DataFrame
    removed: DataFrame
    updated: DataFrame | None = None
    inserted: DataFrame | None = None
    vacated: DataFrame | None = None

    def result(self) -> DataFrame:
        """Return the table's rows after the mutation."""
        if self.inserted is None:
            return self.remaining
        return self.remaining.unionByName(self.inserted, allowMissingColumns=True)


def deduplicate_by_key(
    df: DataFrame, key: RecordKey = EVENT_KEY, arrival: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the latest row per key, breaking ties by greatest ``arrival``. Rows with a missing key are all retained.

    Spark keeps one row per key and task before the shuffle, so hot keys add no extra cost.
    """
    latest_first_window = Window.partitionBy(*key.columns).orderBy(
        *[desc(column) for column in (*key.version, *arrival)]
    )
    latest = (
        df.where(~key.is_missing())
        .withColumn("_rank", row_number().over(latest_first_window))
        .where(col("_rank") == 1)
        .drop("_rank")
    )
    return latest.unionByName(df.where(key.is_missing())) if key.required else latest


def upsert(
    target: DataFrame,
    batch: DataFrame,
    scratch: Scratch,
    key: RecordKey = EVENT_KEY,
    arrival: Sequence[str] | None = None,
    stored_order: Sequence[str] = (),
) -> Changes:
    """Merge ``batch`` into ``target``, keeping exactly one whole row for each key in the batch.

    The latest version is kept, and an incoming row replaces a stored row of the same version. Ties within the batch
    are broken by the greatest ``arrival`` columns, which are then dropped, or by row content by default. Ties among
    stored duplicates are broken by the greatest ``stored_order`` columns, which must distinguish those duplicates.

    Conflicts are resolved once, using only keys and versions, to get the positions of the superseded rows. This
    materializes the batch, unless it already has positions from
    :func:`~forgelake.operators.positions.materialize_with_positions`.
    """
    if POSITION not in batch.columns:
        batch = materialize_with_positions(batch, scratch)
    stored = target
    if POSITION not in target.columns:
        # Rows not read from a persisted table use a 128-bit hash of their identifying columns as a position.
        row_identity = to_json(struct(*key.columns, *key.version, *stored_order))
        stored = target.select(
            "*", make_position(xxhash64(row_identity), xxhash64(lit(1), row_identity))
        )
    row_json = to_json(struct(*batch.drop(POSITION).columns))
    candidates = _get_upsert_candidates(
        stored, batch, key, stored_order, [row_json] if arrival is None else arrival
    )
    superseded = materialize_lookup(
        _find_superseded_rows(scratch.save(candidates), key), scratch
    )

    batch_changes = _delete_by_position(
        batch,
        superseded.where(~col("_was_stored")),
        batch.drop(POSITION, *arrival or ()).columns,
    )
    target_changes = _delete_by_position(
        stored, superseded.where(col("_was_stored")), target.columns
    )
    return replace(target_changes, inserted=batch_changes.remaining)


def _get_upsert_candidates(
    stored: DataFrame,
    batch: DataFrame,
    key: RecordKey,
    stored_order: Sequence[str],
    arrival: Sequence[Column | str],
) -> DataFrame:
    """Return the key, version, tie-breakers and location of keyed batch rows and of stored rows with the same keys."""
    key_and_version = [*key.columns, key.age_order().alias("_version")]
    incoming = batch.where(~key.is_missing()).select(
        *key_and_version, struct(*arrival, POSITION).alias("_arrived"), POSITION
    )
    existing = stored.where(~key.is_missing() & _id_pushdown_filter(incoming, key))
    existing = existing.select(
        *key_and_version,
        _stored_rank(key, stored_order).alias("_stored"),
        *get_location_columns(stored),
    )
    incoming_keys = incoming.select(
        *[col(name).alias(f"_offered_{name}") for name in key.columns]
    )
    return incoming.unionByName(
        existing.join(
            incoming_keys, _key_join_conditions(key, "_offered_"), "left_semi"
        ),
        allowMissingColumns=True,
    )


def _find_superseded_rows(candidates: DataFrame, key: RecordKey) -> DataFrame:
    """Locate all but the top-ranked candidate per key. Stored rows have a null ``_arrived``, so they lose ties."""
    rank = struct("_version", "_arrived", "_stored")
    grouped = candidates.groupBy(
        *[col(name).alias(f"_contested_{name}") for name in key.columns]
    )
    conflicts = grouped.agg(
        F.max(rank).alias("_winner"), count("*").alias("_rows")
    ).where(col("_rows") > 1)
    superseded = candidates.join(
        prepare_for_skew_join(conflicts),
        [*_key_join_conditions(key, "_contested_"), rank != col("_winner")],
    )
    return superseded.select(
        *get_location_columns(candidates), isnull("_arrived").alias("_was_stored")
    )


def _key_join_conditions(key: RecordKey, prefix: str) -> list[Column]:
    """Match key columns to their prefixed counterparts, null-safe except for the non-null required column."""
    pairs = [(name, col(name), col(prefix + name)) for name in key.columns]
    return [
        left == right if name == key.required else left.eqNullSafe(right)
        for name, left, right in pairs
    ]


def _id_pushdown_filter(df: DataFrame, key: RecordKey) -> Column:
    """Build a range predicate that covers every ``id`` in ``df`` and lets Parquet skip unrelated row groups."""
    if "id" not in key.columns:
        return lit(True)
    bucket = pmod(
        xxhash64(F.left("id", length("id") - _NEARBY_CHARACTERS)), lit(_ID_RANGES)
    )
    ranges = df.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
    null_id_filter = lit(False) if key.required == "id" else isnull("id")
    return reduce(
        or_,
        [col("id").between(min_id, max_id) for _, min_id, max_id in ranges],
        null_id_filter,
    )


def deduplicate(
    target: DataFrame, scratch: Scratch, key: RecordKey, stored_order: Sequence[str]
) -> Changes:
    """Delete all but the latest row per key. The ``stored_order`` columns must break any version ties."""
    stored_rank = _stored_rank(key, stored_order)
    duplicate_keys = (
        target.where(~key.is_missing())
        .groupBy(key.identity().alias("_key"))
        .agg(F.max(stored_rank).alias("_survivor"), count("*").alias("_copies"))
        .where(col("_copies") > 1)
    )
    is_superseded = (key.identity() == col("_key")) & (stored_rank != col("_survivor"))
    return delete_matching(
        target, materialize_lookup(duplicate_keys, scratch), is_superseded
    )


def _stored_rank(key: RecordKey, stored_order: Sequence[str]) -> Column:
    return struct(*key.version, *stored_order)


def update_where(
    target: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    commit_time: str,
    key: RecordKey = EVENT_KEY,
) -> Changes:
    """Apply ``assignments``, keyed by dotted field path, to rows matching ``condition`` and set their ``commit_time``.

    All values are computed from the pre-update row. A row is left unchanged if the assignments would lower its
    version. No rows are inserted or merged.
    """
    new_version = struct(
        *[assignments.get(name, col(name)).alias(name) for name in key.version]
    )
    should_update = condition & (new_version >= key.age_order())
    values = _resolve_assignments(
        None, target.schema, {**assignments, "commit_time": lit(commit_time)}
    )
    conditional_values = {
        name: when(should_update, value).otherwise(col(name))
        for name, value in values.items()
    }
    matched = target.where(should_update)
    return Changes(
        target.withColumns(conditional_values),
        removed=matched,
        updated=matched.withColumns(values),
    )


def _resolve_assignments(
    parent: Column | None, schema: StructType, assignments: Mapping[str, Column]
) -> dict[str, Column]:
    """Return new values for the struct fields that are assigned directly or through a nested path."""
    values, nested = {}, {}
    for path, value in assignments.items():
        name, _, subpath = path.partition(".")
        if name not in schema.names:
            raise ValueError(
                f"cannot assign to '{name}': there is no such field among {schema.names}"
            )
        if subpath:
            nested.setdefault(name, {})[subpath] = value
        else:
            values[name] = value.cast(schema[name].dataType)
    for name, child_assignments in nested.items():
        original, data_type = col(name) if parent is None else parent[name], schema[
            name
        ].dataType
        if not isinstance(data_type, StructType):
            raise ValueError(f"cannot assign below '{name}': it is not a record")
        child_values = _resolve_assignments(original, data_type, child_assignments)
        # A null struct stays null unless one of its fields is assigned a non-null value.
        exists = original.isNotNull()
        for value in child_values.values():
            exists |= value.isNotNull()
        values[name] = when(
            exists,
            struct(
                *[
                    child_values.get(field, original[field]).alias(field)
                    for field in data_type.names
                ]
            ),
        )
    return values


def apply_corrections(
    target: DataFrame, requests: DataFrame, commit_time: str, scratch: Scratch
) -> Changes:
    """Apply each event's latest correction (``request_id``, ``id``, ``requested_at``, ``new_action``).

    The request timestamp becomes the event's version, so a request older than the stored row is ignored. A null
    ``new_action`` leaves the payload unchanged.
    """
    latest = deduplicate_by_key(
        requests.where(~is_blank("id")),
        RecordKey(version=("requested_at", "request_id")),
    )
    corrections = materialize_lookup(
        latest.select(
            col("id").alias("_id"),
            format_iso_timestamp("requested_at").alias("_time"),
            col("new_action").alias("_action"),
        ),
        scratch,
    )
    assignments = {
        "created_at": col("_time"),
        "payload.action": coalesce("_action", "payload.action"),
    }
    return _update_joined(target, corrections, lit(True), assignments, commit_time)


def update_keys(
    target: DataFrame,
    keys: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    commit_time: str,
    scratch: Scratch,
) -> Changes:
    """Apply :func:`update_where` only to rows whose ``id`` is listed in ``keys``."""
    return _update_joined(
        target,
        materialize_lookup(_get_distinct_ids(keys), scratch),
        condition,
        assignments,
        commit_time,
    )


def backfill_fields(
    target: DataFrame,
    source: DataFrame,
    paths: Sequence[str],
    commit_time: str,
    scratch: Scratch,
    arrival: Sequence[str],
) -> Changes:
    """Backfill null fields at the dotted ``paths`` from ``source``, and set ``commit_time`` on the updated rows.

    Rows are matched on ``id`` and ``created_at``, using the source row with the greatest ``arrival`` if several match.
    Blank ids match nothing. Null parent structs stay null, and existing values are never overwritten.
    """
    source_aliases = {path: f"_offer{index}" for index, path in enumerate(paths)}
    source_values = source.where(~is_blank("id")).select(
        "id", "created_at", *arrival, *paths
    )
    source_values = source_values.toDF(
        "_id", "_time", *arrival, *source_aliases.values()
    )
    latest = deduplicate_by_key(
        source_values, RecordKey(("_id", "_time"), tuple(arrival), required=None)
    )
    lookup = materialize_lookup(
        latest.drop(*arrival).dropna("all", subset=list(source_aliases.values())),
        scratch,
    )
    fill_conditions, assignments = [], {}
    for path, alias in source_aliases.items():
        parent_path = path.rpartition(".")[0]
        fill_conditions.append(
            isnull(path)
            & isnotnull(alias)
            & (isnotnull(parent_path) if parent_path else lit(True))
        )
        assignments[path] = when(fill_conditions[-1], col(alias)).otherwise(col(path))
    condition = col("created_at").eqNullSafe(col("_time")) & reduce(
        or_, fill_conditions
    )
    return _update_joined(target, lookup, condition, assignments, commit_time)


def _update_joined(
    target: DataFrame,
    lookup: Lookup,
    condition: Column,
    assignments: Mapping[str, Column],
    commit_time: str,
) -> Changes:
    id_matches = col("id") == col("_id")
    if POSITION in target.columns:
        joined = join_by_position(
            target,
            _find_matching_positions(
                target, lookup, id_matches & condition, lookup.rows.columns
            ),
        )
    else:
        joined = target.join(lookup.side, id_matches & condition, "left")
    changes = update_where(joined, col("_id").isNotNull(), assignments, commit_time)
    return Changes(
        *[
            df.select(*target.columns)
            for df in (changes.remaining, changes.removed, changes.updated)
        ]
    )


def _find_matching_positions(
    target: DataFrame,
    lookup: Lookup,
    join_condition: Column,
    extra_columns: Sequence[str] = (),
) -> Lookup:
    """Return the positions of rows matching ``lookup``, scanning only the columns the join condition needs."""
    return materialize_lookup(
        target.join(lookup.side, join_condition).select(
            *get_location_columns(target), *extra_columns
        ),
        lookup.scratch,
    )


def delete_where(target: DataFrame, condition: Column) -> Changes:
    """Delete the rows for which ``condition`` is true."""
    return Changes(
        remaining=target.where(~coalesce(condition, lit(False))),
        removed=target.where(condition),
    )


def delete_matching(
    target: DataFrame, lookup: Lookup, join_condition: Column
) -> Changes:
    """Delete the rows that match ``lookup``. Each target row must match at most one lookup row."""
    if POSITION in target.columns:
        return _delete_by_position(
            target,
            _find_matching_positions(target, lookup, join_condition),
            target.columns,
        )
    return Changes(
        *[
            target.join(lookup.side, join_condition, how)
            for how in ("left_anti", "left_semi")
        ]
    )


def _delete_by_position(
    target: DataFrame, positions: Lookup, columns: Sequence[str]
) -> Changes:
    changes = delete_where(join_by_position(target, positions), col("_is_noted"))
    affected_partitions = positions.rows if PARTITION in target.columns else None
    return Changes(
        changes.remaining.select(*columns),
        changes.removed.select(*columns),
        vacated=affected_partitions,
    )


def delete_keys(target: DataFrame, keys: DataFrame, scratch: Scratch) -> Changes:
    """Delete every row whose ``id`` is listed in ``keys``. Blank ids match nothing."""
    return delete_matching(
        target,
        materialize_lookup(_get_distinct_ids(keys), scratch),
        col("id") == col("_id"),
    )


def find_by_id(events: DataFrame, keys: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each row whose ``id`` is listed in ``keys`` exactly once. Blank ids match nothing."""
    return events.join(
        materialize_lookup(_get_distinct_ids(keys), scratch).side,
        col("id") == col("_id"),
        "left_semi",
    )


def _get_distinct_ids(keys: DataFrame) -> DataFrame:
    return keys.where(~is_blank("id")).select(col("id").alias("_id")).distinct()
