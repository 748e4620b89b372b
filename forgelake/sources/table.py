"""A partitioned Parquet table that is always read with its declared schema.

The data is plain Hive-style Parquet that any engine can read; a ``_table.json`` sidecar stores the schema and table
properties. Rows change only through Spark's native append and partition overwrite. These are not atomic across
partitions, so a table supports one writer at a time and reads may fail while a partition is being overwritten.

A partition is identified by its *label*, its values serialized as JSON. Only labels, never data rows, are collected to
the driver.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    pmod,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import BinaryType, StructType

from forgelake.errors import TableNotFound
from forgelake.functions.events import PUSH, is_event
from forgelake.operators.evolution import (
    validate_schema_evolution,
    conform_to_schema,
    reconcile_schemas,
)
from forgelake.operators.mutations import Changes
from forgelake.operators.positions import PARTITION, stored_position
from forgelake.schema import LONG, TEXT, TIME, record
from forgelake.sources import files

METADATA_FILE = "_table.json"

_FILE_LISTING_SCHEMA = record(
    path=TEXT, modificationTime=TIME, length=LONG, content=BinaryType()
)
_PUSH_SALT_BUCKETS = 8


@dataclass(frozen=True)
class WriteImpact:
    """Row counts for a mutation, and the labels of the partitions that it rewrites, appends to or truncates."""

    removed: int
    updated: int
    inserted: int
    rewritten: list[str]
    extended: list[str]
    emptied: list[str]

    def affects(self) -> Column:
        """Return a predicate that matches stored rows in rewritten or truncated partitions."""
        return col(PARTITION).isin(self.rewritten + self.emptied)


@dataclass
class Table:
    """A saved Parquet table. Use :meth:`create`, :meth:`save` or :meth:`open` to get an instance."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: list[str]
    properties: dict

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = ("type",),
        **properties,
    ) -> "Table":
        """Create an empty table in a new or empty directory."""
        if not partition_by or not set(partition_by) < set(schema.names):
            raise ValueError(
                f"partition_by must name some, but not all, of the columns {schema.names}"
            )
        files.require_empty_folder(spark, path)
        table = cls(spark, path, schema.toNullable(), list(partition_by), properties)
        table._describe()
        return table

    @classmethod
    def save(
        cls, df: DataFrame, path: str, partition_by: Sequence[str] = ("type",)
    ) -> "Table":
        """Create a table and write ``df`` to it."""
        table = cls.create(df.sparkSession, path, df.schema, partition_by)
        table.append(df)
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the existing table at ``path``."""
        if not cls.exists(spark, path):
            raise TableNotFound(f"there is no table at {path}")
        metadata = files.read_json(spark, files.join(path, METADATA_FILE))
        return cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            metadata["partition_by"],
            metadata["properties"],
        )

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> "Table":
        """Open the table at ``path``, creating it if it does not exist."""
        return (
            cls.open(spark, path)
            if cls.exists(spark, path)
            else cls.create(spark, path, schema, partition_by)
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table exists at ``path``."""
        return files.exists(spark, files.join(path, METADATA_FILE))

    def refresh(self) -> None:
        """Reload the schema and properties to pick up changes made by other jobs since the table was opened."""
        latest = Table.open(self.spark, self.path)
        self.schema, self.properties = latest.schema, latest.properties

    def set_properties(self, **properties) -> None:
        """Persist JSON-serializable table properties in a single metadata write."""
        self.properties.update(properties)
        self._describe()

    def evolve(self, schema: StructType) -> None:
        """Evolve the schema without rewriting data. Breaking changes are rejected and leave the table unchanged."""
        self.refresh()
        validate_schema_evolution(self.schema, schema)
        if schema.toNullable() != self.schema:
            self.schema = schema.toNullable()
            self._describe()

    def make_room_for(self, batch_schema: StructType) -> None:
        """Merge a batch's new and widened fields into the table schema, rejecting incompatible type changes."""
        self.refresh()
        self.evolve(reconcile_schemas(self.schema, batch_schema))

    def read(self, *extra_columns: Column) -> DataFrame:
        """Read the table's current files. ``extra_columns`` may reference the file source's ``_metadata``."""
        return self._scan().select(*self.schema.names, *extra_columns)

    def read_for_update(self) -> DataFrame:
        """Read the table with each row's ``_partition`` and ``_position``, for computing :class:`Changes`.

        First completes any earlier mutation that failed between its overwrite and truncate steps.
        """
        self.finish_emptying()
        return self.read(self.partition_label().alias(PARTITION), stored_position())

    def data_files(self) -> DataFrame:
        """List the ``path``, ``length``, ``modificationTime`` and partition columns of every data file."""
        schema = StructType(
            _FILE_LISTING_SCHEMA.fields
            + [self.schema[name] for name in self.partition_by]
        )
        # With no partition directories to discover, Spark would look for the partition columns inside the files.
        if (partitions := self._scan().select(*self.partition_by)).isEmpty():
            return conform_to_schema(partitions, schema).drop("content")
        return (
            self.spark.read.format("binaryFile")
            .schema(schema)
            .load(self.path)
            .drop("content")
        )

    def partition_label(self) -> Column:
        """Return each row's partition label. Filters on it support partition pruning, including the null partition."""
        return to_json(struct(*self._folder_values()))

    def labels_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition labels of ``df``."""
        partitions = df.select(*self._folder_values()).distinct()
        return [
            label for (label,) in partitions.select(self.partition_label()).collect()
        ]

    def within(self, df: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Filter ``df`` to the partitions with the given labels."""
        return df.where(self.partition_label().isin(*labels))

    def reachable(
        self, stored_df: DataFrame, batch_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Prune ``stored_df`` to the partitions that could match ``batch_df`` on ``key_columns``."""
        key_table = replace(
            self,
            partition_by=[name for name in self.partition_by if name in key_columns],
        )
        return (
            key_table.within(stored_df, key_table.labels_of(batch_df))
            if key_table.partition_by
            else stored_df
        )

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append ``df`` as new files. If ``arranged`` is true, skip rebalancing and sorting."""
        self._write(df, "append", arranged)

    def overwrite_partitions(self, df: DataFrame, arranged: bool = False) -> None:
        """Dynamically overwrite the partitions present in ``df``.

        ``df`` may read from this table, since Spark commits the new files only after all tasks have finished.
        """
        self._write(df, "overwrite", arranged)

    def merge_partitions(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``merge_fn(their stored rows, df)``."""
        if labels := self.labels_of(df):
            self.overwrite_partitions(merge_fn(self.within(self.read(), labels), df))

    def empty_partitions(self, labels: Sequence[str]) -> None:
        """Truncate each partition with a static overwrite, since a dynamic overwrite skips those with no input rows."""
        if not labels:
            return
        view = f"forgelake_{uuid.uuid4().hex}"
        partition_spec = ", ".join(
            f"`{name}` = :value{i}" for i, name in enumerate(self.partition_by)
        )
        nulls = ", ".join(["NULL"] * (len(self.schema) - len(self.partition_by)))
        self._scan().createTempView(view)
        try:
            for label in labels:
                params = {
                    f"value{i}": json.loads(label).get(name)
                    for i, name in enumerate(self.partition_by)
                }
                self.spark.sql(
                    f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {nulls} WHERE false",
                    params,
                )
        finally:
            self.spark.catalog.dropTempView(view)

    def impact(self, changes: Changes) -> WriteImpact:
        """Compute the row counts and affected partitions of ``changes``, reading only the required columns."""
        removed_df = changes.removed if changes.vacated is None else changes.vacated
        count_dfs = [removed_df.groupBy(PARTITION).count().select(lit("removed"), "*")]
        for change_type, df in {
            "updated": changes.updated,
            "inserted": changes.inserted,
        }.items():
            if df is not None:
                partition_counts = df.groupBy(*self._folder_values()).count()
                count_dfs.append(
                    partition_counts.select(
                        lit(change_type), self.partition_label(), "count"
                    )
                )
        counts_by_type = {
            change_type: Counter() for change_type in ("removed", "updated", "inserted")
        }
        for change_type, label, count in reduce(DataFrame.union, count_dfs).collect():
            counts_by_type[change_type][label] = count
        removed, updated, inserted = counts_by_type.values()
        emptied = self._holding_exactly(
            {label: removed[label] for label in set(removed) - {*updated, *inserted}}
        )
        return WriteImpact(
            **{
                change_type: count.total()
                for change_type, count in counts_by_type.items()
            },
            rewritten=sorted({*removed, *updated} - emptied),
            extended=sorted(set(inserted) - {*removed, *updated}),
            emptied=sorted(emptied),
        )

    def apply(self, changes: Changes, impact: WriteImpact | None = None) -> WriteImpact:
        """Apply ``changes`` computed from :meth:`read_for_update`.

        Only partitions with removed or updated rows are rewritten. Insert-only partitions get new files, and the rest
        are left untouched. Retained rows are written by the task that holds them, with no additional shuffle.
        """
        impact = impact or self.impact(changes)
        if impact.extended:
            self.append(
                self.within(changes.inserted, impact.extended)
                if impact.rewritten
                else changes.inserted
            )
        if impact.emptied:
            old_files = {
                label: self._first_file(label) for label in impact.rewritten[:1]
            }
            self.set_properties(
                to_empty={"labels": impact.emptied, "old_files": old_files}
            )
        if impact.rewritten:
            df = conform_to_schema(
                changes.remaining.where(impact.affects()), self.schema
            )
            if changes.inserted is not None:
                df = df.union(
                    self._balanced(
                        conform_to_schema(
                            self.within(changes.inserted, impact.rewritten), self.schema
                        )
                    )
                )
            self.overwrite_partitions(df, arranged=True)
        if impact.emptied:
            self.empty_partitions(impact.emptied)
            self.set_properties(to_empty=None)
        return impact

    def finish_emptying(self) -> None:
        """Recover from a failed mutation by truncating the partitions from which it deleted or moved every row.

        This applies only if its overwrite committed, which is detected from the file names in one target partition.
        """
        if pending := self.properties.get("to_empty"):
            if all(
                self._first_file(label) != name
                for label, name in pending["old_files"].items()
            ):
                self.empty_partitions(pending["labels"])
            self.set_properties(to_empty=None)

    def _first_file(self, label: str) -> str | None:
        """Return the lexicographically first file name in a partition. Every write generates new file names."""
        return (
            self.within(self.data_files(), [label])
            .agg(F.min(substring_index("path", "/", -1)))
            .first()[0]
        )

    def _holding_exactly(self, row_counts: dict[str, int]) -> set[str]:
        """Return the labels of the partitions whose row count equals their entry in ``row_counts``."""
        if not row_counts:
            return set()
        counts_df = (
            self.within(self.read(), list(row_counts))
            .groupBy(*self.partition_by)
            .count()
        )
        actual_counts = counts_df.select(self.partition_label(), "count").collect()
        return {label for label, count in actual_counts if count == row_counts[label]}

    def _folder_values(self) -> list[Column]:
        """Normalize partition values to match their directory names: cast to string, with empty strings as null."""
        return [
            nullif(col(name).cast("string"), lit("")).alias(name)
            for name in self.partition_by
        ]

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for writing: each small partition goes to one task and large ones are split across tasks.

        Spark splits a partition only by size and never splits the output of a single map task. Push events dominate
        the feed, so when they share one partition they are also salted to avoid write skew. Files are sorted by id so
        that id lookups can skip most row groups.
        """
        # Empty strings and nulls share a partition directory, so they must sort as one value for the writer.
        string_columns = [
            name for name in self.partition_by if self.schema[name].dataType == TEXT
        ]
        df = df.withColumns({name: nullif(name, lit("")) for name in string_columns})
        if self.partition_by == ["type"] and "created_at" in self.schema.names:
            salt = when(is_event(PUSH), pmod(F.hash("created_at"), _PUSH_SALT_BUCKETS))
            df = (
                df.withColumn("_salt", salt)
                .hint("rebalance", "type", "_salt")
                .drop("_salt")
            )
        else:
            df = df.hint("rebalance", *self.partition_by)
        return (
            df.sortWithinPartitions(*self.partition_by, "id")
            if "id" in self.schema.names
            else df
        )

    def _write(self, df: DataFrame, mode: str, arranged: bool) -> None:
        df = conform_to_schema(df, self.schema)
        writer = (df if arranged else self._balanced(df)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode, self.partition_by)

    def _describe(self) -> None:
        metadata = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "properties": self.properties,
        }
        files.write_json(self.spark, files.join(self.path, METADATA_FILE), metadata)
