"""Tests for persisted tables: partition rewrites, schema evolution, compaction and catalog registration."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5
from pyspark.sql.types import IntegerType

from forgelake.errors import BreakingSchemaChange, FolderInUse, LakeError, TableNotFound
from forgelake.jobs.compaction import compact, file_counts
from forgelake.operators.evolution import validate_schema_evolution, reconcile_schemas
from forgelake.operators.mutations import delete_where, upsert
from forgelake.plans.common import working_name
from forgelake.schema import LONG, TEXT, record
from forgelake.session import default_settings
from forgelake.sources import catalog
from forgelake.sources.table import Table
from tests.builders import SLIM_SCHEMA, at, count_rows, event, make_df, parquet_files
from tests.odd_dataset import override_field_types


@pytest.fixture
def table(spark, path) -> Table:
    return Table.save(
        make_df(
            spark, [event("1", "A"), event("2", "A"), event("3", "B"), event("4", "C")]
        ),
        path,
    )


@pytest.fixture
def name(spark):
    with working_name(spark) as table_name:
        yield table_name


def test_create_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FolderInUse):
        Table.create(spark, str(tmp_path), SLIM_SCHEMA)
    with pytest.raises(TableNotFound):
        Table.open(spark, str(tmp_path))


def test_apply_rewrites_only_partitions_with_removed_rows(spark, table, scratch):
    files_before = {
        event_type: parquet_files(table.path, f"type={event_type}")
        for event_type in "ABC"
    }
    batch_df = make_df(spark, [event("1", "B", at(11)), event("5", "D")])
    impact = table.apply(
        upsert(table.read_for_update(), batch_df, scratch, stored_order=["_position"])
    )

    assert set(count_rows(table.read(), "id", "type")) == {
        ("2", "A"),
        ("1", "B"),
        ("3", "B"),
        ("4", "C"),
        ("5", "D"),
    }
    assert (impact.removed, impact.inserted) == (1, 2)
    assert not files_before["A"] & parquet_files(table.path)
    assert files_before["B"] < parquet_files(table.path, "type=B")
    assert files_before["C"] == parquet_files(table.path, "type=C")


@pytest.mark.parametrize("kind", ["B", None, "a/b c=%'", "007"])
def test_deleting_all_rows_in_partition_removes_its_files(spark, path, kind):
    table = Table.save(make_df(spark, [event("1", "7"), event("2", kind)]), path)
    table.apply(delete_where(table.read_for_update(), col("id") == "2"))
    assert count_rows(table.read(), "id") == {"1": 1}
    assert len(parquet_files(path)) == 1


def test_adding_and_widening_fields_does_not_rewrite_files(spark, path):
    narrow_schema = override_field_types(
        SLIM_SCHEMA, {"payload": record(number=IntegerType())}
    )
    table = Table.save(
        make_df(spark, [event("1", payload={"number": 7}), event("2")], narrow_schema),
        path,
    )
    files_before = parquet_files(path)
    table.evolve(SLIM_SCHEMA)
    table.append(
        make_df(spark, [event("3", payload={"number": 2**40, "action": "opened"})])
    )

    payloads = dict(Table.open(spark, path).read().select("id", "payload").collect())
    assert payloads == {"1": (None, 7), "2": None, "3": ("opened", 2**40)}
    assert files_before < parquet_files(path)


@pytest.mark.parametrize(
    ("changes", "offender"),
    [
        ({"payload.action": None}, "payload.action"),
        ({"actor": record(name=TEXT)}, "actor.login"),
        ({"actor": TEXT}, "actor"),
        ({"payload.number": IntegerType()}, "payload.number"),
    ],
)
def test_evolve_rejects_breaking_change_and_preserves_schema(
    spark, path, changes, offender
):
    table = Table.create(spark, path, SLIM_SCHEMA)
    with pytest.raises(BreakingSchemaChange, match=f"'{offender}'.*rebuild"):
        table.evolve(override_field_types(SLIM_SCHEMA, changes))
    assert Table.open(spark, path).schema == SLIM_SCHEMA


def test_added_field_must_be_nullable():
    with pytest.raises(BreakingSchemaChange, match="'actor.id'"):
        validate_schema_evolution(
            record(actor=record(login=TEXT)),
            record(actor=record(login=TEXT).add("id", LONG, False)),
        )


def test_reconcile_schemas_allows_missing_fields_but_rejects_type_and_case_conflicts():
    table_schema = record(id=TEXT, payload=record(number=IntegerType(), ref=TEXT))
    batch_schema = record(payload=record(note=TEXT, number=LONG))
    assert reconcile_schemas(table_schema, batch_schema) == record(
        id=TEXT, payload=record(number=LONG, ref=TEXT, note=TEXT)
    )
    for incompatible_schema in (record(payload=TEXT), record(ID=TEXT)):
        with pytest.raises(BreakingSchemaChange):
            reconcile_schemas(table_schema, incompatible_schema)


def test_compaction_writes_target_size_files_and_skips_compact_partitions(
    spark, path, either_join
):
    df = spark.range(24_000, numPartitions=12).select(
        md5(col("id").cast("string")), lit("A")
    )
    table = Table.create(spark, path, record(id=TEXT, type=TEXT))
    table.append(df.toDF("id", "type"), arranged=True)
    table.append(make_df(spark, [event("1", "B")]))
    counts_before = count_rows(table.read(), "id", "type")
    unaffected_files = parquet_files(path, "type=B")
    target_bytes = file_counts(table).where("type = 'A'").first().bytes // 3 + 1

    assert compact(table, target_bytes) == 1
    sizes = [file.stat().st_size for file in parquet_files(path, "type=A")]
    assert sizes == [pytest.approx(target_bytes, rel=0.1)] * 3
    assert (count_rows(table.read(), "id", "type"), parquet_files(path, "type=B")) == (
        counts_before,
        unaffected_files,
    )
    assert compact(table, target_bytes) == 0


def test_compaction_merges_small_files_separately_from_full_size_files(spark, path):
    def get_ids_per_file() -> set[frozenset]:
        return {
            frozenset(pq.ParquetFile(file).read()["id"].to_pylist())
            for file in parquet_files(path)
        }

    def append_files(start_id: int, num_files: int, rows_per_file: int) -> None:
        df = spark.range(
            start_id, start_id + num_files * rows_per_file, numPartitions=num_files
        )
        table.append(
            df.selectExpr("md5(string(id)) AS id", "'A' AS type"), arranged=True
        )

    table = Table.create(spark, path, record(id=TEXT, type=TEXT))
    append_files(0, 10, 2000)
    full_file_ids = get_ids_per_file()
    target_bytes = max(file.stat().st_size for file in parquet_files(path))
    append_files(-2, 2, 1)
    assert compact(table, target_bytes) == 0
    append_files(-4, 2, 1)
    small_file_ids = frozenset().union(*get_ids_per_file() - full_file_ids)
    with default_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(target_bytes)}
    ):
        assert compact(table, target_bytes) == 1
    assert get_ids_per_file() == {*full_file_ids, small_file_ids}


def test_files_are_sorted_by_id(spark, path):
    Table.save(
        make_df(spark, [event(str(i * 7919 % 1000), "A") for i in range(1000)]), path
    )
    (file,) = parquet_files(path)
    assert pq.ParquetFile(file).read()["id"].to_pylist() == sorted(
        map(str, range(1000))
    )


def test_incremental_register_adds_only_affected_partitions(
    spark, table, name, scratch
):
    catalog.register(table, name)
    batch_df = make_df(
        spark, [event("5", None), event("6", "a/b c=%'"), event("1", "A", at(11))]
    )
    impact = table.apply(
        upsert(table.read_for_update(), batch_df, scratch, stored_order=["_position"])
    )
    table.append(make_df(spark, [event("7", "unnamed")]))
    assert not catalog.register(table, name, impact)
    assert count_rows(spark.table(name), "id", "type") == count_rows(
        table.read().where("id != '7'"), "id", "type"
    )


def test_register_syncs_partition_and_schema_changes(spark, table, name):
    catalog.register(table, name)
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"
    assert spark.table(name).count() == 4

    table.apply(delete_where(table.read_for_update(), col("id").isin("1", "3")))
    table.make_room_for(record(note=TEXT))
    table.append(make_df(spark, [event("5", "D")]).withColumn("note", lit("new")))
    for _ in range(2):
        catalog.register(table, name)
        assert count_rows(spark.table(name), "id", "note") == {
            ("2", None): 1,
            ("4", None): 1,
            ("5", "new"): 1,
        }


def test_unregister_preserves_data_files(spark, table, name):
    catalog.register(table, name)
    for _ in range(2):
        catalog.unregister(spark, name)
    assert not spark.catalog.tableExists(name)
    assert table.read().count() == 4


def test_register_points_name_to_new_table_when_old_location_is_missing(
    spark, table, name
):
    catalog.register(table, name)
    shutil.rmtree(table.path)
    catalog.register(
        Table.save(
            make_df(spark, [event("9")]), str(Path(table.path).with_name("new"))
        ),
        name,
    )
    assert count_rows(spark.table(name), "id") == {"9": 1}


def test_register_does_not_drop_managed_table(spark, table):
    spark.range(1).write.saveAsTable("somebody_elses")
    with pytest.raises(LakeError, match="not an external table"):
        catalog.register(table, "somebody_elses")
    assert spark.table("somebody_elses").count() == 1
