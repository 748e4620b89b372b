"""Register saved tables in the Spark catalog so they can be queried with SQL."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgelake.errors import LakeError
from forgelake.sources import files
from forgelake.sources.table import WriteImpact, Table

log = logging.getLogger(__name__)

FLAT_SUFFIX = "_flat"

_FLAT_VIEW_COMMENT = "The flat view of an event table"


def register(table: Table, name: str, impact: WriteImpact | None = None) -> bool:
    """Register ``table`` as the external table ``name`` with its current schema, partitions and files.

    Call this after every write. Passing the write's ``impact`` avoids listing unaffected partitions again. An
    up-to-date entry is left in place, so readers never find the table missing. Return whether the entry was created
    or recreated.
    """
    spark = table.spark
    location = files.qualify_path(spark, table.path)
    is_new = not (
        spark.catalog.tableExists(name)
        and _catalog_entry_matches(name, table, location)
    )
    if is_new:
        unregister(spark, name)
        partition_by = ", ".join(f"`{column}`" for column in table.partition_by)
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({table.schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({partition_by}) LOCATION :location",
            {"name": name, "location": location},
        )
    # Dropping a partition by name deletes its files in some catalogs, so always leave drops to REPAIR TABLE.
    if is_new or impact is None or impact.emptied:
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})
    else:
        _add_partitions(table, name, impact.extended + impact.rewritten)
    spark.catalog.refreshTable(name)
    return is_new


def register_flat_view(spark: SparkSession, name: str, query: str) -> None:
    """Create the view ``<name>_flat`` from ``query`` for a registered table, unless that name already exists."""
    if not spark.catalog.tableExists(name + FLAT_SUFFIX):
        spark.sql(
            f"CREATE VIEW {quote_identifier(name + FLAT_SUFFIX)} COMMENT '{_FLAT_VIEW_COMMENT}' AS {query}"
        )


def read_flat_view(spark: SparkSession, name: str) -> DataFrame:
    """Read the current rows of the flat view of table ``name`` from a session other than the writer's.

    Sessions cache file listings, so the cache is invalidated first, as with ``REFRESH TABLE`` in SQL.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name + FLAT_SUFFIX)


def quote_identifier(name: str) -> str:
    """Backtick-quote each part of a dotted catalog name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def warn_unless_persistent(spark: SparkSession, name: str) -> None:
    """Warn if the catalog is in memory, since the entry ``name`` will be lost when the application exits."""
    config_key = "spark.sql.catalogImplementation"
    if spark.conf.get(config_key) == "in-memory":
        log.warning(
            "the catalog is in memory, so %s ends with this application; set %s to hive",
            name,
            config_key,
        )


def unregister(spark: SparkSession, name: str) -> None:
    """Drop an external table and its flat view from the catalog, if present. Data files are kept and need not exist."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise LakeError(f"{name} is not an external table; dropping it could lose data")
    view = name + FLAT_SUFFIX
    if (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description == _FLAT_VIEW_COMMENT
    ):
        spark.sql("DROP VIEW IDENTIFIER(:name)", {"name": view})
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def _add_partitions(table: Table, name: str, labels: Sequence[str]) -> None:
    clauses, params = [], {"name": name}
    for label_index, label in enumerate(labels):
        param_names = {
            column: f"value{label_index}_{i}"
            for i, column in enumerate(table.partition_by)
        }
        clauses.append(
            "PARTITION ("
            + ", ".join(
                f"`{column}` = :{param}" for column, param in param_names.items()
            )
            + ")"
        )
        params |= {
            param: json.loads(label).get(column)
            for column, param in param_names.items()
        }
    if clauses:
        table.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {' '.join(clauses)}",
            params,
        )


def _catalog_entry_matches(name: str, table: Table, location: str) -> bool:
    details = table.spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    registered_types = {
        field.name: field.dataType for field in table.spark.table(name).schema
    }
    return registered_types == {
        field.name: field.dataType for field in table.schema
    } and any(
        (row.col_name, row.data_type) == ("Location", location) for row in details
    )
