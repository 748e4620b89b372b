"""Schema evolution. Adding nullable fields and widening 32-bit integers are safe; anything else needs a rebuild."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, IntegerType, LongType, StructField, StructType

from forgelake.errors import BreakingSchemaChange


def validate_schema_evolution(
    old_schema: StructType, new_schema: StructType, prefix: str = ""
) -> None:
    """Check that files written with ``old_schema`` can be read with ``new_schema``.

    Raises :class:`BreakingSchemaChange` with the path of the outermost incompatible field.
    """
    for field in old_schema:
        path = prefix + field.name
        if field.name not in new_schema.names:
            raise BreakingSchemaChange(path)
        old_type = field.dataType
        new_type = new_schema[field.name].dataType
        if isinstance(old_type, StructType) and isinstance(new_type, StructType):
            validate_schema_evolution(old_type, new_type, f"{path}.")
        elif not _is_read_compatible(old_type, new_type):
            raise BreakingSchemaChange(path)
    for field in new_schema:
        if field.name not in old_schema.names and not field.nullable:
            raise BreakingSchemaChange(prefix + field.name)


def reconcile_schemas(
    table_schema: StructType, batch_schema: StructType, prefix: str = ""
) -> StructType:
    """Merge the table and batch schemas by field name, using the wider type for each field.

    Fields missing from the batch are allowed and are null in its rows. Incompatible types raise
    :class:`BreakingSchemaChange`.
    """
    fields = []
    for field in table_schema:
        table_type = field.dataType
        batch_type = (
            batch_schema[field.name].dataType
            if field.name in batch_schema.names
            else table_type
        )
        if isinstance(table_type, StructType) and isinstance(batch_type, StructType):
            merged_type = reconcile_schemas(
                table_type, batch_type, f"{prefix}{field.name}."
            )
        elif _is_read_compatible(batch_type, table_type):
            merged_type = table_type
        elif _is_read_compatible(table_type, batch_type):
            merged_type = batch_type
        else:
            raise BreakingSchemaChange(prefix + field.name)
        fields.append(StructField(field.name, merged_type))
    # Spark resolves names case-insensitively, so a field name that differs only in case is a rename.
    names_by_lowercase = {name.lower(): name for name in table_schema.names}
    for field in batch_schema:
        if field.name not in table_schema.names:
            if field.name.lower() in names_by_lowercase:
                raise BreakingSchemaChange(
                    prefix + names_by_lowercase[field.name.lower()]
                )
            fields.append(field)
    return StructType(fields).toNullable()


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align ``rows`` to ``schema``: fill missing fields with null, widen types and drop extra fields."""
    source_types = {field.name: field.dataType for field in rows.schema.toNullable()}
    if any(
        source_types.get(field.name, field.dataType) != field.dataType
        for field in schema
    ):
        return rows.to(schema)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in source_types
    }
    return rows.withColumns(missing_cols).select(*schema.names)


def reshape(
    rows: DataFrame, values: Mapping[str, Column], dropped: Sequence[str] = ()
) -> DataFrame:
    """Set the fields in ``values`` and drop those in ``dropped``, both addressed by dotted path.

    Values can have any type and are evaluated against the original rows.
    """
    updated_cols = {}
    for path, value in values.items():
        name, _, nested_path = path.partition(".")
        updated_cols[name] = (
            updated_cols.get(name, col(name)).withField(nested_path, value)
            if nested_path
            else value
        )
    rows = rows.withColumns(updated_cols)
    for path in dropped:
        name, _, nested_path = path.partition(".")
        rows = (
            rows.withColumn(name, col(name).dropFields(nested_path))
            if nested_path
            else rows.drop(name)
        )
    return rows


def _is_read_compatible(writer_type: DataType, reader_type: DataType) -> bool:
    return writer_type == reader_type or (writer_type, reader_type) == (
        IntegerType(),
        LongType(),
    )
