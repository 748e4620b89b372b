"""The declared event schema and helpers for traversing nested schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
TIME = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The fields retained from the activity feed. Each event type populates only a few of the payload fields.
EVENT_SCHEMA = record(
    id=TEXT,
    type=TEXT,
    public=BooleanType(),
    created_at=TEXT,
    actor=record(
        id=LONG,
        login=TEXT,
        display_login=TEXT,
        gravatar_id=TEXT,
        url=TEXT,
        avatar_url=TEXT,
    ),
    repo=record(id=LONG, name=TEXT, url=TEXT),
    org=record(id=LONG, login=TEXT, gravatar_id=TEXT, url=TEXT, avatar_url=TEXT),
    payload=record(
        action=TEXT,
        ref=TEXT,
        ref_type=TEXT,
        master_branch=TEXT,
        description=TEXT,
        pusher_type=TEXT,
        push_id=LONG,
        head=TEXT,
        before=TEXT,
        number=LONG,
        repository_id=LONG,
        issue=record(id=LONG, number=LONG, title=TEXT, state=TEXT, html_url=TEXT),
        pull_request=record(
            id=LONG,
            number=LONG,
            url=TEXT,
            head=record(ref=TEXT, sha=TEXT),
            base=record(ref=TEXT, sha=TEXT),
        ),
        comment=record(id=LONG, body=TEXT, html_url=TEXT),
        release=record(id=LONG, tag_name=TEXT, name=TEXT, html_url=TEXT),
    ),
)

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)


def event_schema_with_leading(**leading_fields: DataType) -> StructType:
    """Return the event schema with ``leading_fields`` prepended."""
    return StructType(record(**leading_fields).fields + EVENT_SCHEMA.fields)


DELIVERY_SCHEMA = event_schema_with_leading(arrival_seq=LONG, received_at=TIME)
CHANGE_SCHEMA = event_schema_with_leading(change_seq=LONG, commit_time=TEXT, op=TEXT)


def extended(schema: StructType, **fields: DataType) -> StructType:
    """Return ``schema`` with ``fields`` appended, skipping any that already exist."""
    return StructType(
        schema.fields
        + [field for field in record(**fields) if field.name not in schema.names]
    )


def with_fields(schema: StructType, fields: Mapping[str, DataType]) -> StructType:
    """Return ``schema`` with nullable ``fields`` set at their dotted paths. Parent structs must already exist."""
    field_types = {field.name: field.dataType for field in schema}
    for path, data_type in fields.items():
        name, _, subpath = path.partition(".")
        if subpath and not isinstance(field_types.get(name), StructType):
            raise ValueError(
                f"cannot add '{subpath}' to '{name}': there is no such record among {schema.names}"
            )
        field_types[name] = (
            with_fields(field_types[name], {subpath: data_type})
            if subpath
            else data_type
        )
    return record(**field_types)


def walk_fields(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Recursively yield the dotted path and type of every field, each struct before its children."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from walk_fields(field.dataType, f"{prefix}{field.name}.")


def leaf_paths(schema: StructType) -> list[str]:
    """Return the dotted paths of all non-struct fields."""
    return [
        path
        for path, data_type in walk_fields(schema)
        if not isinstance(data_type, StructType)
    ]


def structs_by_prefix(schema: StructType) -> dict[str, StructType]:
    """Return ``schema`` and every nested struct, each keyed by the path prefix of its fields."""
    return {"": schema} | {
        f"{path}.": data_type
        for path, data_type in walk_fields(schema)
        if isinstance(data_type, StructType)
    }
