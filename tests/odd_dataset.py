"""A seeded random dataset with frequent nulls, ties, duplicates and hot keys.

All of it is synthetic test data, including the malformed archive lines.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from forgelake.schema import EVENT_SCHEMA, LONG, TEXT, extended, record
from forgelake.sources.dataset import TABLE_SCHEMAS

IDS = (
    [None, "", "  ", "\t", "\x0b", "7 ", "007"]
    + ["7"] * 40
    + [str(number) for number in range(100, 180)]
)
COMMON_TYPES = [
    "PushEvent",
    "PullRequestEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "WatchEvent",
]
TYPES = [
    None,
    "",
    "pushevent",
    "a/b c=%",
    "007",
    "ForkEvent",
    "ReleaseEvent",
] + 4 * COMMON_TYPES
BOTS_AND_LOOKALIKES = ["x[bot]", "a[bot]z", "x[BOT]", "Copilot", "copilot", "web-flow"]
LOGINS = ["", "ann", "Ann", "ann ", *BOTS_AND_LOOKALIKES, "a:b", "\U0001f600", "～"]
UNPARSEABLE_TIMES = [
    "",
    "n/a",
    "2025-03-10",
    "2025-03-10T10:00:00",
    "2025-03-10 10:00:00Z",
    "2025-02-30T10:00:00Z",
]
EDGE_CASE_TIMES = [
    "1969-12-31T23:59:59.5Z",
    "2025-03-09T02:30:00Z",
    "2025-03-10T03:00:00+05:30",
    "2025-03-16T16:00:00-08:00",
    "2025-03-16T23:59:59.999Z",
    "2025-03-17T01:15+02:00",
    "2025-03-18T10:00:00,5Z",
    "2025-03-23T01:00:00Z",
    "2025-03-30T00:30:00Z",
    "2031-01-01T00:00:00Z",
]
SHAS = ["a", "a", "a", "b", "c", "d"]
VALUES_BY_FIELD = {
    "id": IDS,
    "type": TYPES,
    "public": [True, False],
    "created_at": UNPARSEABLE_TIMES
    + EDGE_CASE_TIMES
    + [f"2025-03-{day:02}T10:00:00Z" for day in range(8, 24)],
    "actor.login": LOGINS + ["busy"] * 12 + [f"user{number}" for number in range(12)],
    "repo.id": [1] * 10 + list(range(2, 22)),
    "repo.name": ["", "Ann/x"]
    + ["ann/x"] * 7
    + [f"org/repo{number}" for number in range(12)],
    "org.login": ["", " ", "org", "Org"],
    "payload.action": 2 * ["opened", "opened", "closed", "merged", "reopened"]
    + ["Opened", "action", ""],
    "payload.head": SHAS,
    "payload.before": SHAS,
    "payload.issue.id": [1] * 5 + list(range(2, 12)),
    "payload.pull_request.id": [1] * 5 + list(range(2, 12)),
    "payload.comment.body": ["", 'two\n"lines"', "\U0001f600 é"],
}
FALLBACK_VALUES_BY_TYPE = {
    TEXT: ["main", "main", ""],
    LONG: [1, 2, 2**40],
    IntegerType(): [1, 2, 3],
}

# Edge-case archive lines, keyed by expected parse status.
EDGE_CASE_LINES = {
    "blank": ["", " \t"],
    "not_json": [
        "<html>",
        '{"id":"1"',
        '{"id":"1"} x',
        '{"id":"1"}{"id":"2"}',
        "{'id':'1'}",
    ],
    "not_object": ["null", "12", '"text"', "[]", '[{"id":"1"}]'],
    "wrong_type": [
        '{"public":"yes"}',
        '{"org":"{\\"login\\":1,\\"more\\":2}","extra":null}',
        '{"repo":{"id":1.5}}',
        '{"payload":{"number":"3","issue":{"labels":[]}}}',
        '{"actor":[]}',
        '{"repo":{"id":9223372036854775808}}',
    ],
    "accepted": [
        "{}",
        ' { "id" : 7 , "ID" : 8 } ',
        '{"id":true,"type":{"a": [1, 2]}}',
        '{"delivery":{"id":1},"delivery":2}',
    ],
}
FILE_NAMES = [
    f"2025-03-{day}-{hour}.json.gz"
    for day in (26, 28, 29)
    for hour in (2, 9, 10, 21, 22)
]
COMMITS = [f"202503{day}001500123" for day in range(17, 25)]


def override_field_types(
    schema: StructType, overrides: dict[str, DataType | None], prefix: str = ""
) -> StructType:
    """Return ``schema`` with field types overridden by dotted path. An override of None drops the field."""
    fields = []
    for field in schema:
        data_type = overrides.get(prefix + field.name, field.dataType)
        if isinstance(data_type, StructType):
            data_type = override_field_types(
                data_type, overrides, f"{prefix}{field.name}."
            )
        if data_type is not None:
            fields.append(StructField(field.name, data_type))
    return StructType(fields)


_LEGACY_INT_FIELDS = [
    "payload.number",
    "payload.issue.number",
    "payload.pull_request.number",
]
_ADDED_FIELDS = [
    "actor.display_login",
    "payload.repository_id",
    "payload.release",
    "payload.pull_request.head.sha",
]
_LEGACY_SCHEMA_CHANGES = dict.fromkeys(
    _LEGACY_INT_FIELDS, IntegerType()
) | dict.fromkeys(_ADDED_FIELDS)
_EVOLVED_SCHEMA_CHANGES = {
    "actor.avatar_url": None,
    "payload": extended(EVENT_SCHEMA["payload"].dataType, reactions=record(total=LONG)),
}
SCHEMAS = TABLE_SCHEMAS | {
    "legacy_events": override_field_types(
        TABLE_SCHEMAS["stored_events"], _LEGACY_SCHEMA_CHANGES
    ),
    "evolved_events": override_field_types(
        TABLE_SCHEMAS["incoming_events"], _EVOLVED_SCHEMA_CHANGES
    ),
}


class _RandomRowGenerator(random.Random):
    """Generate random rows for each input table."""

    def value(self, path: str, data_type: DataType):
        if self.random() < 0.06:
            return None
        if isinstance(data_type, StructType):
            return (
                self.fields(data_type, f"{path}.")
                if self.random() > 0.04
                else dict.fromkeys(data_type.names)
            )
        return self.choice(
            VALUES_BY_FIELD.get(path) or FALLBACK_VALUES_BY_TYPE[data_type]
        )

    def fields(self, schema: StructType = EVENT_SCHEMA, prefix: str = "") -> dict:
        return {
            field.name: self.value(prefix + field.name, field.dataType)
            for field in schema
        }

    def moment(self) -> datetime:
        delay = timedelta(seconds=self.choice([0, 0.5, 10800, 10800.001]))
        return datetime(2025, 3, self.randrange(9, 16), 10, tzinfo=UTC) + delay

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)

    def events(self, table: str, count: int) -> list[dict]:
        schema = StructType(
            [field for field in SCHEMAS[table] if field.name in EVENT_SCHEMA.names]
        )
        return [self.fields(schema) for _ in range(count)]

    def lifecycles(self) -> list[dict]:
        """Generate PRs and issues that end at, just after or long after opening; random sampling rarely produces these."""
        final_events = [
            ("PullRequestEvent", "merged"),
            ("IssuesEvent", "closed"),
            ("IssueCommentEvent", "created"),
        ]
        end_times = [
            "2025-03-18T10:00:00.5Z",
            "2025-03-18T10:00:01.4Z",
            "2025-03-18T10:00:00-08:00",
            "2031-01-01T00:00:00Z",
        ]
        rows = []
        for (ticket_id, end_time), (event_type, last_action) in product(
            enumerate(end_times, start=100), final_events
        ):
            for action, created_at in [
                ("opened", end_times[0]),
                (last_action, end_time),
            ]:
                payload = {
                    "action": action,
                    "issue": {"id": ticket_id},
                    "pull_request": {"id": ticket_id},
                }
                rows.append(
                    {
                        **self.fields(),
                        "type": event_type,
                        "created_at": created_at,
                        "payload": payload,
                    }
                )
        return rows

    def stored(self, events: list[dict]) -> list[dict]:
        return [
            {**row, "row_seq": seq * 3, "commit_time": self.choice(COMMITS)}
            for seq, row in enumerate(events)
        ]

    def delivered(self, table: str, count: int) -> list[dict]:
        events = enumerate(self.events(table, count))
        return self.with_repeats(
            [
                {**row, "arrival_seq": seq, "received_at": self.moment()}
                for seq, row in events
            ]
        )

    def changes(self, count: int) -> list[dict]:
        templates = [self.fields() for _ in range(12)] + [
            {"org": None},
            {"org": {}},
            {"actor": {"login": "ann"}},
        ]
        rows = [
            {
                **self.choice(templates),
                "id": self.choice(IDS[1:]),
                "op": self.choice("UUD"),
            }
            for _ in range(count)
        ]
        return [
            {**row, "change_seq": seq, "commit_time": self.choice(COMMITS)}
            for seq, row in enumerate(rows)
        ]

    def lines(self, count: int) -> list[dict]:
        events = [
            json.dumps(self.fields(), ensure_ascii=self.random() < 0.5)
            for _ in range(count)
        ]
        lines = self.with_repeats(
            events + [line for group in EDGE_CASE_LINES.values() for line in group]
        )
        self.shuffle(lines)
        weights = [7 if name == "2025-03-29-21.json.gz" else 1 for name in FILE_NAMES]
        names = sorted(
            self.choices(FILE_NAMES, weights, k=len(lines)), key=FILE_NAMES.index
        )
        return [
            {"line_seq": seq, "file_name": names[seq], "line": line}
            for seq, line in enumerate(lines)
        ]

    def attempts(self) -> list[dict]:
        names = 2 * FILE_NAMES + ["2025-03-29-05.json.gz", "2025-03-29-6.json.gz.tmp"]
        sizes = [None, 1023, 1024, 5000]
        return [
            {
                "file_name": name,
                "fetched_at": self.moment(),
                "size_bytes": self.choice(sizes),
            }
            for name in names
        ]

    def requests(self, rows: list[dict]) -> list[dict]:
        request_rows = [
            {**row, "request_id": seq, "requested_at": self.moment()}
            for seq, row in enumerate(rows)
        ]
        return self.with_repeats(request_rows)


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> None:
    """Write all input tables used by the plans to ``output_dir``."""
    generator = _RandomRowGenerator(seed)
    updates = [
        {
            "id": generator.choice(IDS),
            "new_action": generator.choice([None, "closed", ""]),
        }
        for _ in range(90)
    ]
    tables = {
        "stored_events": generator.stored(
            generator.events("stored_events", 900) + generator.lifecycles()
        ),
        "incoming_events": generator.delivered("incoming_events", 200),
        "legacy_events": generator.stored(generator.events("legacy_events", 80)),
        "evolved_events": generator.delivered("evolved_events", 80),
        "event_changes": generator.changes(400),
        "archive_lines": generator.lines(200),
        "archive_files": generator.attempts(),
        "erasure_requests": generator.requests(
            [{"login": login} for login in (None, "", "ann", "ann", "nobody", "user3")]
        ),
        "delete_requests": generator.with_repeats(
            [{"id": key} for key in generator.sample(IDS, 60)]
        ),
        "update_requests": generator.requests(updates),
    }
    for name, rows in tables.items():
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )
