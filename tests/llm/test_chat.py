"""Tests for tool-call linking and canonical JSON output. All conversations are synthetic."""

import json

import pytest
from pyspark.sql.functions import explode, lit, parse_json

from forgelake.llm.chat import CALLS_TYPE, matches_json_schema, format_conversations
from forgelake.sources.dataset import load
from tests.compare import dataset_path

TOOLS = {
    "add": {"properties": {"x": {"type": "integer"}}, "required": ["x"]},
    "now": {},
}


def call(call_id, *depends_on, name="add", arguments='{"x": 1}'):
    return (call_id, name, arguments, list(depends_on))


def tool_call_turn(turn, *calls):
    return (turn, "assistant", None, list(calls), None)


def result(turn, call_id, text="ok"):
    return (turn, "tool", text, None, call_id)


def text_turn(turn, text, role="user"):
    return (turn, role, text, None, None)


def formatted(spark, conversations: dict, **options) -> dict:
    rows = [
        (conv_id, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    schema = f"conv_id string, turn long, role string, text string, made {CALLS_TYPE}, reply_to string"
    clashing_columns = {
        name: lit(0)
        for name in (
            "conv",
            "at",
            "calls",
            "answers",
            "call",
            "id",
            "json",
            "part",
            "anchor",
        )
    }
    messages = (
        spark.createDataFrame(rows, schema).coalesce(2).withColumns(clashing_columns)
    )
    parts = format_conversations(
        messages, TOOLS, calls="made", answers="reply_to", **options
    ).collect()
    return {(row.conv_id, row.part): row for row in parts}


def contents(row) -> list[str]:
    return [message["content"] for message in json.loads(row.json)["messages"]]


def test_emits_canonical_json_with_calls_and_results_in_dependency_order(spark):
    nested_args = '{ "x": 2, "b": {"z": null, "a": [1.50, "é\\n"]} }'
    messages = [
        result(0, "c", "third"),
        text_turn(1, 'say "hi"'),
        tool_call_turn(
            2,
            call("c", "b", "a"),
            call("b", "a", arguments=nested_args),
            call("a", name="now", arguments="{}"),
        ),
        text_turn(3, "still there?"),
        result(4, "b", "second"),
        result(5, "a", "first"),
    ]
    row = formatted(spark, {"one": messages})["one", 0]
    calls = [
        {"id": "a", "name": "now", "arguments": {}},
        {
            "id": "b",
            "name": "add",
            "arguments": json.loads(nested_args),
            "depends_on": ["a"],
        },
        {"id": "c", "name": "add", "arguments": {"x": 1}, "depends_on": ["a", "b"]},
    ]
    expected = [
        {"role": "user", "content": 'say "hi"'},
        {"role": "assistant", "content": "", "tool_calls": calls},
        {"role": "tool", "content": "first", "tool_call_id": "a", "name": "now"},
        {"role": "tool", "content": "second", "tool_call_id": "b", "name": "add"},
        {"role": "tool", "content": "third", "tool_call_id": "c", "name": "add"},
        {"role": "user", "content": "still there?"},
    ]
    assert row.json == json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert (row.n_messages, row.n_calls, row.problems, row.valid) == (6, 3, [], True)


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = {
        "": [
            tool_call_turn(0, call("a")),
            result(1, "a"),
            tool_call_turn(2, call("b", "a")),
            result(3, "b"),
        ],
        "unknown_role": [text_turn(0, "hm", role=None)],
        "unknown_tool": [tool_call_turn(0, call("a", name="fly")), result(1, "a")],
        "invalid_arguments": [
            tool_call_turn(0, call("a", arguments='{"x": "1"}')),
            result(1, "a"),
        ],
        "invalid_arguments ": [
            tool_call_turn(0, call("a", name="now", arguments='{"x": ')),
            result(1, "a"),
        ],
        "cyclic_calls": [
            tool_call_turn(0, call("a", "b"), call("b", "a")),
            result(1, "a"),
            result(1, "b"),
        ],
        "unmet_dependency": [
            tool_call_turn(0, call("a", "b")),
            result(1, "a"),
            tool_call_turn(2, call("b")),
            result(3, "b"),
        ],
        "reused_id": [
            tool_call_turn(0, call("a")),
            result(1, "a"),
            tool_call_turn(2, call("a")),
        ],
        "unanswered_call": [tool_call_turn(0, call("a"))],
        "orphan_result": [result(0, "a")],
        "orphan_result ": [result(0, None)],
        "repeated_result": [
            tool_call_turn(0, call("a")),
            result(1, "a"),
            result(2, "a"),
        ],
        "invalid_arguments unanswered_call unknown_tool": [
            tool_call_turn(0, (None, None, None, None), None)
        ],
    }
    rows = formatted(spark, cases)
    assert {
        name: (rows[name, 0].problems, rows[name, 0].n_messages) for name in cases
    } == {name: (name.split(), len(messages)) for name, messages in cases.items()}


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    messages = [
        text_turn(None, "last"),
        text_turn(1, "x" * 200_000),
        text_turn(0, None),
        text_turn(0, None),
        text_turn(2, "a"),
        text_turn(2, "b"),
    ]
    rows = formatted(spark, {None: messages, "reversed": messages[::-1]})
    assert rows[None, 0].json == rows["reversed", 0].json
    texts = contents(rows[None, 0])
    assert (
        texts[:2] == ["", "x" * 200_000]
        and sorted(texts[2:4]) == ["a", "b"]
        and texts[4:] == ["last"]
    )


def test_splits_long_conversations_keeping_results_with_their_calls(spark, either_join):
    messages = [
        tool_call_turn(0, call("a")),
        *[text_turn(turn, str(turn)) for turn in range(1, 95)],
        result(99, "a"),
    ]
    rows = formatted(
        spark, {"long": messages, "short": [text_turn(0, "hi")]}, part_messages=10
    )
    parts = [contents(rows["long", part]) for part in range(10)]
    assert (
        len(rows) == 11
        and all(row.valid for row in rows.values())
        and max(map(len, parts)) == 11
    )
    assert sum(parts, []) == ["", "ok", *map(str, range(1, 95))]


@pytest.mark.parametrize(
    ("schema", "fitting", "unfitting"),
    [
        (
            {"type": "integer", "minimum": 0, "maximum": 5},
            ["0", "5", "2.0"],
            ["-1", "6", "1.5", '"3"', "null", "true"],
        ),
        (
            {"type": ["string", "null"], "enum": ["é", None]},
            ['"é"', "null"],
            ['"e"', "1"],
        ),
        (
            {"items": {"type": "number"}},
            ["[]", "[1, 2e3]", '"no array"'],
            ['[1, "2"]', "[null]"],
        ),
        (
            {"required": ["a"], "properties": {"a": {"type": "boolean"}}},
            ['{"a": true, "b": 1}'],
            ["{}", '{"a": null}'],
        ),
        (
            {"properties": {"a": {}}, "additionalProperties": False},
            ["{}", '{"a": []}'],
            ['{"b": 1}'],
        ),
        ({"additionalProperties": {"type": "string"}}, ['{"b": "1"}'], ['{"b": 1}']),
    ],
)
def test_enforces_json_schema_keywords(spark, schema, fitting, unfitting):
    values_df = spark.range(1).select(explode(lit(fitting + unfitting)).alias("text"))
    assert [
        row.text
        for row in values_df.where(
            matches_json_schema(parse_json("text"), schema)
        ).collect()
    ] == fitting


def test_rejects_unsupported_json_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        matches_json_schema(parse_json(lit("1")), {"oneOf": []})


def test_plain_chats_round_trip_without_python_udfs(spark):
    turns_df = load(spark, dataset_path("sf0.001"), "conversations")
    chats_df = format_conversations(turns_df, {})
    expected = {}
    assert "Python" not in chats_df._jdf.queryExecution().executedPlan().toString()
    for row in turns_df.orderBy("turn").collect():
        expected.setdefault(row.conv_id, []).append(
            {"content": row.text, "role": row.role}
        )
    assert {
        row.conv_id: json.loads(row.json)["messages"] for row in chats_df.collect()
    } == expected
    assert format_conversations(turns_df.limit(0), TOOLS).collect() == []
