"""Format tool-use conversations as canonical JSON using only DataFrame operations.

Logs contain tool results in arrival order, and the calls within a message in arbitrary order. This module sorts each
message's calls in dependency order, joins each result to its call by id and moves it after that call, validates
arguments against the tool schemas, and serializes everything with sorted keys and no whitespace.
"""

import json
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    floor,
    forall,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
    zeroifnull,
)

from forgelake.operators.joins import materialize_lookup
from forgelake.operators.ranges import rank_within_groups
from forgelake.sources.scratch import Scratch

# ``arguments`` is a JSON string, and ``depends_on`` lists the ids of the calls whose results this call needs.
CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
ROLES = ("system", "user", "assistant", "tool")

# Regular expressions that match the serialized form of each JSON Schema type.
_TYPE_PATTERNS = {
    "string": '^"',
    "integer": r"^-?\d+$",
    "number": r"^-?\d",
    "boolean": "^(true|false)",
    "null": "^null",
    "array": r"^\[",
    "object": r"^\{",
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {"$schema", "title", "description", "default", "examples"}


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    calls: str | None = None,
    answers: str | None = None,
    part_messages: int = 1024,
) -> DataFrame:
    """Format conversations as ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems``, ``valid`` and ``json``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``calls`` names the :data:`CALLS_TYPE` column with a
    message's tool calls, and ``answers`` names the column with the id of the call that a message responds to.
    ``tools`` maps each tool name to the JSON Schema of its arguments. Other columns are ignored.

    Invalid data is kept and reported in ``problems`` as ``unknown_role``, ``unknown_tool``, ``invalid_arguments``,
    ``cyclic_calls``, ``unmet_dependency``, ``reused_id``, ``unanswered_call``, ``orphan_result`` or
    ``repeated_result``. Only the first result of a call is moved, and arguments that are not valid JSON stay strings.

    Rows are deduplicated on the input columns above. Remaining ties in ``turn`` are broken by content, and null turns
    sort last. Null text is treated as empty, and rows with a null ``conv_id`` form one conversation. A conversation
    longer than ``part_messages`` is split into parts, numbered from 0, without separating a call from its result.
    """
    scratch = Scratch(messages.sparkSession)
    messages = _add_message_positions(messages, calls, answers)
    links = scratch.save(_build_call_links(messages))
    entries = _serialize_messages(messages, links, tools).unionByName(
        _validate_call_links(links), allowMissingColumns=True
    )

    anchors = messages.select("conv", col("at").alias("anchor")).distinct()
    ranked_anchors = rank_within_groups(anchors, "conv", col("anchor"), scratch=scratch)
    parts = ranked_anchors.select(
        "conv", "anchor", floor((col("place") - 1) / part_messages).alias("part")
    )
    later_parts = materialize_lookup(parts.where(col("part") > 0), scratch)

    sortable_message = when(
        col("json").isNotNull(), struct("anchor", "step", "n_calls", "json")
    )
    aggregated_df = (
        entries.join(later_parts.side, ["conv", "anchor"], "left")
        .groupBy(col("conv.conv_id").alias("conv_id"), zeroifnull("part").alias("part"))
        .agg(
            array_sort(collect_set(sortable_message)).alias("written"),
            array_sort(array_distinct(flatten(collect_set("problems")))).alias(
                "problems"
            ),
        )
    )
    return aggregated_df.select(
        "conv_id",
        "part",
        size("written").alias("n_messages"),
        aggregate("written.n_calls", lit(0), lambda acc, n_calls: acc + n_calls).alias(
            "n_calls"
        ),
        "problems",
        (size("problems") == 0).alias("valid"),
        concat(lit('{"messages":['), array_join("written.json", ","), lit("]}")).alias(
            "json"
        ),
    )


def matches_json_schema(value: Column, schema: Mapping) -> Column:
    """Check whether a variant ``value`` matches a JSON Schema. Raises ``ValueError`` for unsupported keywords."""
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unsupported)}")
    json_text = to_json(value)
    number = when(
        json_text.rlike(_TYPE_PATTERNS["number"]), json_text.try_cast("double")
    )
    fields = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})
    # A check that does not apply to the value's type evaluates to null, which counts as passing.
    checks = [map_contains_key(fields, name) for name in schema.get("required", ())]
    checks += [
        matches_json_schema(try_element_at(fields, lit(name)), spec)
        for name, spec in properties.items()
    ]
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        checks.append(json_text.rlike("|".join(_TYPE_PATTERNS[name] for name in types)))
    if "enum" in schema:
        options = {"ensure_ascii": False, "separators": (",", ":"), "sort_keys": True}
        checks.append(
            json_text.isin([json.dumps(choice, **options) for choice in schema["enum"]])
        )
    if "minimum" in schema:
        checks.append(number >= schema["minimum"])
    if "maximum" in schema:
        checks.append(number <= schema["maximum"])
    if "items" in schema:
        checks.append(
            forall(
                value.try_cast("array<variant>"),
                lambda item: matches_json_schema(item, schema["items"]),
            )
        )
    if (allowed := schema.get("additionalProperties", True)) is not True:
        extra = map_values(
            map_filter(fields, lambda name, _: ~name.isin(list(properties)))
        )
        checks.append(
            forall(
                extra,
                lambda item: (
                    lit(False)
                    if allowed is False
                    else matches_json_schema(item, allowed)
                ),
            )
        )
    return coalesce(reduce(and_, checks, lit(True)), lit(True))


def _add_message_positions(
    messages: DataFrame, calls: str | None, answers: str | None
) -> DataFrame:
    """Add ``at``, each message's sort key within its conversation, and sort its calls in dependency order."""
    normalized_df = messages.select(
        struct("conv_id").alias("conv"),
        "turn",
        "role",
        coalesce("text", lit("")).alias("text"),
        array_compact(
            coalesce(lit(None) if calls is None else calls, array()).cast(CALLS_TYPE)
        ).alias("calls"),
        (lit(None) if answers is None else col(answers))
        .cast("string")
        .alias("answers"),
    )
    digest = xxhash64(to_json(struct("role", "calls", "answers")), "text")
    sort_key = struct(isnull("turn").alias("is_last"), "turn", digest.alias("digest"))
    return normalized_df.withColumns(
        {"at": sort_key, "sorted": _sort_calls_topologically(col("calls"))}
    ).withColumns(
        {
            "calls": concat("sorted.placed", "sorted.waiting"),
            "has_cycle": size("sorted.waiting") > 0,
        }
    )


def _sort_calls_topologically(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm. Calls in or downstream of a cycle remain in ``waiting``."""

    def append_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call["depends_on"], state["waiting"]["id"]), lit(False)
            )

        sorted_calls = concat(
            state["placed"], F.filter(state["waiting"], lambda call: ~is_blocked(call))
        )
        next_state = struct(
            sorted_calls.alias("placed"),
            F.filter(state["waiting"], is_blocked).alias("waiting"),
        )
        return when(size(state["waiting"]) > 0, next_state).otherwise(state)

    initial_state = struct(
        array().cast(CALLS_TYPE).alias("placed"),
        calls.cast(CALLS_TYPE).alias("waiting"),
    )
    return aggregate(calls, initial_state, append_ready_calls)


def _build_call_links(messages: DataFrame) -> DataFrame:
    """Locate the first and last call, first and last result, and first dependent per conversation and call ``id``."""
    calls_df = messages.select("conv", "at", posexplode("calls").alias("step", "made"))
    results_df = messages.where(isnotnull("answers"))
    references = [
        calls_df.select(
            "conv", "made.id", struct("at", "step", "made.name").alias("call")
        ),
        calls_df.select(
            "conv", explode("made.depends_on").alias("id"), col("at").alias("need")
        ),
        results_df.select(
            "conv", col("answers").alias("id"), col("at").alias("result")
        ),
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        references,
    )
    min_aggs = [F.min(name).alias(name) for name in ("call", "result", "need")]
    return union_df.groupBy("conv", "id").agg(
        *min_aggs, *[F.max(n).alias(f"last_{n}") for n in ("call", "result")]
    )


def _validate_call_links(links: DataFrame) -> DataFrame:
    call = col("call")
    result = col("result")
    needed_at = col("need")
    problems = _matching_condition_names(
        unmet_dependency=needed_at.isNotNull()
        & (call.isNull() | (call["at"] > needed_at)),
        reused_id=call != col("last_call"),
        unanswered_call=call.isNotNull() & result.isNull(),
        orphan_result=result.isNotNull() & call.isNull(),
        repeated_result=result != col("last_result"),
    )
    df = links.select(
        "conv",
        coalesce(call["at"], result, needed_at).alias("anchor"),
        problems.alias("problems"),
    )
    return df.where(size("problems") > 0)


def _serialize_messages(
    messages: DataFrame, links: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Validate each message and serialize it to ``json``, with ``anchor`` and ``step`` as the output sort keys."""
    result_links = links.select(
        "conv", col("id").alias("answers"), col("result").alias("at"), "call"
    )
    results_df = messages.where(isnotnull("answers"))
    joined_df = results_df.join(
        result_links.hint("shuffle_hash"), ["conv", "answers", "at"], "left"
    )
    all_messages = joined_df.unionByName(
        messages.where(isnull("answers")), allowMissingColumns=True
    )

    def canonicalize_call(call: Column) -> Column:
        arguments = coalesce(
            try_parse_json(call["arguments"]), call["arguments"].cast("variant")
        )
        dependencies = when(
            size(call["depends_on"]) > 0, array_sort(array_distinct(call["depends_on"]))
        )
        fields = {
            "arguments": arguments,
            "depends_on": dependencies,
            "id": call["id"],
            "name": call["name"],
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def has_invalid_arguments(call: Column) -> Column:
        schema_violations = [
            when(
                call["name"] == name,
                ~matches_json_schema(call["arguments"], {"type": "object", **schema}),
            )
            for name, schema in tools.items()
        ]
        return call["arguments"].isNull() | coalesce(*schema_violations, lit(False))

    problems = _matching_condition_names(
        unknown_role=isnull("role") | ~col("role").isin(*ROLES),
        unknown_tool=exists(
            "calls",
            lambda call: call["name"].isNull() | ~call["name"].isin(list(tools)),
        ),
        invalid_arguments=exists("calls", has_invalid_arguments),
        cyclic_calls=col("has_cycle"),
        orphan_result=(col("role") == "tool") & isnull("answers"),
    )
    message = struct(
        col("text").alias("content"),
        "call.name",
        "role",
        col("answers").alias("tool_call_id"),
        when(size("calls") > 0, col("calls")).alias("tool_calls"),
    )
    return all_messages.withColumn(
        "calls", transform("calls", canonicalize_call)
    ).select(
        "conv",
        coalesce("call.at", "at").alias("anchor"),
        coalesce("call.step", lit(-1)).alias("step"),
        size("calls").alias("n_calls"),
        problems.alias("problems"),
        to_json(message, {"ignoreNullFields": "true"}).alias("json"),
    )


def _matching_condition_names(**conditions: Column) -> Column:
    """Return an array with the names of the ``conditions`` that are true."""
    return array_compact(
        array(*[when(condition, lit(name)) for name, condition in conditions.items()])
    )
