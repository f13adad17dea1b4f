"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fishladder.llm.json_values import (
    to_canonical_json,
    check_schema,
    parse_json_object,
    iter_schema_violations,
)
from fishladder.llm.tool_calls import (
    format_conversations,
    link_tool_calls,
    topological_order,
)
from fishladder.scratch import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows_of

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    }
}


def format_tool_call(call_id, *depends_on, name="add", arguments='{"n": 1}'):
    fields = f'"name": "{name}", "id": "{call_id}", "depends_on": {json.dumps(depends_on)}, "arguments": {arguments}'
    return f"<tool_call>{{{fields}}}</tool_call>"


def result(call_id, content=2):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def make_conversation(conv_id, *messages):
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def table(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        ),
        "place",
        "json",
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 4), max_size=2), min_size=5, max_size=5))
def test_topological_order_is_lexicographically_smallest(dependencies):
    orders = permutations(range(5))
    valid_orders = [
        order
        for order in orders
        if all(dependencies[node] <= set(order[:i]) for i, node in enumerate(order))
    ]
    actual = topological_order(dependencies)
    assert tuple(actual) == valid_orders[0] if valid_orders else len(actual) < 5


def test_equal_values_have_same_canonical_json():
    value = parse_json_object('{ "b": [1.0, 2.5, -0.0, 1e2], "a": "\\u00e9\\n" }')
    assert to_canonical_json(value) == '{"a":"é\\n","b":[1,2.5,0,100]}'
    assert to_canonical_json(
        parse_json_object('{"n": [1e16, 1e23]}')
    ) == to_canonical_json({"n": [10**16, 10**23]})


def test_parser_rejects_input_without_canonical_form():
    for text in [
        "",
        "[1]",
        '{"a": NaN}',
        '{"a": 1e999}',
        '{"a": "\\ud800"}',
        '{"a":' * 9999,
    ]:
        assert parse_json_object(text) is None


def test_schema_violations_include_json_path():
    properties = {
        "count": {"type": "integer", "maximum": 3},
        "unit": {"enum": ["m", 1]},
        "tags": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": ["string", "null"], "pattern": "^#"},
        },
        "when": {
            "anyOf": [
                {"type": "number", "exclusiveMinimum": 0},
                {"type": "string", "minLength": 4},
            ]
        },
    }
    schema = {
        "properties": properties,
        "required": ["count"],
        "additionalProperties": False,
    }
    assert not list(
        iter_schema_violations(
            {"count": 3, "unit": 1, "tags": ["#a", None], "when": 0.5}, schema
        )
    )
    assert list(iter_schema_violations({"count": True}, schema)) == ["$.count: type"]
    assert list(
        iter_schema_violations(
            {"unit": True, "tags": ["a", 1, "#"], "when": 0, "x": 1}, schema
        )
    ) == [
        "$.count: required",
        "$.tags: maxItems",
        "$.tags[0]: pattern",
        "$.tags[1]: type",
        "$.unit: enum",
        "$.when: anyOf",
        "$.x: not allowed",
    ]


def test_validation_supports_refs_and_schema_composition():
    leaf = {"allOf": [{"type": "integer"}, {"oneOf": [{"maximum": 5}, {"minimum": 3}]}]}
    properties = {
        "kind": {"const": "tree"},
        "leaf": {"$ref": "#/$defs/leaf"},
        "twigs": {"items": {"$ref": "#"}},
    }
    schema = {"$defs": {"leaf": leaf}, "properties": properties}
    check_schema(schema)
    assert not list(
        iter_schema_violations(
            {"kind": "tree", "twigs": [{"leaf": 1}, {"twigs": [{"leaf": 9}]}]}, schema
        )
    )
    assert list(
        iter_schema_violations(
            {"kind": "bush", "leaf": 0.5, "twigs": [{"leaf": 4}]}, schema
        )
    ) == [
        "$.kind: const",
        "$.leaf: type",
        "$.twigs[0].leaf: oneOf",
    ]


def test_integer_matches_equivalent_float_in_schema():
    schema = {"additionalProperties": {"enum": [0.5, 1.0]}}
    assert list(
        iter_schema_violations(
            parse_json_object('{"a": 1.0, "b": 1, "c": true}'), schema
        )
    ) == ["$.c: enum"]


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ({"items": {"type": "float"}}, "unknown type"),
        ({"properties": {"a": {"$ref": "#/$defs/lost"}}}, "does not define"),
        ({"$ref": "other.json"}, "does not define"),
        ({"$defs": {"a": {"anyOf": [{"$ref": "#/$defs/a"}]}}}, "defined by itself"),
    ],
)
def test_rejects_invalid_schema_before_reading_rows(schema, message):
    with pytest.raises(ValueError, match=message):
        check_schema(schema)


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    calls = (
        "One moment. "
        + format_tool_call("b", "a", arguments='"{\\"n\\": 2.0}"')
        + format_tool_call("a")
    )
    rows = make_conversation(
        1,
        ("user", "Add."),
        ("assistant", calls),
        result("b", 3),
        ("user", "Well?"),
        result("a"),
    )
    rows += make_conversation(2, ("assistant", format_tool_call("a")), result("a", 7))
    first, second = rows_of(format_conversations(table(spark, rows[::-1]), TOOLS))

    assert first[:5] == (1, 0, 7, 2, []) and second[:5] == (2, 0, 2, 1, [])
    assert first[5] == (
        '{"messages":[{"content":"Add.","role":"user"},{"content":"One moment.","role":"assistant"},'
        '{"role":"assistant","tool_call":{"arguments":{"n":1},"depends_on":[],"id":"a","name":"add"}},'
        '{"content":2,"role":"tool","tool_call_id":"a"},'
        '{"role":"assistant","tool_call":{"arguments":{"n":2},"depends_on":["a"],"id":"b","name":"add"}},'
        '{"content":3,"role":"tool","tool_call_id":"b"},{"content":"Well?","role":"user"}]}'
    )


def test_invalid_steps_are_retained_with_validation_errors(spark):
    rows = make_conversation(
        1,
        (
            "assistant",
            format_tool_call("a", "b")
            + format_tool_call("b", "a")
            + format_tool_call("c", arguments="{}"),
        ),
        *map(result, "abc"),
    )
    invalid_call = format_tool_call("a", "b", "lost", name="sum")
    rows += make_conversation(
        2,
        ("assistant", invalid_call),
        result("z"),
        ("assistant", format_tool_call("b", "a")),
        result("b"),
    )
    rows += make_conversation(
        3,
        ("assistant", format_tool_call("a")),
        ("assistant", format_tool_call("a")),
        result("a"),
        result("a", 3),
    )
    rows += make_conversation(
        4,
        ("assistant", '<tool_call>{"id": "a", "na'),
        ("tool", None),
        ("user", format_tool_call("quoted")),
    )
    steps = (
        link_tool_calls(table(spark, rows), TOOLS).orderBy("conv_id", "place").collect()
    )

    assert [
        (step.conv_id, step.kind, step.call_id, *step.problems) for step in steps
    ] == [
        (1, "call", "c", "invalid_arguments $.n: required"),
        (1, "result", "c"),
        (1, "call", "a", "dependency_cycle"),
        (1, "result", "a"),
        (1, "call", "b", "dependency_cycle"),
        (1, "result", "b"),
        (
            2,
            "call",
            "a",
            "unknown_tool",
            "unanswered",
            "unmet_dependency",
            "dependency_cycle",
        ),
        (2, "result", "z", "orphan"),
        (2, "call", "b", "dependency_cycle"),
        (2, "result", "b"),
        (3, "call", "a"),
        (3, "result", "a"),
        (3, "call", "a", "duplicate_id"),
        (3, "result", "a", "duplicate_id"),
        (4, "call", None, "malformed"),
        (4, "result", None, "malformed"),
        (4, "message", None),
    ]


def test_random_conversations_match_reference_implementation(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(60):
        ids = [f"c{i}" for i in range(rng.randint(1, 12))]
        dependencies = {
            call_id: set(rng.sample(ids[:i], min(i, rng.choice([0, 0, 1, 2]))))
            for i, call_id in enumerate(ids)
        }
        unassigned_ids, answered_ids, messages = (
            rng.sample(ids, len(ids)),
            rng.sample(ids, len(ids) * 3 // 4),
            [],
        )
        while unassigned_ids:
            messages += [
                [
                    unassigned_ids.pop()
                    for _ in range(min(len(unassigned_ids), rng.randint(0, 3)))
                ]
            ]
        turns = [
            (
                "assistant",
                "".join(
                    format_tool_call(call_id, *dependencies[call_id])
                    for call_id in message
                )
                or "Hm.",
            )
            for message in messages
        ]
        for call_id in answered_ids:
            turns.insert(rng.randint(0, len(turns)), result(call_id))
        rows += make_conversation(conv_id, *turns)

        emitted, queued = set(), []
        for message in messages:
            expected += [(conv_id, "message", None)] * (not message)
            while message:
                queued.append(
                    next(
                        call_id
                        for call_id in message
                        if dependencies[call_id].isdisjoint(message)
                    )
                )
                message.remove(queued[-1])
                while ready_id := next(
                    (
                        call_id
                        for call_id in queued
                        if call_id not in emitted and dependencies[call_id] <= emitted
                    ),
                    None,
                ):
                    emitted.add(ready_id)
                    call_and_result = [
                        (conv_id, "call", ready_id),
                        (conv_id, "result", ready_id),
                    ]
                    expected += (
                        call_and_result
                        if ready_id in answered_ids
                        else [(*call_and_result[0], "unanswered")]
                    )

    steps = (
        link_tool_calls(table(spark, rows), TOOLS).orderBy("conv_id", "place").collect()
    )
    assert [
        (step.conv_id, step.kind, step.call_id, *step.problems) for step in steps
    ] == expected


def test_preserves_all_fields_and_keeps_call_and_result_in_same_part(spark):
    call_payload = {
        "id": "a",
        "name": "add",
        "parameters": {"n": 1, "note": "</tool_call>"},
        "type": "function",
    }
    result_payload = {"tool_call_id": "a", "output": "overflow", "is_error": True}
    rows = make_conversation(
        1,
        ("user", "Add."),
        ("assistant", f"<tool_call>\n{json.dumps(call_payload)}\n</tool_call>"),
    )
    rows += [(1, 2, "tool", json.dumps(result_payload)), (1, 3, "user", "Thanks.")]
    first, second = rows_of(
        format_conversations(table(spark, rows), TOOLS, max_steps=2)
    )

    assert first[:5] == (1, 0, 3, 1, []) and second[:5] == (1, 1, 1, 0, [])
    _, call_message, result_message = json.loads(first[5])["messages"]
    assert (
        call_message["tool_call"]
        == {"arguments": call_payload.pop("parameters"), "depends_on": []}
        | call_payload
    )
    assert result_message == {"role": "tool"} | result_payload


def test_deeply_nested_steps_are_linked_and_flagged(spark):
    rows = []
    for depth in (150, 100_000):
        deep_call = format_tool_call(
            "a", arguments='{"n": ' + "[" * 150 + "]" * 150 + "}"
        )
        deep_result = (
            '{"content": ' + "[" * depth + "]" * depth + ', "tool_call_id": "a"}'
        )
        rows += make_conversation(
            depth, ("tool", deep_result), ("assistant", deep_call)
        )
    steps = (
        link_tool_calls(table(spark, rows), TOOLS).orderBy("conv_id", "place").collect()
    )
    expected = [("call", "a", ["too_deep"]), ("result", "a", ["too_deep"])]
    assert [(step.kind, step.call_id, step.problems) for step in steps] == expected * 2


def test_long_conversation_with_edge_case_rows_is_split_into_parts(spark):
    texts = [None, "", 'a "quote" \x1f 𝔘', "long " * 200_000, *map(str, range(20))]
    rows = make_conversation(
        None,
        *(("user", text) for text in texts),
        ("assistant", format_tool_call("a")),
        (None, "no role"),
    )
    rows += [
        (None, None, "user", "tie"),
        (None, None, "user", "tied"),
        (None, None, *result("a")),
    ]
    rows += make_conversation(1, ("user", "Hi"))
    records = rows_of(format_conversations(table(spark, rows * 2), TOOLS, max_steps=8))

    assert [record[:3] for record in records] == [
        (1, 0, 1),
        (None, 0, 8),
        (None, 1, 8),
        (None, 2, 8),
        (None, 3, 5),
    ]
    assert all(
        to_canonical_json(json.loads(record[5])) == record[5] and not record[4]
        for record in records
    )
    contents = [
        message.get("content")
        for record in records[1:]
        for message in json.loads(record[5])["messages"]
    ]
    assert contents[:-2] == [*texts, None, 2, "no role"] and set(contents[-2:]) == {
        "tie",
        "tied",
    }


def test_handles_empty_input_and_rejects_unsupported_schema(spark):
    assert format_conversations(table(spark, []), TOOLS).isEmpty()
    with pytest.raises(ValueError, match="multipleOf"):
        link_tool_calls(
            table(spark, []), {"add": {"properties": {"n": {"multipleOf": 2}}}}
        )
