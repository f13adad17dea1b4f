"""Link tool calls in chat logs to their results and serialize conversations as canonical JSON.

A message is a row of ``conv_id``, ``turn``, ``role`` and ``text``. Assistant text may contain calls:

    <tool_call>{"id": "c2", "name": "fetch", "arguments": {"page": 3}, "depends_on": ["c1"]}</tool_call>

and the text of a ``tool`` message is a result: ``{"tool_call_id": "c2", "content": ...}``.

Results are logged in arrival order, so they are joined to their calls by id and moved directly after
them. Calls within a message are sorted topologically. A call that depends on one in a later message is
deferred until all of its dependencies have appeared. No step or field is dropped: validation errors are
listed in each step's ``problems``.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fishladder.functions.numbers import int_div
from fishladder.llm.batches import make_text_udf
from fishladder.llm.documents import digest, nulls_last
from fishladder.llm.json_values import (
    to_canonical_json,
    check_schema,
    find_value_end,
    nesting_depth,
    parse_json_object,
    iter_schema_violations,
)
from fishladder.operators.blocks import with_row_numbers, with_running_totals
from fishladder.operators.skew import broadcast_if_small, lookup
from fishladder.scratch import Workspace, spool

ToolSchemas = Mapping[str, Mapping[str, Any]]

MAX_STEPS_PER_RECORD = 1000
# Steps nested deeper than this are still linked and written, but are not validated, and many parsers reject them.
MAX_DEPTH = 100

_CALL_START = "<tool_call>"
_CALL_END = "</tool_call>"
_RESULT_ID_PATTERN = re.compile(r'"tool_call_id"\s*:\s*"([^"\\]*)"')
_STEPS_SCHEMA = "array<struct<kind string, call_id string, needs array<string>, problems array<string>, json string>>"
_COLUMNS = ("conv_id", "place", "kind", "call_id", "problems", "json")


def link_tool_calls(messages: DataFrame, tool_schemas: ToolSchemas) -> DataFrame:
    """Link calls to results, returning one row per step, whose ``kind`` is ``message``, ``call`` or ``result``.

    Sorting a ``conv_id`` by ``place`` gives the linked order, and ``json`` is the step in canonical form.
    ``problems`` may contain ``malformed``, ``unknown_tool``, ``invalid_arguments`` with the path,
    ``too_deep``, ``dependency_cycle``, ``unmet_dependency`` (on an unknown call id), ``unanswered``,
    ``orphan``, and ``duplicate_id`` for every call or result after the first with the same id. Calls in
    a dependency cycle across messages keep their original position.

    Rows with a null ``conv_id`` form one conversation. Null turns sort last, and ties within a turn are
    broken by a hash. A null role or text becomes JSON null. Duplicate rows produce duplicate steps, except
    that rows containing calls or results are deduplicated. Texts may have any length, other columns are
    ignored, and empty input produces empty output.

    Args:
        tool_schemas: The JSON Schema of each tool's arguments, keyed by tool name.
    """
    for schema in tool_schemas.values():
        check_schema(schema)
    keyed_df = _with_message_order(messages)
    plain_messages_df = keyed_df.where(~_has_tool_call_or_result()).select(
        "conv_id",
        _step_sort_key(F.lit(0)),
        F.lit("message").alias("kind"),
        F.lit(None).cast("string").alias("call_id"),
        F.array().cast("array<string>").alias("problems"),
        _message_json().alias("json"),
    )
    with Workspace(messages.sparkSession, "tool-calls") as workspace:
        steps_df = workspace.spool(
            _parse_tool_steps(
                keyed_df.where(_has_tool_call_or_result()).distinct(), tool_schemas
            )
        )
        return plain_messages_df.unionByName(
            spool(
                _link_results_to_calls(steps_df, workspace).select(*_COLUMNS),
                "linked-calls",
            )
        )


def format_conversations(
    messages: DataFrame,
    tool_schemas: ToolSchemas,
    max_steps: int = MAX_STEPS_PER_RECORD,
) -> DataFrame:
    """Serialize each conversation as canonical ``json``, with steps ordered as in :func:`link_tool_calls`.

    Rows are deduplicated. A conversation with more than ``max_steps`` steps is split across rows with a
    zero-based ``part`` number. A part that would end with a call also includes its result. The other
    columns are ``conv_id``, ``n_steps``, ``n_calls`` and the distinct ``problems``.
    """
    steps_df = link_tool_calls(messages, tool_schemas).withColumn(
        "conversation", F.struct("conv_id")
    )
    oversized_df = (
        steps_df.groupBy("conversation")
        .count()
        .where(F.col("count") > max_steps)
        .drop("count")
    )
    long_ids_df = broadcast_if_small(spool(oversized_df, "long-conversations"))
    parts_df = steps_df.join(long_ids_df, "conversation", "left_anti").withColumn(
        "part", F.lit(0).cast("long")
    )
    if not long_ids_df.isEmpty():
        parts_df = parts_df.unionByName(
            _split_long_conversations(
                steps_df.join(long_ids_df, "conversation", "left_semi"), max_steps
            )
        )

    steps_col = F.col("steps")
    return (
        parts_df.groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("place", "kind", "problems", "json"))
            ).alias("steps")
        )
        .select(
            "conv_id",
            "part",
            F.size(steps_col).alias("n_steps"),
            F.size(F.filter(steps_col.kind, lambda kind: kind == "call")).alias(
                "n_calls"
            ),
            F.sort_array(F.array_distinct(F.flatten(steps_col.problems))).alias(
                "problems"
            ),
            F.concat(
                F.lit('{"messages":['), F.array_join(steps_col.json, ","), F.lit("]}")
            ).alias("json"),
        )
    )


def topological_order(dependencies: Sequence[set[int]]) -> list[int]:
    """Sort calls with Kahn's algorithm, lowest ready index first. Calls in or downstream of a cycle are omitted."""
    in_degrees = [len(call_deps) for call_deps in dependencies]
    dependents: list[list[int]] = [[] for _ in dependencies]
    for call, call_deps in enumerate(dependencies):
        for dependency in call_deps:
            dependents[dependency].append(call)
    ready = [call for call, in_degree in enumerate(in_degrees) if not in_degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for call in dependents[order[-1]]:
            in_degrees[call] -= 1
            if not in_degrees[call]:
                heapq.heappush(ready, call)
    return order


def _with_message_order(messages: DataFrame) -> DataFrame:
    tiebreaker = F.xxhash64("role", F.isnull("role"), "text").alias("tie")
    return messages.select(
        "conv_id", nulls_last("turn").alias("turn"), tiebreaker, "role", "text"
    )


def _step_sort_key(step_index: Column) -> Column:
    """Build the ``place`` sort key. ``behind`` is an offset after a step: odd for results, even for deferred calls."""
    return F.struct(
        "turn", "tie", step_index.alias("step"), F.lit(0).alias("behind")
    ).alias("place")


def _has_tool_call_or_result() -> Column:
    has_call = (F.col("role") == "assistant") & F.col("text").contains(_CALL_START)
    return F.coalesce(has_call | (F.col("role") == "tool"), F.lit(False))


def _message_json() -> Column:
    def serialize_messages(roles: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(roles.to_pylist(), texts.to_pylist(), strict=True)
        return pa.array(
            [
                to_canonical_json({"role": role, "content": text})
                for role, text in pairs
            ],
            pa.string(),
        )

    return F.arrow_udf(serialize_messages, "string")("role", "text")


def _parse_tool_steps(messages: DataFrame, tool_schemas: ToolSchemas) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_STEPS_SCHEMA))

    def parse(roles: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(roles.to_pylist(), texts.to_pylist(), strict=True)
        steps = [
            (
                _parse_tool_result(text)
                if role == "tool"
                else _parse_assistant_message(text, tool_schemas)
            )
            for role, text in pairs
        ]
        return pa.array(steps, arrow_type)

    parsed_df = messages.select(
        "*",
        F.posexplode_outer(make_text_udf(parse, _STEPS_SCHEMA)("role", "text")).alias(
            "number", "step"
        ),
    )
    return parsed_df.select(
        "conv_id",
        F.struct("conv_id").alias("conversation"),
        _step_sort_key(F.col("number")),
        "step.*",
    )


def _parse_tool_result(text: str) -> list[tuple]:
    result = parse_json_object(text) or {}
    call_id = result.get("tool_call_id")
    problems = ["too_deep"] * (nesting_depth(text) > MAX_DEPTH)
    if isinstance(call_id, str) and result.get("role", "tool") == "tool":
        return [
            (
                "result",
                call_id,
                [],
                problems,
                to_canonical_json({"role": "tool"} | result),
            )
        ]
    id_match = _RESULT_ID_PATTERN.search(text)
    return [
        (
            "result",
            id_match and id_match[1],
            [],
            problems or ["malformed"],
            to_canonical_json({"role": "tool", "content": text}),
        )
    ]


def _split_at_calls(text: str) -> Iterator[str]:
    """Yield alternating plain text and call payloads. A call ends at the first end tag after its JSON, or at end of text."""
    position = 0
    while (start := text.find(_CALL_START, position)) >= 0:
        yield text[position:start]
        start += len(_CALL_START)
        stop = text.find(_CALL_END, find_value_end(text, start))
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        position = stop + len(_CALL_END)
    yield text[position:]


def _parse_assistant_message(text: str, tool_schemas: ToolSchemas) -> list[tuple]:
    """Parse an assistant message into steps: any text outside the calls, then the calls in topological order."""
    segments = list(_split_at_calls(text))
    content = "".join(segments[::2]).strip()
    raw_calls = segments[1::2]
    steps = (
        [
            (
                "message",
                None,
                [],
                [],
                to_canonical_json({"role": "assistant", "content": content}),
            )
        ]
        if content
        else []
    )

    calls = [_parse_call(raw_call) for raw_call in raw_calls]
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls))) if call
    }
    dependencies = [set(call["depends_on"]) if call else set() for call in calls]
    order = topological_order(
        [
            {index_by_id[dep_id] for dep_id in dep_ids if dep_id in index_by_id}
            for dep_ids in dependencies
        ]
    )
    blocked = set(range(len(calls))).difference(order)
    for index in [*order, *sorted(blocked)]:
        call = calls[index]
        call_json = to_canonical_json(
            {"role": "assistant", "tool_call": call or raw_calls[index]}
        )
        if call is None:
            steps.append(("call", None, [], ["malformed"], call_json))
            continue
        if nesting_depth(call_json) > MAX_DEPTH:
            problems = ["too_deep"]
        else:
            violations = iter_schema_violations(
                call["arguments"], tool_schemas.get(call["name"], True)
            )
            problems = [f"invalid_arguments {violation}" for violation in violations]
        problems += ["unknown_tool"] * (call["name"] not in tool_schemas) + [
            "dependency_cycle"
        ] * (index in blocked)
        steps.append(("call", call["id"], call["depends_on"], problems, call_json))
    return steps


def _parse_call(raw_call: str) -> dict[str, Any] | None:
    """Parse a call, normalizing its four standard fields and keeping any others. Return None if it is malformed.

    Arguments may be given under ``parameters``, or as a JSON-encoded string.
    """
    payload = parse_json_object(raw_call) or {}
    call_id = payload.get("id")
    name = payload.get("name")
    arguments = (
        payload["arguments"]
        if "arguments" in payload
        else payload.pop("parameters", {})
    )
    depends_on = payload.get("depends_on") or []
    if isinstance(arguments, str):
        arguments = parse_json_object(arguments)
    if not isinstance(arguments, dict) or not isinstance(depends_on, list):
        return None
    if not all(isinstance(value, str) for value in (call_id, name, *depends_on)):
        return None
    return payload | {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": sorted(set(depends_on)),
    }


def _link_results_to_calls(steps_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Move each result directly after its call and flag cross-message problems.

    Only the first call and the first result for each id are joined, which avoids hot join keys.
    """

    def get_first_positions(kind: str) -> DataFrame:
        with_id_df = steps_df.where((F.col("kind") == kind) & F.isnotnull("call_id"))
        return with_id_df.groupBy(*call_key).agg(F.min("place").alias(f"{kind}_place"))

    call_key = ["conversation", "call_id"]
    step_key = ["conversation", "place"]
    links_df = workspace.spool(
        get_first_positions("call").join(
            get_first_positions("result").hint("shuffle_hash"), call_key, "full"
        )
    )
    linked_position = F.explode(F.array_compact(F.array("call_place", "result_place")))
    step_links_df = links_df.withColumn("place", linked_position).drop("call_id")

    hashed_id = digest(F.struct(*call_key)).alias("needed")
    deps_df = steps_df.withColumn("call_id", F.explode("needs")).select(
        *step_key, hashed_id
    )
    calls_df = links_df.where(F.isnotnull("call_place")).select(hashed_id, "call_place")
    resolved_deps_df = workspace.spool(
        lookup(deps_df, calls_df, ["needed"], ["place"]).drop("needed")
    )
    resolved_counts_df = resolved_deps_df.groupBy(*step_key).agg(
        F.count("*").alias("n_met")
    )

    has_call = F.isnotnull("call_place")
    has_result = F.isnotnull("result_place")
    problem_conditions = {
        "duplicate_id": F.isnotnull("call_id") & ~has_call & ~has_result,
        "unanswered": has_call & ~has_result,
        "orphan": has_result & ~has_call,
        "unmet_dependency": F.coalesce("n_met", F.lit(0)) < F.size("needs"),
    }
    is_linked_result = (F.col("kind") == "result") & has_call
    joined_df = steps_df.join(step_links_df, step_key, "left").join(
        resolved_counts_df, step_key, "left"
    )
    positioned_df = joined_df.withColumn(
        "place", F.when(is_linked_result, F.col("call_place")).otherwise(F.col("place"))
    )

    is_forward_dep = F.expr(
        "(place.turn, place.tie) < (call_place.turn, call_place.tie)"
    )
    if not resolved_deps_df.where(is_forward_dep).isEmpty():
        positioned_df = positioned_df.join(
            _find_deferred_calls(resolved_deps_df, is_forward_dep, workspace),
            step_key,
            "left",
        )
        positioned_df = positioned_df.withColumn(
            "place", F.coalesce("new_place", "place")
        )
        problem_conditions["dependency_cycle"] = F.col("is_stuck") & ~is_linked_result
    link_problems = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in problem_conditions.items())
        )
    )
    final_position = F.col("place").withField(
        "behind", F.col("place.behind") + is_linked_result.cast("int")
    )
    return positioned_df.withColumns(
        {"problems": F.array_union("problems", link_problems), "place": final_position}
    )


def _find_deferred_calls(
    deps_df: DataFrame, is_forward_dep: Column, workspace: Workspace
) -> DataFrame:
    """Return the calls, keyed by ``place``, that move to a ``new_place`` after a later call or are blocked by a cycle.

    Turns are grouped into ranges (``tangle``) throughout which some forward dependency is pending. Each range
    can be ordered independently, so a task receives only its dependency edges, not texts or whole conversations.
    """
    turn_key = ["conversation", "turn"]
    edges_df = deps_df.withColumns(
        {"turn": F.col("place.turn"), "change": is_forward_dep.cast("int")}
    )
    end_events_df = deps_df.where(is_forward_dep).select(
        "conversation", "call_place.turn", F.lit(-1)
    )
    deltas_df = workspace.spool(
        edges_df.select(*turn_key, "change")
        .union(end_events_df)
        .groupBy(*turn_key)
        .agg(F.sum("change").alias("change"))
    )
    pending_counts_df = workspace.spool(
        with_running_totals(
            deltas_df, turn_key[:1], "turn", {"n_waiting": F.col("change")}
        )
    )
    turn_ranges_df = with_running_totals(
        pending_counts_df,
        turn_key[:1],
        "turn",
        {"tangle": F.expr("int(n_waiting = change)")},
    )
    position_type = deps_df.schema["place"].dataType.simpleString()
    output_schema = f"conversation {deps_df.schema['conversation'].dataType.simpleString()}, place {position_type}, new_place {position_type}"
    grouped_edges = edges_df.join(
        turn_ranges_df.select(*turn_key, "tangle"), turn_key
    ).groupBy("conversation", "tangle")
    return grouped_edges.applyInArrow(
        _reorder_dependent_calls, output_schema
    ).withColumn("is_stuck", F.isnull("new_place"))


def _reorder_dependent_calls(edges: pa.Table) -> pa.Table:
    position_type = edges["place"].type
    endpoints = [
        [tuple(position.values()) for position in edges[name].to_pylist()]
        for name in ("place", "call_place")
    ]
    positions = sorted({*endpoints[0], *endpoints[1]})
    index_by_position = {position: index for index, position in enumerate(positions)}
    dependencies: list[set[int]] = [set() for _ in positions]
    for call, dependency in zip(*endpoints, strict=True):
        dependencies[index_by_position[call]].add(index_by_position[dependency])

    position_updates = dict.fromkeys(positions)
    max_index = -1
    for rank, call in enumerate(topological_order(dependencies)):
        if call > max_index:
            max_index = call
            del position_updates[positions[call]]
        else:
            position_updates[positions[call]] = (*positions[max_index][:-1], 2 * rank)
    old_positions, new_positions = (
        pa.array(list(column), position_type)
        for column in (position_updates, position_updates.values())
    )
    return pa.table(
        {
            "conversation": edges["conversation"][: len(position_updates)],
            "place": old_positions,
            "new_place": new_positions,
        }
    )


def _split_long_conversations(steps_df: DataFrame, max_steps: int) -> DataFrame:
    """Assign a ``part`` number to the steps of conversations that are too long for a single task."""
    numbered_df = with_row_numbers(
        steps_df.distinct(),
        ["conversation", "place"],
        lambda df: spool(df, "long-steps"),
    )
    offsets_df = spool(
        numbered_df.groupBy("conversation").agg(F.min("row_no").alias("start")),
        "long-starts",
    )
    part = int_div(
        F.col("row_no") - F.col("start") - F.col("place.behind") % 2, max_steps
    ).alias("part")
    return lookup(numbered_df, offsets_df, ["conversation"], ["row_no"]).select(
        *steps_df.columns, part
    )
