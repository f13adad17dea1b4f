"""Strict JSON parsing, canonical serialization, and JSON Schema validation."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from itertools import accumulate
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# JSON Schema bound keywords, mapped to the type they apply to and the comparison for the value or its length.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
# Keywords that hold subschemas: a list applied to the value itself, a mapping by name, or one for child values.
_COMPOSITION_KEYWORDS = ("allOf", "anyOf", "oneOf")
_NAMED_SUBSCHEMA_KEYWORDS = ("properties", "$defs", "definitions")
_SUBSCHEMA_KEYWORDS = ("items", "additionalProperties")
_KEYWORDS = {
    *_BOUND_KEYWORDS,
    *_COMPOSITION_KEYWORDS,
    *_NAMED_SUBSCHEMA_KEYWORDS,
    *_SUBSCHEMA_KEYWORDS,
    "$ref",
    "type",
    "enum",
    "const",
    "pattern",
    "required",
}
_ANNOTATIONS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "deprecated",
    "examples",
    "format",
}
_BRACKETS = {"[": 1, "{": 1, "]": -1, "}": -1}
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)
_WHITE_SPACE = re.compile(r"\s*")


def parse_json_object(text: str) -> dict[str, Any] | None:
    """Parse a JSON object, reading whole numbers as integers. Return None for any other input.

    Also return None if the object has no canonical form (NaN, infinities, lone surrogates) or is
    nested too deeply for Python's parser.
    """
    try:
        value = json.loads(text, parse_float=_parse_number)
        to_canonical_json(value).encode()
        return value if isinstance(value, dict) else None
    except (ValueError, RecursionError):
        return None


def find_value_end(text: str, start: int) -> int:
    """Return the end offset of the JSON value at ``start``, skipping whitespace, or ``start`` if there is none."""
    try:
        return json.JSONDecoder().raw_decode(
            text, _WHITE_SPACE.match(text, start).end()
        )[1]
    except (ValueError, RecursionError):
        return start


def nesting_depth(text: str) -> int:
    """Return the maximum bracket nesting depth of JSON text, even if it cannot be parsed."""
    return max(
        accumulate(
            _BRACKETS.get(token, 0) for token in _STRING_OR_BRACKET.findall(text)
        ),
        default=0,
    )


def to_canonical_json(value: Any) -> str:
    """Serialize a value as canonical JSON, with sorted keys, no whitespace, and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema(schema: Schema, root: Schema | None = None) -> None:
    """Reject a schema that would break :func:`iter_schema_violations` or has keywords it would silently ignore."""
    if isinstance(schema, bool):
        return
    root = root or schema
    unknown = schema.keys() - _KEYWORDS - _ANNOTATIONS
    if unknown:
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    if not _TYPES.keys() >= set(_schema_types(schema)):
        raise ValueError(f"unknown type in a schema: {schema['type']}")
    _check_ref_cycles(schema, root, ())
    subschemas = [
        schema[keyword] for keyword in _SUBSCHEMA_KEYWORDS if keyword in schema
    ]
    subschemas += [
        subschema
        for keyword in _NAMED_SUBSCHEMA_KEYWORDS
        for subschema in schema.get(keyword, {}).values()
    ]
    for subschema in (*subschemas, *_options(schema)):
        check_schema(subschema, root)


def iter_schema_violations(
    value: Any, schema: Schema, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Yield each JSON Schema violation as ``path: keyword``. References are resolved against ``root``."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}: not allowed",)
        return
    root = root or schema
    if "$ref" in schema:
        yield from iter_schema_violations(
            value, _resolve_ref(schema["$ref"], root), path, root
        )
    for subschema in schema.get("allOf", ()):
        yield from iter_schema_violations(value, subschema, path, root)
    if not any(type(value) in _TYPES[json_type] for json_type in _schema_types(schema)):
        yield f"{path}: type"
    if "enum" in schema and not any(
        _json_equal(value, allowed) for allowed in schema["enum"]
    ):
        yield f"{path}: enum"
    if "const" in schema and not _json_equal(value, schema["const"]):
        yield f"{path}: const"
    for keyword, max_matches in (("anyOf", math.inf), ("oneOf", 1)):
        n_matches = sum(
            not any(iter_schema_violations(value, option, path, root))
            for option in schema.get(keyword, ())
        )
        if keyword in schema and not 1 <= n_matches <= max_matches:
            yield f"{path}: {keyword}"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield f"{path}: pattern"
    for keyword, (json_type, compare) in _BOUND_KEYWORDS.items():
        applies = keyword in schema and type(value) in _TYPES[json_type]
        if applies and not compare(
            value if json_type == "number" else len(value), schema[keyword]
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]", root
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(
                value[name], subschema, f"{path}.{name}", root
            )


def _json_equal(value: Any, constant: Any) -> bool:
    """Return whether a parsed value equals a schema constant. As in JSON, 1 equals 1.0 but not true."""
    return to_canonical_json(value) == to_canonical_json(
        json.loads(to_canonical_json(constant), parse_float=_parse_number)
    )


def _schema_types(schema: Mapping[str, Any]) -> list[str]:
    json_types = schema.get("type", _TYPES)
    return [json_types] if isinstance(json_types, str) else list(json_types)


def _options(schema: Mapping[str, Any]) -> list[Schema]:
    return [
        option
        for keyword in _COMPOSITION_KEYWORDS
        for option in schema.get(keyword, ())
    ]


def _resolve_ref(reference: str, root: Mapping[str, Any]) -> Schema:
    """Resolve a reference to the root schema or one of its definitions. Remote references are never fetched."""
    match reference.split("/"):
        case ["#"]:
            return root
        case [
            "#",
            keyword,
            name,
        ] if keyword in _NAMED_SUBSCHEMA_KEYWORDS and name in root.get(keyword, ()):
            return root[keyword][name]
    raise ValueError(f"the schema does not define {reference}")


def _check_ref_cycles(
    schema: Schema, root: Mapping[str, Any], visited_refs: tuple[str, ...]
) -> None:
    """Reject reference cycles that do not descend into a child value, since validation would never terminate."""
    if isinstance(schema, bool):
        return
    if (reference := schema.get("$ref")) is not None:
        if reference in visited_refs:
            raise ValueError(f"{reference} is defined by itself")
        _check_ref_cycles(
            _resolve_ref(reference, root), root, (*visited_refs, reference)
        )
    for option in _options(schema):
        _check_ref_cycles(option, root, visited_refs)


def _parse_number(digits: str) -> int | float:
    """Parse a JSON number, preserving the full precision of whole numbers in any notation."""
    number = float(digits)
    return round(Decimal(digits) if number else 0) if number.is_integer() else number
