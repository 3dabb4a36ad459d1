"""Strict JSON parsing, canonical serialisation and validation for the JSON Schema subset used by tool parameters."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

MAX_DEPTH = 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each limit keyword to (applicable JSON type, measure function, comparison operator).
_LIMITS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "exclusiveMinimum": ("number", operator.pos, operator.gt),
    "exclusiveMaximum": ("number", operator.pos, operator.lt),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json(text: str) -> object:
    """Parse JSON, converting whole numbers to integers and raising ``ValueError`` for non-portable input.

    Rejects duplicate keys, numbers outside the range of a double, lone surrogates and nesting beyond ``MAX_DEPTH``.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_parse_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        too_deep = _nesting_depth(value) > MAX_DEPTH
    except RecursionError:
        too_deep = True
    if too_deep:
        raise ValueError("The value is nested too deeply.")
    to_canonical_json(value).encode()
    return value


def to_canonical_json(value: object) -> str:
    """Serialise a parsed value to canonical JSON, with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that ``find_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _VALIDATION_KEYWORDS
        - _LIMITS.keys()
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"These schema keywords are not supported: {sorted(unsupported)}"
        )
    element_schemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    for subschema in [
        *element_schemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ]:
        check_schema(subschema)


def find_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation. ``...`` is a placeholder for an unknown value."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or value is ...:
        return
    yield from (
        f"{path}: {keyword}"
        for keyword in schema
        if not _satisfies_keyword(value, keyword, schema[keyword])
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        for name, member in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_violations(member, subschema, f"{path}.{name}")


def _satisfies_keyword(value: object, keyword: str, expected: object) -> bool:
    if keyword in _LIMITS:
        json_type, measure, compare = _LIMITS[keyword]
        return type(value) not in _TYPES[json_type] or compare(measure(value), expected)
    match keyword:
        case "type":
            return any(
                type(value) in _TYPES[name]
                for name in ([expected] if isinstance(expected, str) else expected)
            )
        case "const":
            return value == expected and isinstance(value, bool) == isinstance(
                expected, bool
            )
        case "enum":
            return any(
                _satisfies_keyword(value, "const", choice) for choice in expected
            )
        case "pattern":
            return not isinstance(value, str) or bool(re.search(expected, value))
        case "anyOf":
            return not all(
                any(find_violations(value, subschema)) for subschema in expected
            )
        case "required":
            return not isinstance(value, dict) or value.keys() >= set(expected)
    return True


def _parse_object(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("A member name is repeated.")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number.")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _nesting_depth(value: object) -> int:
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else None
    )
    return 0 if children is None else 1 + max(map(_nesting_depth, children), default=0)
