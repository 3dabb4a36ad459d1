"""Linking, ordering and checking of tool calls. All chat turns here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from stopreach.llm.json_schema import (
    to_canonical_json,
    check_schema,
    parse_json,
    find_violations,
)
from stopreach.llm.tool_calls import format_conversations

_TOOL_SCHEMAS = {
    "locate": {
        "type": "object",
        "properties": {"name": {"type": "string"}},
        "additionalProperties": False,
    },
    "weather": {
        "properties": {"city": {"type": "string"}, "days": {"maximum": 7}},
        "required": ["city"],
    },
}


def _make_tool_call(call_id: str, tool: str = "locate", **arguments) -> str:
    return f"<tool_call>{json.dumps({'name': tool, 'id': call_id, 'arguments': arguments})}</tool_call>"


def _make_tool_result(call_id: str, content: object = "done") -> tuple[str, str]:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def _make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return spark.createDataFrame(
        rows[::-1], "conv_id bigint, turn bigint, role string, text string"
    )


def test_calls_are_sorted_by_dependency_and_followed_by_results(spark):
    calls = (
        _make_tool_call("w", "weather", days=2.0, city={"$result": "l"})
        + _make_tool_call("l", name="Zoë")
        + _make_tool_call("m")
    )
    turns = [
        ("user", "Hi"),
        ("assistant", f"One moment. {calls}"),
        _make_tool_result("w", {"b": 1, "a": [1.5]}),
        ("user", "And?"),
    ]
    (record,) = format_conversations(
        _make_turns_df(
            spark, {1: [*turns, _make_tool_result("m"), _make_tool_result("l")]}
        ),
        _TOOL_SCHEMAS,
    ).collect()
    assert record[:-1] == (1, 0, 7, 3, [], True)
    assert record.json == (
        '{"messages":[{"content":"Hi","role":"user"},'
        '{"content":"One moment.","role":"assistant","tool_calls":['
        '{"arguments":{"name":"Zoë"},"id":"l","name":"locate"},{"arguments":{},"id":"m","name":"locate"}]},'
        '{"content":"done","role":"tool","tool_call_id":"l"},{"content":"done","role":"tool","tool_call_id":"m"},'
        '{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"city":{"$result":"l"},"days":2},"id":"w","name":"weather"}]},'
        '{"content":{"a":[1.5],"b":1},"role":"tool","tool_call_id":"w"},{"content":"And?","role":"user"}]}'
    )


def test_validation_errors_are_reported_per_conversation(spark):
    call_turn = ("assistant", _make_tool_call("a"))
    dependent_call = _make_tool_call("a", name={"$result": "b"})
    cases = [
        ([call_turn, _make_tool_result("a")], []),
        ([call_turn], ["unanswered_call a"]),
        ([_make_tool_result("a")], ["result_without_call a"]),
        (
            [call_turn, _make_tool_result("a"), _make_tool_result("a", "again")],
            ["repeated_result a"],
        ),
        ([call_turn, _make_tool_result("a"), call_turn], ["repeated_call_id a"]),
        (
            [("assistant", _make_tool_call("a", "fly")), _make_tool_result("a")],
            ["unknown_tool a"],
        ),
        (
            [("assistant", _make_tool_call("a", name=7)), _make_tool_result("a")],
            ["invalid_arguments a $.name: type"],
        ),
        (
            [
                ("assistant", dependent_call),
                ("assistant", _make_tool_call("b")),
                _make_tool_result("a"),
                _make_tool_result("b"),
            ],
            ["use_before_call b"],
        ),
        (
            [
                (
                    "assistant",
                    dependent_call + _make_tool_call("b", name={"$result": "a"}),
                ),
                _make_tool_result("a"),
                _make_tool_result("b"),
            ],
            ["circular_call a", "circular_call b"],
        ),
        (
            [("assistant", "<tool_call>{</tool_call><tool_call>"), ("tool", "[")],
            ["malformed_call", "malformed_result"],
        ),
        ([("user", _make_tool_call("a")), ("narrator", "")], ["unknown_role"]),
    ]
    records = format_conversations(
        _make_turns_df(spark, {n: turns for n, (turns, _) in enumerate(cases)}),
        _TOOL_SCHEMAS,
    ).collect()
    assert [record.problems for record in sorted(records)] == [
        problems for _, problems in cases
    ]
    assert all(
        to_canonical_json(parse_json(record.json)) == record.json for record in records
    )


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", None),
        (None, 1, None, "x"),
        (0, 1, "user", "y" * 10**6),
    ]
    turns_df = spark.createDataFrame(
        2 * rows, "conv_id bigint, turn bigint, role string, text string"
    )
    turns_df = turns_df.withColumns(
        dict.fromkeys(["kind", "body", "tie", "json"], F.lit(1))
    )
    records = {
        record.conv_id: record
        for record in format_conversations(turns_df, {}).collect()
    }
    contents = [
        message["content"] for message in json.loads(records[None].json)["messages"]
    ]
    assert (sorted(contents[:2]), contents[2:], records[None].problems) == (
        ["", "x"],
        ["last"],
        ["unknown_role"],
    )
    assert (len(records), records[0].n_messages, records[0].valid) == (2, 1, True)
    assert format_conversations(turns_df.where("turn < 0"), {}).collect() == []


def test_long_conversation_is_split_into_parts(spark, at_any_size):
    turns = [
        turn
        for n in range(100)
        for turn in (
            ("assistant", _make_tool_call(f"c{n}")),
            _make_tool_result(f"c{n}"),
        )
    ]
    (unsplit,) = format_conversations(
        _make_turns_df(spark, {1: turns}), _TOOL_SCHEMAS
    ).collect()
    parts = sorted(
        format_conversations(
            _make_turns_df(spark, {1: turns}), _TOOL_SCHEMAS, record_bytes=1000
        ).collect()
    )
    assert [
        message for part in parts for message in parse_json(part.json)["messages"]
    ] == parse_json(unsplit.json)["messages"]
    assert all(
        part.n_messages == 2 * part.n_calls and len(part.json) < 1200 for part in parts
    )


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"type": "integer"}, "3.0", "true"),
        ({"type": ["string", "null"], "minLength": 2, "pattern": "^a"}, "null", '"ba"'),
        ({"enum": [1, "a"]}, "1.0", "true"),
        ({"items": {"exclusiveMinimum": 0}, "maxItems": 2}, '[1, "x"]', "[0]"),
        ({"anyOf": [{"const": 1}, {"type": "array"}]}, "[]", "2"),
        (
            {"required": ["a"], "additionalProperties": {"type": "number"}},
            '{"a": 1}',
            '{"a": 1, "b": null}',
        ),
    ],
)
def test_schema_keywords(schema, good, bad):
    check_schema(schema)
    assert not list(find_violations(parse_json(good), schema)) and list(
        find_violations(parse_json(bad), schema)
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"a": 1, "a": 2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "[" * 200 + "]" * 200,
        "[" * 10**5,
    ],
)
def test_rejects_non_portable_json(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="uniqueItems"):
        check_schema({"properties": {"tags": {"uniqueItems": True}}})
