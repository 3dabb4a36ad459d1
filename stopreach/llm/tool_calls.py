"""Convert chat logs to training records in which every tool call is validated and directly followed by its result.

Turns are parsed independently (see ``chat_turns``). Calls, results and references to results are then hash-joined on
conversation and call id, regardless of their position in the log. No step needs a whole conversation in one task.
"""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.llm.chat_turns import Event, parse_turn
from stopreach.llm.documents import join_staged
from stopreach.llm.json_schema import check_schema
from stopreach.llm.tasks import map_chunks
from stopreach.operators.ordered import prepare_ordered_rows
from stopreach.sources.scratch import stage

RECORD_BYTES = 1 << 20

# Represent the nullable ``conv_id`` as two non-null key columns.
_CONVERSATION_KEYS = ["unnamed", "conversation"]
_TURN_KEYS = [*_CONVERSATION_KEYS, "turn", "tie"]
_EVENT_ORDER = ["turn", "tie", "wave", "slot"]
_EVENT_TYPES = {
    "kind": "string",
    "body": "string",
    "call_id": "string",
    "wave": "int64",
    "slot": "int64",
}
_MAX_TURN = 2**63 - 1


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], record_bytes: int = RECORD_BYTES
) -> DataFrame:
    """Build one row per conversation from ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tools`` maps each tool to the JSON Schema of its arguments. The output columns include ``json`` (the canonical
    form of ``{"messages": [...]}``), ``n_messages``, ``n_calls``, the sorted ``problems``, and ``valid`` (true if there
    are no problems). A conversation larger than ``record_bytes`` is split across rows with increasing ``part``, without
    separating a call from its result.

    In addition to per-turn errors, ``problems`` reports ``unanswered_call``, ``repeated_call_id``, ``repeated_result``
    (the first result is kept), ``result_without_call`` (the result is dropped) and ``use_before_call``.

    Input rows are deduplicated. Turns with the same number are ordered by a hash of their role and text, and null turn
    numbers sort last. Rows with a null ``conv_id`` form one conversation. Null text is treated as empty, a null role
    is reported as ``unknown_role``, extra columns are ignored, and empty input produces no rows.
    """
    for schema in tools.values():
        check_schema(schema)
    events = stage(_parse_events(turns, dict(tools)))
    turn_entries = events.where("kind IN ('message', 'call', 'problem')").select(
        *_CONVERSATION_KEYS, *_EVENT_ORDER, "kind", "body"
    )
    entries = turn_entries.unionByName(stage(_link_tool_results(events)))
    entries = join_staged(
        entries, _assign_overflow_parts(entries, record_bytes), _TURN_KEYS, "left"
    ).fillna(0, ["part"])
    records = entries.groupBy(*_CONVERSATION_KEYS, "part").agg(
        F.sort_array(
            F.collect_set(_if_kind("message", F.struct(*_EVENT_ORDER, "body")))
        ).alias("messages"),
        F.size(F.collect_set(_if_kind("call", F.struct(*_EVENT_ORDER))))
        .cast("bigint")
        .alias("n_calls"),
        F.sort_array(F.collect_set(_if_kind("problem", F.col("body")))).alias(
            "problems"
        ),
    )
    return records.select(
        F.when(~F.col("unnamed"), F.col("conversation")).alias("conv_id"),
        "part",
        F.size("messages").cast("bigint").alias("n_messages"),
        "n_calls",
        "problems",
        (F.size("problems") == 0).alias("valid"),
        F.concat(
            F.lit('{"messages":['), F.array_join("messages.body", ","), F.lit("]}")
        ).alias("json"),
    )


def _parse_events(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    normalized = turns.selectExpr(
        "conv_id IS NULL AS unnamed",
        "coalesce(bigint(conv_id), 0) AS conversation",
        f"coalesce(bigint(turn), {_MAX_TURN}) AS turn",
        "role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    schema = "unnamed boolean, conversation bigint, turn bigint, tie bigint,"
    schema += " kind string, body string, call_id string, wave bigint, slot bigint"
    return map_chunks(
        normalized.withColumn("tie", F.xxhash64("role", "text")),
        partial(_read, tools=tools),
        schema,
    )


def _read(chunk: pa.RecordBatch, tools: Mapping[str, Mapping]) -> dict:
    turns = enumerate(zip(chunk["role"].to_pylist(), chunk["text"].to_pylist()))
    row_indices, events = zip(
        *[(i, event) for i, turn in turns for event in parse_turn(*turn, tools)]
    )
    columns = {
        name: pa.array(values, _EVENT_TYPES[name])
        for name, values in zip(Event._fields, zip(*events))
    }
    return {
        **{name: chunk[name].take(list(row_indices)) for name in _TURN_KEYS},
        **columns,
    }


def _link_tool_results(events: DataFrame) -> DataFrame:
    """Return each result as a message at its call's position, plus any cross-turn validation errors.

    Both sides are pre-aggregated to one row per call id, so a heavily reused id does not skew the join.
    """
    position = F.struct(*_EVENT_ORDER)
    join_keys = [*_CONVERSATION_KEYS, "call_id"]
    calls = events.where("kind IN ('call', 'use')").groupBy(join_keys)
    calls = calls.agg(
        F.min(_if_kind("call", position)).alias("called"),
        F.min(_if_kind("use", position)).alias("used"),
        F.max(_if_kind("call", position)).alias("last_called"),
    )
    results = events.where("kind = 'result'").groupBy(join_keys)
    first_result = F.min(F.struct(position.alias("place"), "body")).alias("result")
    results = results.agg(first_result, F.max(position).alias("last_result"))
    joined = calls.join(results.hint("shuffle_hash"), join_keys, "full")

    checks = {
        "unanswered_call": "called IS NOT NULL AND result IS NULL",
        "repeated_call_id": "last_called > called",
        "repeated_result": "last_result > result.place",
        "result_without_call": "called IS NULL AND result IS NOT NULL",
        "use_before_call": "used IS NOT NULL AND (called IS NULL OR (used.turn, used.tie) < (called.turn, called.tie))",
    }
    stack_rows = [
        f"'problem', if({condition}, '{problem} ' || call_id, NULL)"
        for problem, condition in checks.items()
    ]
    stack_rows.append("'message', if(called IS NULL, NULL, result.body)")
    stacked = joined.selectExpr(
        *_CONVERSATION_KEYS,
        "coalesce(called, result.place, used) AS place",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (kind, body)",
    )
    return stacked.where("body IS NOT NULL").select(
        *_CONVERSATION_KEYS, "place.*", "kind", "body"
    )


def _assign_overflow_parts(entries: DataFrame, record_bytes: int) -> DataFrame:
    """Assign a ``part`` to each turn beyond its conversation's first record. The sort carries sizes, not bodies."""
    size = (F.coalesce(F.octet_length("body"), F.lit(0)) + 1).alias("size")
    entry_sizes = entries.select(*_CONVERSATION_KEYS, *_EVENT_ORDER, size).distinct()
    turns = prepare_ordered_rows(
        entry_sizes.groupBy(_TURN_KEYS).agg(F.sum("size").alias("size")),
        _CONVERSATION_KEYS,
        ["turn", "tie"],
    )
    turn_offsets = turns.with_total_before("bytes_before", F.col("size")).frame()
    return turn_offsets.selectExpr(
        *_TURN_KEYS, f"bytes_before div {record_bytes} AS part"
    ).where("part > 0")


def _if_kind(kind: str, value: Column) -> Column:
    return F.when(F.col("kind") == kind, value)
