"""Parse a single chat turn into messages, tool calls and validation errors.

An assistant turn may contain any number of tool calls, each of the form::

    <tool_call>{"id": "c1", "name": "weather", "arguments": {"city": {"$result": "c0"}}}</tool_call>

``arguments`` is an object or a JSON string encoding one. ``{"$result": id}`` anywhere in it references the result of
another call. A turn with the role ``tool`` is ``{"tool_call_id": "c1", "content": ...}``, where the content may be
any JSON value.
"""

from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple

from stopreach.llm.json_schema import to_canonical_json, parse_json, find_violations

ROLES = ("system", "user", "assistant", "tool")

_OPEN, _CLOSE = "<tool_call>", "</tool_call>"


class Event(NamedTuple):
    """A parsed turn event: a ``message``, a ``call``, a ``use`` of a call's result, a ``result`` or a ``problem``.

    A turn's calls are grouped into waves, each depending only on the results of earlier waves. ``slot`` is 0 for the
    message that starts a wave, and numbers its calls from 1. ``body`` is the message JSON or the error description.
    """

    kind: str
    body: str | None = None
    call_id: str | None = None
    wave: int = 0
    slot: int = 0


class _Call(NamedTuple):
    id: str
    name: str
    arguments: dict


def parse_turn(
    role: str | None, text: str | None, tools: Mapping[str, Mapping]
) -> Iterator[Event]:
    """Parse a turn into events. ``tools`` maps each tool to its arguments' JSON Schema. Null text counts as empty."""
    if role not in ROLES:
        yield Event("problem", "unknown_role")
    if role == "tool":
        yield _parse_tool_result(text or "")
    elif role == "assistant":
        yield from _parse_assistant_turn(text or "", tools)
    else:
        yield Event("message", to_canonical_json({"role": role, "content": text or ""}))


def _parse_tool_result(text: str) -> Event:
    match _try_parse_json(text):
        case {"tool_call_id": str(call_id), "content": content}:
            return Event(
                "result",
                to_canonical_json(
                    {"role": "tool", "tool_call_id": call_id, "content": content}
                ),
                call_id,
            )
    return Event("problem", "malformed_result")


def _parse_assistant_turn(text: str, tools: Mapping[str, Mapping]) -> Iterator[Event]:
    content, *blocks = text.split(_OPEN)
    parts = [block.partition(_CLOSE) for block in blocks]
    calls = [
        call
        for body, close_tag, _ in parts
        if close_tag and (call := _parse_tool_call(body))
    ]
    if len(calls) < len(blocks):
        yield Event("problem", "malformed_call")
    if blocks:
        content = "".join([content, *(suffix for _, _, suffix in parts)]).strip()

    dependencies = [[] for _ in calls]
    for call, referenced_ids in zip(calls, dependencies):
        arguments = _mask_result_references(call.arguments, referenced_ids)
        if call.name not in tools:
            yield Event("problem", f"unknown_tool {call.id}")
        for violation in find_violations(arguments, tools.get(call.name, True)):
            yield Event("problem", f"invalid_arguments {call.id} {violation}")

    waves, blocked = _sort_calls_topologically(calls, dependencies)
    yield from (
        Event("problem", f"circular_call {calls[index].id}") for index in blocked
    )
    for wave, indices in enumerate(
        waves + [blocked] if blocked or not waves else waves
    ):
        call_fields = (
            {"tool_calls": [calls[index]._asdict() for index in indices]}
            if indices
            else {}
        )
        yield Event(
            "message",
            to_canonical_json(
                {"role": "assistant", "content": "" if wave else content, **call_fields}
            ),
            wave=wave,
        )
        for slot, index in enumerate(indices, 1):
            yield Event("call", None, calls[index].id, wave, slot)
            yield from (
                Event("use", None, call_id, wave, slot)
                for call_id in dependencies[index]
            )


def _sort_calls_topologically(
    calls: list[_Call], dependencies: list[list[str]]
) -> tuple[list[list[int]], list[int]]:
    """Return waves of call indices in topological order, and the indices of calls in or downstream of a cycle."""
    index_by_id = {call.id: i for i, call in reversed(list(enumerate(calls)))}
    graph = {
        i: [index_by_id[dep] for dep in deps if dep in index_by_id]
        for i, deps in enumerate(dependencies)
    }
    sorter, waves = TopologicalSorter(graph), []
    # After a CycleError, the sorter still returns every node that is not blocked by a cycle.
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        waves.append(ready)
        sorter.done(*ready)
    return waves, sorted(set(graph).difference(*waves))


def _parse_tool_call(text: str) -> _Call | None:
    match _try_parse_json(text):
        case {"id": str(call_id), "name": str(name), "arguments": arguments}:
            arguments = (
                _try_parse_json(arguments) if isinstance(arguments, str) else arguments
            )
            return (
                _Call(call_id, name, arguments) if isinstance(arguments, dict) else None
            )
    return None


def _mask_result_references(value: object, referenced_ids: list[str]) -> object:
    """Replace each ``$result`` reference with ``...`` and append its call ID to ``referenced_ids``."""
    match value:
        case {"$result": str(call_id)} if len(value) == 1:
            referenced_ids.append(call_id)
            return ...
        case dict():
            return {
                name: _mask_result_references(member, referenced_ids)
                for name, member in value.items()
            }
        case list():
            return [_mask_result_references(item, referenced_ids) for item in value]
    return value


def _try_parse_json(text: str) -> object:
    try:
        return parse_json(text)
    except ValueError:
        return None
