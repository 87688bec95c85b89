"""Pure-Python reference formatter for one conversation, with tools `any` and `add` (which requires an integer `n`)."""

import json
from decimal import Decimal
from functools import cache
from math import isinf

from xxhash import xxh64_intdigest

CALL_FIELDS = ("id", "name", "arguments", "depends_on")


def canonical(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Decimal):
        return (
            format(value.normalize(), "f" if -7 < value.adjusted() < 21 else "e")
            if value
            else "0"
        )
    return json.dumps(value, ensure_ascii=False)


def build_expected_parts(chat_log: list[tuple], items_per_record: int) -> list[tuple]:
    """Convert (turn, role, text, calls, call ID) messages to (part, n_parts, n_items, n_calls, problems, valid, json)."""
    units = _group_into_units(chat_log)
    parts = [
        units[start : start + items_per_record]
        for start in range(0, len(units), items_per_record)
    ]
    is_valid = not any(problems for _, problems in units)
    records = []
    for part_index, part in enumerate(parts):
        items = [item for unit_items, _ in part for item in unit_items]
        num_calls = sum(item["type"] == "tool_call" for item in items)
        problems = sorted(
            problem for _, unit_problems in part for problem in unit_problems
        )
        records.append(
            (
                part_index,
                len(parts),
                len(items),
                num_calls,
                problems,
                is_valid,
                canonical({"items": items}),
            )
        )
    return records


def _group_into_units(chat_log: list[tuple]) -> list[tuple[list[dict], list[str]]]:
    """Return ordered (items, problems) pairs, one per message, unlinked result, or tool call with its result."""
    messages = sorted(
        {_message_sort_key(message): message for message in chat_log}.items()
    )
    calls = {
        (*pos, call_index): call
        for pos, message in messages
        for call_index, call in enumerate(message[3] or [])
    }
    first_call_pos = {call[0]: pos for pos, call in reversed(calls.items()) if call[0]}
    results = {
        message[4]: (pos, message[2])
        for pos, message in reversed(messages)
        if message[4] in first_call_pos
    }
    dependencies = {
        pos: {
            first_call_pos[dep_id]
            for dep_id in call[3] or []
            if dep_id in first_call_pos
        }
        for pos, call in calls.items()
    }

    def get_ancestors(pos: tuple) -> set:
        visited = set(dependencies[pos])
        while (
            frontier := {parent for node in visited for parent in dependencies[node]}
            - visited
        ):
            visited |= frontier
        return visited

    @cache
    def get_depth(pos: tuple) -> int:
        return max((get_depth(parent) + 1 for parent in dependencies[pos]), default=0)

    units = {}
    for pos, (_, role, text, _, call_id) in messages:
        if role != "tool":
            units[(*pos, -1), 0, pos] = [
                {"type": "message", "role": role, "content": text}
            ], []
        elif results.get(call_id, [None])[0] != pos:
            units[(*pos, -1), 0, pos] = [
                _make_tool_result(call_id, text)
            ], _format_problems(call_id, unlinked_result=True)
    for pos, (call_id, name, text, depends_on) in calls.items():
        dep_ids = sorted(set(depends_on or []) - {None})
        is_first = first_call_pos.get(call_id) == pos
        is_cyclic = any(
            ancestor in get_ancestors(ancestor) for ancestor in get_ancestors(pos)
        )
        arguments, error_flags = _validate_tool_call(name, text)
        items = [
            {
                "type": "tool_call",
                "id": call_id,
                "name": name,
                "arguments": arguments,
                "depends_on": dep_ids,
            }
        ]
        items += (
            [_make_tool_result(call_id, results[call_id][1])]
            if is_first and call_id in results
            else []
        )
        sort_prefix = (
            (pos, 0) if is_cyclic else (max({pos} | get_ancestors(pos)), get_depth(pos))
        )
        units[*sort_prefix, pos] = items, _format_problems(
            call_id,
            **error_flags,
            duplicate_id=call_id and not is_first,
            missing_result=len(items) == 1 and (is_first or not call_id),
            cyclic_dependency=is_cyclic,
            unknown_dependency=set(dep_ids) - first_call_pos.keys(),
        )
    return [units[sort_key] for sort_key in sorted(units)]


def _message_sort_key(message: tuple) -> tuple:
    """Order by turn (nulls first), then by the signed hash of the text and the other fields as JSON without nulls."""

    def to_non_null_dict(names: tuple, values: tuple) -> dict:
        return {
            name: value
            for name, value in zip(names, values, strict=True)
            if value is not None
        }

    turn, role, text, calls, call_id = message
    calls = calls and [to_non_null_dict(CALL_FIELDS, call) for call in calls]
    fields_json = json.dumps(
        to_non_null_dict(
            ("role", "tool_calls", "tool_call_id"), (role, calls, call_id)
        ),
        separators=",:",
    )
    return (
        turn is not None,
        turn or 0,
        xxh64_intdigest(fields_json.encode(), xxh64_intdigest(text.encode(), 42))
        ^ 1 << 63,
    )


def _validate_tool_call(
    tool_name: str, arguments_json: str | None
) -> tuple[object, dict[str, bool]]:
    error_flags = {"unknown_tool": tool_name not in ("any", "add")}
    try:
        arguments = json.loads(
            arguments_json or "", parse_int=Decimal, parse_float=Decimal
        )
    except ValueError:
        return arguments_json, error_flags | {"malformed_arguments": True}
    number = arguments["n"] if isinstance(arguments.get("n"), Decimal) else None
    error_flags["oversized_number"] = number is not None and isinf(float(number))
    if tool_name == "add":
        error_flags["$.n: required"] = "n" not in arguments
        error_flags["$.n: type"] = "n" in arguments and (
            number is None or not float(number).is_integer()
        )
    return arguments, error_flags


def _make_tool_result(call_id: str | None, text: str) -> dict:
    return {"type": "tool_result", "call_id": call_id, "content": text}


def _format_problems(call_id: str | None, **error_flags) -> list[str]:
    return [
        f"{call_id} {name}" if call_id else name
        for name, is_set in error_flags.items()
        if is_set
    ]
