"""Chats with tool calls, written as canonical JSON messages in an order that can be replayed.

A call and its result carry the same identifier and are joined on it. A call may use the
results of others: its arguments name them as ``{"$result": "<call id>"}``. Calls are put
in topological order, level by level, so each comes after the results it uses. Arguments
are validated against the schema of their tool. Every message, call and result becomes one
row, so that a chat of any length is never gathered in one place.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.llm.scratch import Scratch

USED = r'\{\s*"\$result"\s*:\s*"([^"\\]+)"\s*\}'
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value) -> str:
    """One spelling for equal JSON values: sorted keys, no spaces, plain Unicode."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _refused(name: str):
    raise ValueError(name)


def parsed(body: str | None) -> tuple[object, str | None]:
    """The value of a JSON text, or the text itself and why it can't be written as canonical JSON."""
    try:
        value = json.loads(body or "", parse_constant=_refused)
    except RecursionError:
        return body, "arguments: nested too deeply"
    except ValueError:
        return body, "arguments: not JSON"
    try:
        canonical([[[[value]]]]).encode()  # the message adds some levels
    except RecursionError:
        return body, "arguments: nested too deeply"
    except UnicodeEncodeError:
        return body, "arguments: half a character"
    except ValueError:
        return body, "arguments: number out of range"
    return value, None


def fault(value, schema: dict, where: str = "arguments") -> str | None:
    """The first departure from a schema with type, enum, properties, required, additionalProperties and items."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None  # known only when the other call has run
    kinds = schema.get("type")
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if strange := [k for k in kinds or [] if k not in TYPES]:
        return f"{where}: the schema has the unknown type {strange[0]}"
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return f"{where}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where}: not an allowed value"
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{where}: {name} is missing"
        for name in sorted(value):
            if name not in properties and schema.get("additionalProperties", True) is False:
                return f"{where}: {name} is unknown"
            if name in properties and (found := fault(value[name], properties[name], f"{where}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((found for i, item in enumerate(value) if (found := fault(item, schema["items"], f"{where}[{i}]"))), None)
    return None


def _levels(scratch: Scratch, calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 without needs, else one more than the highest level needed.

    Calls that need each other, or a call that doesn't exist, get no level.
    """
    uses = F.array_distinct(F.regexp_extract_all("arguments", F.lit(USED), F.lit(1)))
    nodes = calls.groupBy("conv_id", "call_id").agg(F.min(F.coalesce(uses, F.array().cast("array<string>"))).alias("uses"))
    waiting = scratch.store(nodes, "waiting-0")
    done, turn = waiting.where(F.size("uses") == 0).select("conv_id", "call_id", F.lit(0).alias("level")), 0
    latest, waiting = done, waiting.where(F.size("uses") > 0)
    while not waiting.isEmpty():
        turn += 1
        # A call moves up when the last of the calls that it needs has its level.
        needs = waiting.select("conv_id", F.col("call_id").alias("caller"), F.explode("uses").alias("call_id"))
        met = needs.join(latest, ["conv_id", "call_id"]).groupBy("conv_id", F.col("caller").alias("call_id")).agg(F.collect_set("call_id").alias("met"))
        left = F.array_except("uses", F.coalesce("met", F.array().cast("array<string>")))
        after = scratch.store(waiting.join(met, ["conv_id", "call_id"], "left").select("conv_id", "call_id", left.alias("uses")), f"waiting-{turn}")
        latest = after.where(F.size("uses") == 0).select("conv_id", "call_id", F.lit(turn).alias("level"))
        if latest.isEmpty():
            break
        done, waiting = done.unionByName(latest), after.where(F.size("uses") > 0)
    return done


def linked_messages(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Rows (conv_id, turn, level, call_id, part, state, message); sorted by all but the last two, a chat can be replayed.

    - ``messages`` (conv_id, turn, role, text): part 0, level -1.
    - ``calls`` (conv_id, turn, call_id, name, arguments): part 1. ``state`` is ``ok``,
      ``no result``, ``unordered`` (it needs itself or a call that doesn't exist), or says
      what is wrong with the arguments.
    - ``results`` (conv_id, call_id, content): part 2, at the turn and level of their call; a
      result without a call has state ``no call`` and a null turn.

    ``tools`` maps names to the schemas of their arguments. Null texts and contents are
    written as null. Repeated messages and results stay; a call that is repeated word for
    word is one call. Empty tables give an empty result. Other columns are ignored.
    """
    scratch = Scratch(messages.sparkSession, "tool-calls")
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments").distinct()
    answered = results.select("conv_id", "call_id", F.lit(True).alias("answered")).distinct()
    ordered = calls.join(_levels(scratch, calls), ["conv_id", "call_id"], "left").join(answered, ["conv_id", "call_id"], "left")
    ordered = scratch.store(ordered, "calls")

    said = messages.select("conv_id", "turn", F.lit(-1).alias("level"), F.lit(None).cast("string").alias("call_id"), F.lit(0).alias("part"), "role", F.col("text").alias("body"), F.lit("ok").alias("state"))
    state = F.when(F.col("level").isNull(), "unordered").when(F.col("answered").isNull(), "no result").otherwise("ok")
    asked = ordered.select("conv_id", "turn", "level", "call_id", F.lit(1).alias("part"), F.col("name").alias("role"), F.col("arguments").alias("body"), state.alias("state"))
    place = ordered.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "level")).alias("place"))
    given = results.join(place, ["conv_id", "call_id"], "left").select(
        "conv_id", "place.turn", "place.level", "call_id", F.lit(2).alias("part"), F.lit("tool").alias("role"), F.col("content").alias("body"),
        F.when(F.col("place").isNull(), "no call").otherwise("ok").alias("state"),
    )

    def write(batches):
        for rows in batches:
            written = [_message(*r) for r in zip(rows["part"], rows["call_id"], rows["role"], rows["body"], rows["state"])]
            yield rows.drop(columns=["role", "body"]).assign(state=[s for s, _ in written], message=[m for _, m in written])

    types = {f.name: f.dataType.simpleString() for f in messages.schema}

    def _message(part: int, call: str | None, role: str | None, body: str | None, state: str) -> tuple[str, str]:
        if part == 0:
            return state, canonical({"role": role, "content": body})
        if part == 2:
            return state, canonical({"role": role, "tool_call_id": call, "content": body})
        arguments, wrong = parsed(body)
        if not wrong:
            wrong = fault(arguments, tools[role]) if role in tools else "unknown tool"
        return wrong or state, canonical({"role": "assistant", "tool_calls": [{"id": call, "name": role, "arguments": arguments}]})

    schema = f"conv_id {types['conv_id']}, turn {types['turn']}, level int, call_id string, part int, state string, message string"
    return said.unionByName(asked).unionByName(given).mapInPandas(write, schema)
