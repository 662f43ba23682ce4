"""Tool calls of chats, linked to their results, ordered and validated."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.storage import batch_of, stored
from stocksight.session import ship_package

CALLS = "struct<tool_calls: array<struct<id: string, name: string, arguments: string, after: string>>>"
RESULT = "struct<tool_call_id: string, content: string>"
SCHEMA = ("conv_id long, level long, turn long, place int, call_id string, name string, "
          "status string, problems array<string>, message string")
_ARROW = pa.schema([("conv_id", pa.int64()), ("level", pa.int64()), ("turn", pa.int64()),
                    ("place", pa.int32()), ("call_id", pa.string()), ("name", pa.string()),
                    ("status", pa.string()), ("problems", pa.list_(pa.string())),
                    ("message", pa.string())])
# JSON Schema type names and the Python types of their values.
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list,
         "object": dict, "null": type(None)}


# Lower and upper limits of a schema, and what they count or compare.
LIMITS = {"minimum": (1, (int, float), lambda v: v), "maximum": (-1, (int, float), lambda v: v),
          "minLength": (1, str, len), "maxLength": (-1, str, len), "minItems": (1, list, len), "maxItems": (-1, list, len)}
KEYWORDS = {"type", "enum", "required", "properties", "additionalProperties", "items", *LIMITS}
NOTES = {"title", "description", "default", "examples", "$schema"}


def canonical(value: object) -> str:
    """JSON with sorted keys and no blanks, so equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def check_schema(schema: dict, name: str) -> None:
    """Refuse a schema that uses keywords which :func:`problems_of` would overlook."""
    if unknown := schema.keys() - KEYWORDS - NOTES:
        raise ValueError(f"schema of {name} uses {', '.join(sorted(unknown))}")
    if isinstance(schema.get("additionalProperties"), dict):
        raise ValueError(f"schema of {name} describes additionalProperties")
    parts = dict(schema.get("properties", {}))
    if "items" in schema:
        parts["[]"] = schema["items"]
    for key, part in parts.items():
        check_schema(part, f"{name}.{key}")


def _is(value: object, kind: str) -> bool:
    """Whether a JSON value has a type; 1.0 is an integer, true is no number."""
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def problems_of(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """How ``value`` breaks a JSON Schema made of :data:`KEYWORDS`."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at}: not an allowed value")
    for limit, (sign, kind, measure) in LIMITS.items():
        if limit in schema and isinstance(value, kind) and not isinstance(value, bool) and (
                sign * measure(value) < sign * schema[limit]):
            found.append(f"{at}: beyond {limit}")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            found += [f"{at}.{k}: unknown" for k in sorted(value.keys() - known.keys())]
        for k in sorted(value.keys() & known.keys()):
            found += problems_of(value[k], known[k], f"{at}.{k}")
    if isinstance(value, list) and "items" in schema:
        for i, x in enumerate(value):
            found += problems_of(x, schema["items"], f"{at}[{i}]")
    return found


def read_arguments(text: str | None) -> tuple[object, list[str]]:
    """The arguments of a call, or their text with the reason why it can't be used."""
    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no JSON")

    try:
        arguments = json.loads(text or "{}", parse_constant=refuse)
        canonical(arguments).encode()
    except UnicodeEncodeError:
        return text, ["arguments: half a character"]
    except ValueError:
        return text, ["arguments: not JSON"]
    except RecursionError:
        return text, ["arguments: nested too deeply"]
    return arguments, []


def _levels(calls: DataFrame) -> DataFrame:
    """``chat, key, level``: steps from a call that waits for none; null in a cycle.

    Every round doubles how far a call looks back, so a chain of n calls
    takes log n joins.  Calls are joined by chat and key, never gathered by chat.
    """
    known = calls.select("chat", "key")
    behind = known.withColumnRenamed("key", "after")
    links = calls.select("chat", "key", "after").join(
        behind.withColumn("known", F.lit(True)), ["chat", "after"], "left").select(
        "chat", "key", F.when(F.col("known"), F.col("after")).alias("after"),
        F.when(F.col("known"), 1).otherwise(0).cast("long").alias("level"))
    links = stored(links, "call-levels")
    n = links.where("after is not null").count()
    for _ in range(math.ceil(math.log2(n + 1)) if n else 0):
        far = links.select("chat", F.col("key").alias("after"), F.col("after").alias("next"),
                           F.col("level").alias("more"))
        links = stored(links.join(far, ["chat", "after"], "left").select(
            "chat", "key", F.col("next").alias("after"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "call-levels")
        if links.where("after is not null").isEmpty():
            break
    return links.select("chat", "key", F.when(F.col("after").isNull(), F.col("level")).alias(
        "level"))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call, and per result that answers none, in a valid order.

    ``messages`` has conv_id, turn, role and text.  An assistant's text may be
    JSON with ``tool_calls`` (id, name, arguments, and after: the call whose
    result it needs), a tool's text JSON with ``tool_call_id`` and
    ``content``; other messages are no calls.  Calls and results meet by chat
    and identifier; messages without a conv_id count as one chat.  Sorted by
    conv_id, level, turn and place, each call follows the one it waits for.
    ``schemas`` gives each tool's JSON Schema; keywords not checked here are refused.

    ``status`` is ok, invalid (``problems`` says why), unanswered, orphan (a
    result without a call), repeated (an identifier used before in the chat),
    cycle (level null) or unidentified (a call or result without an
    identifier, such as a tool's plain text).  Of several results to a call
    the earliest counts; an unknown turn comes last.  ``message`` is the call
    with its result as canonical JSON.
    """
    ship_package(messages.sparkSession)
    for name, schema in schemas.items():
        check_schema(schema, name)
    # Structs with null inside are equal, so chats without an id are joined like any other.
    messages = messages.select(F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("chat"),
                               F.col("turn").cast("long"), "role", "text")
    named = lambda column: F.concat(F.lit("id "), column)
    row = F.concat(F.lit("row "), F.monotonically_increasing_id())
    calls = stored(messages.where("role = 'assistant'").select(
        "chat", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias(
            "place", "call")).where("call is not null").select(
        "chat", "turn", "place", F.col("call.id").alias("call_id"), "call.name",
        "call.arguments", "call.after", row.alias("row")).withColumn(
        "key", F.coalesce(named(F.col("call_id")), "row")), "tool-calls")
    answers = messages.where("role = 'tool'").select(
        "chat", "turn", "text", F.from_json("text", RESULT).alias("answer"), row.alias("row")).select(
        "chat", F.coalesce(named(F.col("answer.tool_call_id")), F.concat(F.lit("result "), "row")).alias(
            "key"), F.struct(
            F.col("turn").isNull().alias("late"), "turn", F.when(
                F.col("answer.tool_call_id").isNull(), F.coalesce("answer.content", "text")).otherwise(
                F.col("answer.content")).alias("content"),
            F.col("answer.tool_call_id").alias("call_id")).alias("answer")).groupBy(
        "chat", "key").agg(F.min("answer").alias("answer"))
    first = calls.groupBy("chat", "key").agg(F.min(F.struct(
        F.col("turn").isNull().alias("late"), "turn", "place", "after", F.xxhash64("name", "arguments"),
        "row")).alias("first"))
    levels = _levels(first.select("chat", "key", named(F.col("first.after")).alias("after")))
    same = ["chat", "key"]
    linked = calls.join(first, same).join(levels, same).join(answers, same, "full").select(
        "chat.conv_id", "level", F.coalesce("turn", "answer.turn").alias("turn"), "place",
        F.coalesce("call_id", "answer.call_id").alias("call_id"), "name", "arguments", "after",
        F.when(F.coalesce("call_id", "answer.call_id").isNull(), "unidentified")
        .when(F.col("row").isNull(), "orphan")
        .when(F.col("row") != F.col("first.row"), "repeated")
        .when(F.col("level").isNull(), "cycle")
        .when(F.col("answer").isNull(), "unanswered").otherwise("ok").alias("status"),
        F.col("answer.content").alias("content"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, level, turn, place, call, name, text, after, status, content in zip(
                    *(c.to_pylist() for c in batch.columns), strict=True):
                problems, arguments = [], None
                if place is not None:  # a call
                    arguments, problems = read_arguments(text)
                    if not problems:
                        problems = (problems_of(arguments, schemas[name]) if name in schemas
                                    else ["name: no such tool"])
                if problems and status == "ok":
                    status = "invalid"
                message = {"id": call, "name": name, "arguments": arguments, "after": after,
                           "result": content}
                rows.append((conv, level, turn, place, call, name, status, problems, canonical(
                    {k: v for k, v in message.items() if v is not None})))
            if rows:
                yield batch_of(_ARROW, list(zip(*rows, strict=True)))

    return linked.mapInArrow(check, SCHEMA).orderBy("conv_id", "level", "turn", "place", "call_id")
