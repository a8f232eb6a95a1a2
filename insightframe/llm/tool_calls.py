"""Chat messages with tool calls linked to their results, checked, ordered and serialised.

Calls and results are joined by conversation and call id. A call that builds on another names
it in ``after``, so calls form chains. Messages keep the order of the log except where one
stands before what it depends on; then it moves just behind that. How far each chain pushes
its calls back is found by pointer jumping, in as many rounds as the logarithm of its length.
"""

from __future__ import annotations

import json
import re
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightframe.llm.ordering import ranked
from insightframe.session import materialize

TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}


def canonical_json(value: Any) -> str:
    """The one spelling of a JSON value: sorted keys, no spaces, characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def same(a: Any, b: Any) -> bool:
    """Whether two JSON values are equal: 1 and 1.0 are, 1 and true are not."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def _is_type(value: Any, kind: str) -> bool:
    return isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


#: What each keyword asks of any value, of numbers, of strings, of arrays and of objects.
ANY = {
    "type": lambda value, kinds: any(_is_type(value, kind) for kind in ([kinds] if isinstance(kinds, str) else kinds)),
    "enum": lambda value, allowed: any(same(value, x) for x in allowed),
    "const": same,
    "allOf": lambda value, schemas: all(fits(value, x) for x in schemas),
    "anyOf": lambda value, schemas: any(fits(value, x) for x in schemas),
    "oneOf": lambda value, schemas: sum(fits(value, x) for x in schemas) == 1,
    "not": lambda value, schema: not fits(value, schema),
}
NUMBERS = {
    "minimum": lambda value, limit: value >= limit,
    "maximum": lambda value, limit: value <= limit,
    "exclusiveMinimum": lambda value, limit: value > limit,
    "exclusiveMaximum": lambda value, limit: value < limit,
    "multipleOf": lambda value, step: (Fraction(str(value)) / Fraction(str(step))).denominator == 1,
}
STRINGS = {
    "minLength": lambda value, n: len(value) >= n,
    "maxLength": lambda value, n: len(value) <= n,
    "pattern": lambda value, pattern: re.search(pattern, value) is not None,
}
ARRAYS = {
    "items": lambda value, schema: all(fits(x, schema) for x in value),
    "minItems": lambda value, n: len(value) >= n,
    "maxItems": lambda value, n: len(value) <= n,
    "uniqueItems": lambda value, unique: not unique or not any(same(x, y) for i, x in enumerate(value) for y in value[:i]),
}
OBJECTS = {
    "properties": lambda value, known: all(fits(value[k], known[k]) for k in value.keys() & known.keys()),
    "required": lambda value, names: set(names) <= value.keys(),
    "minProperties": lambda value, n: len(value) >= n,
    "maxProperties": lambda value, n: len(value) <= n,
}
NOTES = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "$schema", "$id", "$comment"}  # ask nothing
KEYWORDS = ANY.keys() | NUMBERS.keys() | STRINGS.keys() | ARRAYS.keys() | OBJECTS.keys() | NOTES | {"additionalProperties"}


def check_schema(schema: dict | bool) -> None:
    """Raises ValueError if :func:`fits` can't judge by the schema or one inside it."""
    if isinstance(schema, bool):
        return
    if not isinstance(schema, dict):
        raise ValueError(f"not a JSON schema: {schema!r}")
    if unknown := schema.keys() - KEYWORDS:
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    kinds = schema.get("type", [])
    if unknown := set([kinds] if isinstance(kinds, str) else kinds) - TYPES.keys():
        raise ValueError(f"unknown types: {', '.join(sorted(unknown))}")
    for name in schema.keys() & NUMBERS.keys():
        if not _is_type(schema[name], "number"):
            raise ValueError(f"{name} must be a number")
    re.compile(schema.get("pattern", ""))
    inner = [schema[name] for name in ("items", "not", "additionalProperties") if name in schema]
    for part in (*inner, *schema.get("properties", {}).values(), *(x for name in ("allOf", "anyOf", "oneOf") for x in schema.get(name, ()))):
        check_schema(part)


def fits(value: Any, schema: dict | bool) -> bool:
    """Whether a value fits a JSON schema of the ``KEYWORDS``; patterns are Python's."""
    if isinstance(schema, bool):
        return schema
    checks = dict(ANY)
    if _is_type(value, "number"):
        checks |= NUMBERS
    for kind, more in ((str, STRINGS), (list, ARRAYS), (dict, OBJECTS)):
        if isinstance(value, kind):
            checks |= more
    if not all(checks[name](value, asked) for name, asked in schema.items() if name in checks):
        return False
    others = value.keys() - schema.get("properties", {}).keys() if isinstance(value, dict) else ()
    return all(fits(value[k], schema.get("additionalProperties", True)) for k in others)


def _call_order(messages: DataFrame) -> DataFrame:
    """For each call its place ``top`` in the log, ``depth`` in its chain and whether that is ``cyclic``."""
    key = ["conv_id", "call_id"]
    calls = messages.where("tool IS NOT NULL AND call_id IS NOT NULL").groupBy(*key).agg(F.min("turn").alias("turn"), F.min_by("after", "turn").alias("after"))
    answers = messages.where("tool IS NULL AND call_id IS NOT NULL").groupBy(*key).agg(F.min("turn").alias("answered"))
    calls = materialize(calls.join(answers, key, "left"), "calls")
    earlier = calls.select("conv_id", F.col("call_id").alias("after"), "answered", F.lit(True).alias("known"))
    chains = calls.drop("answered").join(earlier, ["conv_id", "after"], "left").select(
        *key, F.greatest("turn", "answered").alias("top"), F.when(F.col("known"), F.col("after")).alias("next"), F.when(F.col("known"), 1).otherwise(0).alias("depth")
    )
    chains = materialize(chains, "chains")
    for _ in range(chains.count().bit_length() + 1):
        if chains.where("next IS NOT NULL").isEmpty():
            break
        ahead = chains.select("conv_id", F.col("call_id").alias("next"), F.col("top").alias("top2"), F.col("depth").alias("depth2"), F.col("next").alias("next2"))
        chains = chains.join(ahead, ["conv_id", "next"], "left").select(
            *key, F.greatest("top", "top2").alias("top"), F.col("next2").alias("next"), (F.col("depth") + F.coalesce("depth2", F.lit(0))).alias("depth")
        )
        chains = materialize(chains, "chains")
    return chains.select(*key, "top", F.when(F.col("next").isNull(), F.col("depth")).otherwise(0).alias("depth"), F.col("next").isNotNull().alias("cyclic"))


def format_tool_chats(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row a message: ``conv_id``, ``turn``, ``position`` in its conversation, ``message`` (canonical
    JSON) and ``problem``.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool``, ``arguments`` (JSON) and
    ``after``; a call has a ``tool``, a result only the ``call_id``. ``tools`` maps names to the schemas of
    their arguments; a schema with keywords that aren't supported raises ValueError. ``problem`` is NULL or one of: unknown tool, invalid arguments, circular
    calls, result without call. Messages with problems stay, so that the caller decides.
    Repeated rows stay repeated, and of calls that share an id the first counts. NULL texts and
    turns become empty and 0. Other columns are not read.
    """
    for schema in tools.values():
        check_schema(schema)
    columns = ["conv_id", "role", "text", "call_id", "tool", "arguments", "after"]
    messages = messages.select(F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), *columns)
    linked = messages.join(_call_order(messages), ["conv_id", "call_id"], "left")
    placed = linked.select(
        *messages.columns,
        F.greatest("turn", "top").alias("_place"),
        F.coalesce(2 * F.col("depth") + F.col("tool").isNull().cast("int"), F.lit(0)).alias("_depth"),
        F.when(F.col("cyclic"), "circular calls").when(F.col("call_id").isNotNull() & F.col("tool").isNull() & F.col("top").isNull(), "result without call").alias("problem"),
    )
    ordered = ranked(placed, ["conv_id", "_place", "_depth", "turn", "call_id", "text"])
    ordered = materialize(ordered.drop("_place", "_depth", "after"), "ordered_messages")
    first = materialize(ordered.groupBy("conv_id").agg(F.min("position").alias("first")).withColumnRenamed("conv_id", "_conv"), "conversation_starts")
    numbered = ordered.join(first, ordered.conv_id.eqNullSafe(first._conv)).withColumn("position", F.col("position") - F.col("first")).drop("first", "_conv")

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            messages, problems = [], []
            for row in batch.to_pylist():
                message, problem = {"role": row["role"], "content": row["text"] or ""}, row["problem"]
                if row["tool"] is not None:
                    try:
                        arguments = json.loads(row["arguments"] or "{}")
                        valid = fits(arguments, tools.get(row["tool"], {}))
                    except ValueError:
                        arguments, valid = row["arguments"], False
                    problem = problem or ("unknown tool" if row["tool"] not in tools else None if valid else "invalid arguments")
                    message["tool_calls"] = [{"id": row["call_id"], "name": row["tool"], "arguments": arguments}]
                elif row["call_id"] is not None:
                    message["tool_call_id"] = row["call_id"]
                messages.append(canonical_json(message))
                problems.append(problem)
            kept = [batch.column(name) for name in ("conv_id", "turn", "position")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(messages, pa.string()), pa.array(problems, pa.string())], names=["conv_id", "turn", "position", "message", "problem"])

    kind = messages.schema["conv_id"].dataType.simpleString()
    return numbered.mapInArrow(run, f"conv_id {kind}, turn long, position long, message string, problem string")
