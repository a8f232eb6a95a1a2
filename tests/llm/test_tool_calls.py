"""Tool chats made up for the tests: links, order, checks and canonical JSON."""

from __future__ import annotations

import json

import pytest

from insightframe.llm.tool_calls import canonical_json, check_schema, fits, format_tool_chats

SCHEMA = {"type": "object", "properties": {"n": {"type": "integer"}, "of": {"type": "array", "items": {"enum": ["a", "b"]}}}, "required": ["n"], "additionalProperties": False}
COLUMNS = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, after string, position string"


def chat(spark, rows):
    return format_tool_chats(spark.createDataFrame([(*row, "x") for row in rows], COLUMNS), {"count": SCHEMA}).collect()


def test_messages_follow_what_they_depend_on(spark):
    rows = [
        (1, 0, "user", "hi", None, None, None, None),
        (1, 1, "tool", "late call", "c", None, None, None),  # its call comes third in the chain
        (1, 2, "assistant", "", "b", "count", '{"n": 2, "of": ["a"]}', "a"),
        (1, 3, "assistant", "", "c", "count", '{"of":[],"n":3}', "b"),
        (1, 4, "tool", "b done", "b", None, None, None),
        (1, 5, "assistant", "", "a", "count", '{"n": "x"}', None),
        (1, 6, "tool", "a done", "a", None, None, None),
        (1, 7, "user", None, None, None, None, None),
        (2, 0, "assistant", "", "a", "missing", "{", "b"),
        (2, 1, "assistant", "", "b", "count", "[", "a"),
        (2, 2, "tool", "", "z", None, None, None),
        (None, None, None, None, None, None, None, None),
    ]
    got = sorted(chat(spark, rows), key=lambda r: (r.conv_id or 0, r.position))
    first = [r for r in got if r.conv_id == 1]
    assert [r.position for r in first] == list(range(8))
    assert [r.turn for r in first] == [0, 5, 6, 2, 4, 3, 1, 7]
    assert [r.problem for r in first if r.problem] == ["invalid arguments"]
    assert json.loads(first[3].message)["tool_calls"][0]["arguments"] == {"n": 2, "of": ["a"]}
    assert first[5].message == '{"content":"","role":"assistant","tool_calls":[{"arguments":{"n":3,"of":[]},"id":"c","name":"count"}]}'
    assert [r.problem for r in got if r.conv_id == 2] == ["circular calls", "circular calls", "result without call"]
    assert len(got) == len(rows)
    assert chat(spark, []) == []


def test_schemas_and_canonical_json():
    assert fits({"n": 1}, SCHEMA) and not fits({"n": True}, SCHEMA) and not fits({}, SCHEMA)
    assert not fits({"n": 1, "x": 1}, SCHEMA) and not fits({"n": 1, "of": ["c"]}, SCHEMA)
    assert canonical_json({"b": [1, "é"], "a": None}) == '{"a":null,"b":[1,"é"]}'


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"minimum": 1, "exclusiveMaximum": 3}, [1, 2.9, "x"], [0, 3]),
        ({"maximum": 3, "exclusiveMinimum": 1}, [3, 1.1], [1, 4]),
        ({"multipleOf": 0.1}, [0.3, 7, True], [0.25]),
        ({"pattern": "^a+$", "minLength": 2, "maxLength": 3}, ["aa", 5], ["a", "aaaa", "ab"]),
        ({"const": 1}, [1, 1.0], [True, 2]),
        ({"enum": [0, [1]]}, [0, [1.0]], [False, [True]]),
        ({"type": ["string", "null"]}, ["x", None], [1]),
        ({"anyOf": [{"type": "string"}, {"minimum": 5}]}, ["x", 6], [4]),
        ({"oneOf": [{"minimum": 1}, {"minimum": 5}]}, [2], [0, 6]),
        ({"allOf": [{"minimum": 1}, {"maximum": 5}], "not": {"const": 3}}, [2], [0, 3, 6]),
        ({"minItems": 1, "maxItems": 2, "uniqueItems": True}, [[1], [1, True]], [[], [1, 1.0], [1, 2, 3]]),
        ({"minProperties": 1, "maxProperties": 2, "additionalProperties": {"type": "string"}}, [{"a": "x"}], [{}, {"a": 1}]),
        ({"properties": {"a": True, "b": False}}, [{"a": 1}], [{"b": 1}]),
    ],
)
def test_schema_keywords(schema, good, bad):
    check_schema(schema)
    assert [x for x in good if not fits(x, schema)] == [] and [x for x in bad if fits(x, schema)] == []


@pytest.mark.parametrize("inner", [{"$ref": "#/x"}, {"format": "date"}, {"type": "text"}, {"minimum": 1, "exclusiveMinimum": True}, {"items": [{}]}])
def test_schemas_that_cannot_be_judged_raise(spark, inner):
    messages = spark.createDataFrame([], COLUMNS)
    with pytest.raises(ValueError):
        format_tool_chats(messages, {"count": {"properties": {"n": {"anyOf": [inner]}}}})
