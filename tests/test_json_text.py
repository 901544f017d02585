"""Tests for strict JSON parsing against Python's parser. Inputs are synthetic, and many are deliberately malformed."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelflake.functions.json_fields import field_types
from shelflake.functions.json_text import is_json, is_json_object, parse_object
from tests.support import evaluate

VALID_JSON = [
    "{}",
    " {}\n",
    "null",
    "0",
    '""',
    "[]",
    "[[1], {}]",
    '{"a": 1, "a": 2}',
    '{"a": "\\u017e]}"}',
    "1e5",
]
INVALID_JSON = [
    *(None, "", " ", "nul", "NaN", "01", "+1", "\\N", "<html>", "\ufeff{}"),
    *(
        "{",
        "[1",
        '{"a": [1',
        '"open',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": "line\nbreak"}',
        '"\\x"',
    ),
    *("{} x", "{}{}", "{},{}", "{}]", "{}]}", '{}], "more": [{}', "{} /* note */"),
]

DOCUMENTS = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.just("data") | st.text(max_size=3), children),
    max_leaves=8,
)
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def is_valid_json_in_python(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def collect_field_types(spark, texts: list) -> list:
    results = evaluate(spark, lambda text: field_types(text, "data"), texts)
    return [
        fields and sorted(tuple(reversed(field.split(":", 1))) for field in fields)
        for fields in results
    ]


def test_is_json_requires_exactly_one_valid_value(spark):
    is_valid_by_text = dict(
        zip(
            VALID_JSON + INVALID_JSON,
            evaluate(spark, is_json, VALID_JSON + INVALID_JSON),
        )
    )
    assert is_valid_by_text == {
        **dict.fromkeys(VALID_JSON, True),
        **dict.fromkeys(INVALID_JSON, False),
    }


def test_is_json_object_accepts_only_objects(spark):
    texts = ["{}", "[{}]", "null", '"{}"', "{", None]
    assert evaluate(spark, is_json_object, texts) == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(DOCUMENTS, min_size=8, max_size=8))
def test_is_json_matches_python_on_truncated_and_corrupted_input(spark, documents):
    texts = []
    for text in map(json.dumps, documents):
        for offset in range(len(text) + 1):
            texts += [text[:offset], text[offset:], text[:offset] + text[offset + 1 :]]
    assert dict(zip(texts, evaluate(spark, is_json, texts))) == {
        text: is_valid_json_in_python(text) for text in texts
    }


def test_schema_mismatch_nulls_only_affected_field(spark):
    def parse_fields(text):
        document = parse_object(
            text, "before string", "items array<struct<id string>>", "after string"
        )
        return F.struct(
            document["before"].alias("b"),
            document["items"]["id"].alias("i"),
            document["after"].alias("a"),
        )

    texts = [
        '{"before": 1, "items": "none", "after": 2}',
        '{"before": 1, "items": [7, {"id": 8}], "after": 2}',
    ]
    assert evaluate(spark, parse_fields, texts) == [
        {"b": "1", "i": None, "a": "2"},
        {"b": "1", "i": [None, "8"], "a": "2"},
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.sampled_from(["data", "Data", "a:b", ""]), DOCUMENTS),
        min_size=10,
        max_size=10,
    )
)
def test_field_types_match_serialized_types(spark, documents):
    def get_expected_types(document: dict) -> list:
        nested_fields = (
            document["data"] if isinstance(document.get("data"), dict) else {}
        )
        fields = {
            **document,
            **{f"data.{key}": value for key, value in nested_fields.items()},
        }
        return sorted(
            (field, JSON_TYPES.get(type(value), "number"))
            for field, value in fields.items()
        )

    assert collect_field_types(spark, list(map(json.dumps, documents))) == list(
        map(get_expected_types, documents)
    )


def test_field_types_handles_edge_cases(spark):
    texts = [
        '{"a": "12", "a": "{}", "data": {"b": [], "b": true}}',
        '{"data.a": 1, "data": {"a": 2}}',
        '{"data": "{\\"a\\": 1}"}',
        *('{"a": 1} x', "[1]", None),
    ]
    assert collect_field_types(spark, texts) == [
        [
            ("a", "string"),
            ("data", "object"),
            ("data.b", "array"),
            ("data.b", "boolean"),
        ],
        [("data", "object"), ("data.a", "number")],
        [("data", "string")],
        *(None, None, None),
    ]
