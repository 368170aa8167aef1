import json
import random

import pytest
from pyspark.sql.functions import col, length, size

from millrace.functions.json_text import (
    is_json_object,
    json_field,
    json_map,
    json_struct,
)
from millrace.sources.tables import create_local_dataframe

# Synthetic inputs that are deliberately not valid JSON objects.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    '"a"',
    '[{"a":1}]',
    '{"a":1',
    '{"a":1,"b":{"c"',
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1}]}',
    '{"a":1}],"b":[{"a":2}',
    '{"a":1},null]} junk',
    '{"a":1},null],"z":[1',
    '{"a":1},{}]}',
    '{"a":1}],"items":[{"a":2}',
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01.50}',
    '{"a":1,"b":tru}',
    '{"a":1,1.50:2.50}',
    '{"a":1,"b":"raw\ttab"}',
]


def apply_to_texts(spark, texts, column_fn):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def field_a(text):
    return json_field(text, "a")


@pytest.mark.parametrize(
    "reader", [field_a, json_map, lambda text: json_struct(text, "a int")]
)
def test_invalid_json_returns_null(spark, reader):
    assert apply_to_texts(spark, INVALID_JSON_OBJECTS, reader) == [None] * len(
        INVALID_JSON_OBJECTS
    )


def test_is_json_object_requires_single_complete_object(spark):
    assert apply_to_texts(spark, INVALID_JSON_OBJECTS, is_json_object) == [False] * len(
        INVALID_JSON_OBJECTS
    )
    assert all(
        apply_to_texts(
            spark, ["{}", ' {"a":[{}]}\r', '{"_parse_error":1}'], is_json_object
        )
    )


def test_preserves_number_and_boolean_literals(spark):
    literals = (
        "7 -0 1.0 1.50 1e3 -2E+2 0.0001 12345678.5 0.1234567890123456789 true".split()
    )
    literals += ["9" * 40, "0", "-0.0", "0e0", "1e999", "-1E999", "1e-999"]
    texts = [f'{{"before":"1.50,\\"","a": {literal} }}' for literal in literals]
    assert apply_to_texts(spark, texts, field_a) == literals


def test_preserves_numbers_and_emoji_in_nested_values(spark):
    nested = [
        '{"x":[1.50,"1.50",-0],"y":"é🏠"}',
        '["\\\\uD83C\\\\uDFE0","🏠"]',
        '{"🏠":{}}',
    ]
    assert (
        apply_to_texts(spark, [f'{{"a":{value}}}' for value in nested], field_a)
        == nested
    )


def test_parses_very_long_values_and_skips_deeply_nested_values(spark):
    values = ['"' + "x" * 21_000_000 + '"', "7" * 5000, "[" * 2000 + "]" * 2000]
    texts = [f'{{"b":{value},"a":"kept"}}' for value in values]
    assert apply_to_texts(spark, texts, field_a) == ["kept"] * 3
    lengths = apply_to_texts(spark, texts[:2], lambda text: length(json_map(text)["b"]))
    assert lengths == [21_000_000, 5000]


def test_string_values_are_unquoted_and_unescaped(spark):
    values = [" padded ", "", "null", 'say "1.50"}', "🏠\n\\"]
    texts = [
        json.dumps({"a": value, "b": 1e-7}, ensure_ascii=False) for value in values
    ]
    assert apply_to_texts(spark, texts, field_a) == values


def test_keys_match_exactly_and_duplicate_keys_use_last_value(spark):
    texts = [
        '{"A":1,"b":{"a":1}}',
        '{"a":1,"b":2,"a":3}',
        '{"a":1,"a":null}',
        '{"a":1,"a":2.50}',
    ]
    assert apply_to_texts(spark, texts, field_a) == [None, "3", None, "2.50"]
    assert apply_to_texts(spark, texts, lambda text: size(json_map(text))) == [
        2,
        2,
        1,
        1,
    ]
    assert apply_to_texts(spark, texts[1:3], json_map) == [
        {"a": "3", "b": "2"},
        {"a": None},
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    texts = ['{"a":{"b":[1],"c":2},"d":3}']
    schema = "a struct<b: struct<x: int>, c: int>, d int"
    assert apply_to_texts(spark, texts, lambda text: json_struct(text, schema)) == [
        ((None, 2), 3)
    ]


def test_matches_python_json_on_fuzzed_objects(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_object(text):
        try:
            parsed = json.loads(
                text, parse_int=str, parse_float=str, parse_constant=reject_constant
            )
        except ValueError:
            return None
        return parsed if isinstance(parsed, dict) else None

    rng = random.Random(1)
    valid_json = '{"s":"x\\"1.0,🏠","n":{"k":[1.50,true,null]},"a":-12.50e1,"z":0}'
    texts = []
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        insertion = rng.choice(["", *'{}[]",:\\0.e- '])
        texts.append(
            valid_json[:pos]
            + insertion
            + valid_json[pos + rng.choice([0, 0, 1, 1, 2, 9]) :]
        )

    objects = list(map(parse_object, texts))
    assert apply_to_texts(spark, texts, is_json_object) == [
        obj is not None for obj in objects
    ]
    assert apply_to_texts(spark, texts, field_a) == [
        (obj or {}).get("a") for obj in objects
    ]
