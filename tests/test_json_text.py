"""Test strict JSON parsing against Python's parser. The malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import frame
from verandah.functions import json_text

TRICKY_TEXT = [
    "",
    "city",
    "~",
    "{",
    '{"city":1}',
    '"',
    "\\",
    '\\"',
    ":[1.50",
    "é😀\n",
    " ",
    "1",
]
TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def random_value(rng, depth):
    scalars = [
        rng.choice(TRICKY_TEXT),
        rng.choice([0, -3, 10**30, 1.0, 2.5e-9]),
        True,
        None,
    ]
    if depth == 0:
        return rng.choice(scalars)
    items = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return rng.choice([*scalars, items, random_object(rng, depth - 1)])


def random_object(rng, depth=2):
    return {
        key: random_value(rng, depth)
        for key in rng.sample(TRICKY_TEXT, rng.randrange(6))
    }


def evaluate(spark, expression, texts):
    df = frame(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression(F.col("text"))).collect()]


@pytest.fixture
def objects():
    rng = random.Random(1)
    return [random_object(rng) for _ in range(300)]


def test_parse_object_requires_a_single_complete_object(spark):
    valid = ['{"a":"x"}', ' {\n"b": [1, {"a": 2}], "a": "x"}\r\n', '{"a":"y","a":"x"}']
    valid += ['{"a":"x","end_of_document":"x","flaw":1}']
    invalid = [
        *[
            '{"a":"x"} x',
            '{"a":"x"}{"a":"y"}',
            '{"a":"x"},{"a":"y"}',
            '{"a":"x"}]',
            '{"a":"x"}}',
        ],
        *[
            '{"a":"x"',
            '{"a":"x",}',
            "{'a':'x'}",
            '{a:"x"}',
            '{"b":NaN}',
            '{"b":01}',
            '{"b":"\t"}',
        ],
        *['[{"a":"x"}]', '"{}"', "null", "1", "", " ", None],
        *['{"a":"x"},{"end_of_document":true}]} x', '{}],"items":[{"a":"x"}'],
    ]
    parsed = evaluate(
        spark, lambda text: json_text.parse_object(text, "a: string"), valid + invalid
    )
    assert parsed == [("x",)] * len(valid) + [None] * len(invalid)


def test_parse_object_rejects_the_same_corrupted_inputs_as_python(spark, objects):
    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, texts = random.Random(2), []
    for text in map(json.dumps, objects * 5):
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos]
            + rng.choice(['"', "}", "]", ",", " ", "\\", ""])
            + text[pos + 1 :]
        )
    parsed = evaluate(
        spark, lambda text: json_text.parse_object(text, "city: string"), texts
    )
    assert [row is not None for row in parsed] == [is_object(text) for text in texts]


def test_array_objects_requires_a_single_complete_array(spark):
    texts = ["[]", "[{}] x", "[{}],[{}]", "[{},]", "[{}", "{}", "null", '""', "", None]
    assert evaluate(spark, json_text.array_objects, texts) == [[]] + [None] * 9


def test_array_objects_preserves_element_position_and_content(spark):
    rng = random.Random(3)
    arrays = [[random_value(rng, 2) for _ in range(6)] for _ in range(200)]
    texts = [json.dumps(array, indent=1) for array in arrays] + ['["\\u007B}"]']
    for text, elements in zip(texts, evaluate(spark, json_text.array_objects, texts)):
        expected = [
            item if isinstance(item, dict) else None for item in json.loads(text)
        ]
        assert [element and json.loads(element) for element in elements] == expected


def test_with_members_replaces_only_top_level_members(spark, objects):
    def require_unique_keys(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    texts = [json.dumps(item, separators=(",", ":")) for item in objects]
    updated = evaluate(
        spark, lambda text: json_text.with_members(text, city=F.lit('A"')), texts
    )
    for item, text in zip(objects, updated):
        parsed = json.loads(text, object_pairs_hook=require_unique_keys)
        assert json.dumps(parsed, sort_keys=True) == json.dumps(
            item | {"city": 'A"'}, sort_keys=True
        )


def test_member_types_infers_types_from_literal_syntax(spark, objects):
    texts = [json.dumps({"payload": item}) for item in objects]
    texts += ['{"payload":{"a":1e2,"b":-0,"c":1e999,"d":1,"d":"last","D":null}}']
    actual = evaluate(
        spark, lambda text: json_text.member_types(text, "payload"), texts
    )
    for text, members in zip(texts, actual):
        payload = json.loads(text)["payload"]
        assert sorted(members) == sorted(
            (k, TYPE_NAMES[type(v)]) for k, v in payload.items()
        )


def test_member_types_handles_strings_ending_in_a_colon(spark):
    payloads = [
        {"a": "1", "b": "Contact: "},
        {"a:": "1", "b": 1},
        {"a": [":"], "b": ':"'},
    ]
    texts = [
        json.dumps({"payload": item}, separators=(",", " :\t")) for item in payloads
    ]
    invalid = [None, "", '{"payload":{"a":"x:}}', '{"payload":{"a":\x0b"x"}}']
    actual = evaluate(
        spark, lambda text: json_text.member_types(text, "payload"), texts + invalid
    )
    expected = [
        [(k, TYPE_NAMES[type(v)]) for k, v in item.items()] for item in payloads
    ]
    assert actual == expected + [None] * len(invalid)


def test_member_types_uses_fast_path_for_typical_input(spark, monkeypatch):
    error_expr = F.raise_error("marked in full").cast("string")
    monkeypatch.setattr(json_text, "_mark_values", lambda _: error_expr)
    texts = ['{"payload": {"url": "https://homes.example", "id":"7", "price":7}}']
    actual = evaluate(
        spark, lambda text: json_text.member_types(text, "payload"), texts
    )
    assert actual == [[("url", "string"), ("id", "string"), ("price", "integer")]]


def test_members_preserves_source_text_at_any_nesting_depth(spark):
    rng = random.Random(4)

    def serialise(value):
        return json.dumps(
            value, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    objects = [
        {k: serialise(v) for k, v in random_object(rng, 5).items()} for _ in range(300)
    ]
    objects.append({"deep": "[1.50, " * 200 + "-0" + " ]" * 200, "after": "1E+3"})
    texts = [
        " , ".join(f"{serialise(k)} :\t{v}" for k, v in item.items())
        for item in objects
    ]
    texts = [f" {{ {text}\n}} " for text in texts] + [
        '{"a":{},"\\u0061":5}',
        "[{}]",
        '"{}"',
        "1",
    ]
    assert evaluate(spark, json_text.members, texts) == [
        *objects,
        {"a": "5"},
        None,
        None,
        None,
    ]


def test_quote_leading_numbers_preserves_number_format_and_json_validity(spark):
    padding = " " * 100
    cases = {
        '{"0:1": [ 41.0, 2.0], "note": "x\\":[1.0"}': '{"0:1": ["41.0", 2.0], "note": "x\\":[1.0"}',
        f'{{"0:0:"{padding}:{padding}[{padding}41.50],"b":1.50}}': f'{{"0:0:"{padding}:{padding}["41.50"],"b":1.50}}',
        '{"a" : [-1E+3]}': '{"a" : ["-1E+3"]}',
        '{"a":[800]}': '{"a":[800]}',
        '{"a":[01.5]}': '{"a":[01.5]}',
    }
    assert evaluate(spark, json_text.quote_leading_numbers, cases) == list(
        cases.values()
    )


def test_extract_members_distinguishes_strings_from_raw_values_and_keeps_last_duplicate(
    spark,
):
    cases = {
        '{"a":"1.50","b":1.50,"c":0}': (("1.50", None), (None, "1.50")),
        '{"a":{"x":1}, "\\u0061" : "null", "b":[null, "\\""]}': (
            ("null", None),
            (None, '[null, "\\""]'),
        ),
        '{"a":"x","a":null,"B":true}': ((None, None), None),
        " { } ": (None, None),
        '[{"a":1}]': None,
        "5": None,
        None: None,
    }
    actual = evaluate(
        spark, lambda text: json_text.extract_members(text, ["a", "b"]), cases
    )
    assert actual == list(cases.values())
