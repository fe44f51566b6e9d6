"""Tests comparing strict JSON validation with Python's parser. Malformed inputs are synthetic."""

import json
import random

import pytest

from pitchlake.functions.json_text import (
    restore_numbers,
    is_integer,
    is_valid_json,
    parse_preserving_numbers,
)
from tests.datasets import INVALID_JSON_SAMPLES
from tests.support import evaluate, is_strict_json

VALID_JSON = [
    "{}",
    "[]",
    "null",
    "0",
    "-1.5e3",
    '"x"',
    "true",
    ' \t\r\n{"a":1,"a":2}\n',
    "[[],{}]",
]
INVALID_JSON = [
    *INVALID_JSON_SAMPLES,
    None,
    "NaN",
    '{"a":Infinity}',
    "01",
    "+1",
    "1.",
    "1,2",
    "{},{}",
    '{"a":1,}',
    '{"a":1},"b":2',
    '{"a":"line\nbreak"}',
    r'{"a":"\x"}',
    "{} // comment",
    "\ufeff{}",
    "{}\x00",
    '{},{"end":true}]',
    '{"end":[1 2]}',
    '{"end":"\\q"}',
]


def test_validation_requires_exactly_one_strict_json_value(spark):
    results = dict(
        zip(
            VALID_JSON + INVALID_JSON,
            evaluate(spark, is_valid_json("text"), VALID_JSON + INVALID_JSON),
        )
    )
    assert results == {
        **dict.fromkeys(VALID_JSON, True),
        **dict.fromkeys(INVALID_JSON, False),
    }


def test_validation_matches_python_parser_on_fuzzed_documents(spark):
    rng = random.Random(3)
    seed_documents = [
        '{"a":[1,-2.5e+3,{"b":null}],"c":"x\\"\\u00e9","d":true}',
        '[1,"a",[{}]]',
        '"s"',
    ]
    texts = []
    for _ in range(6000):
        chars = list(rng.choice(seed_documents))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", *'{}[]",:\\ 0e.-\n'])
        texts.append("".join(chars))
    results = evaluate(spark, is_valid_json("text"), texts)
    assert [
        text
        for text, is_valid in zip(texts, results)
        if is_valid != is_strict_json(text)
    ] == []
    assert 0.1 < sum(results) / len(texts) < 0.9


def test_document_size_does_not_affect_validity(spark):
    nested = "[" * 5000 + "]" * 5000
    key = "k" * 60_000
    valid = [
        nested,
        f'{{"a":{nested}}}',
        "9" * 1200,
        f'[1.{"5" * 1200}]',
        f'{{"{key}":1,"{key}" :2}}',
    ]
    valid += [
        json.dumps({"\n" * 60_000: key}),
        json.dumps({"ab\\" * 30_000: [{key: {}}]}),
    ]
    invalid = [
        nested[:-1],
        f'["{key}":1]',
        f'{{"{key}\\x":1}}',
        f'{{"a":"{key}":1}}',
        f'"{key}":1',
    ]
    results = evaluate(spark, is_valid_json("text"), valid + invalid)
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_number_preserving_parse_affects_only_numbers_outside_strings(spark):
    texts = [
        r'{"a":1.50,"b":[7,-2e3,true,-0,-0.0],"c":"9.5 \" 1.5","d":1E+2,"e":12345678901234567890}',
        json.dumps(
            [{"name": "x" * 50}, 1] * 20_000 + ["\\" * 50_000, 2.5], separators=",:"
        ),
    ]
    assert (
        evaluate(
            spark, restore_numbers(f"string({parse_preserving_numbers('text')})"), texts
        )
        == texts
    )


@pytest.mark.parametrize(
    ("sql_type", "good", "bad"),
    [
        (
            "int",
            ["7", " +7 ", "-0", "007", "2147483647"],
            ["", "7\n", "\t7", "2.0", "2147483648"],
        ),
        (
            "bigint",
            ["-9223372036854775808"],
            ["9223372036854775808", "٧", "1e3", "true", "- 1"],
        ),
    ],
)
def test_validates_integer_strings(spark, sql_type, good, bad):
    results = evaluate(spark, is_integer("text", sql_type), good + bad)
    assert results == [True] * len(good) + [False] * len(bad)
