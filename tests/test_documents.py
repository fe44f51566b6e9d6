"""Tests for parsing and flattening JSON documents. Malformed payloads are synthetic."""

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from pitchlake.operators.documents import Field, FlattenSpec, flatten, flatten_leniently
from pitchlake.relational import literal_rows
from tests.support import build_entities, collect_rows

NESTED_LISTING = FlattenSpec(
    name="nested",
    resource="any",
    grain="a[].b[]",
    fields={
        "head": Field("h.id", "int"),
        "mid": Field("a[].id", "int"),
        "leaf": Field("a[].b[].v.x"),
    },
)


def read(spark, text, spec=NESTED_LISTING, flatten_fn=flatten):
    return collect_rows(
        flatten_fn(literal_rows(spark, [(text,)], "raw_data string"), spec)
    )


def make_single_field_listing(field):
    return FlattenSpec("single", "any", "a[]", {"value": field})


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ('{"a":[{"b":[{"v":{"x":"y"}}],"id":"2"}],"h":{"id":1}}', [(1, 2, "y")]),
        (
            '{"a":[{"b":[null,5,"",[{}],{"v":{"x":true}}]}]}',
            [(None, None, None)] * 4 + [(None, None, "true")],
        ),
        ('{"a":[7,{"id":2,"b":[{"v":[{"x":1}]}]}],"h":"x"}', [(None, 2, None)]),
        ('{"a":[{"b":["{\\"v\\":{\\"x\\":1}}"]}]}', [(None, None, None)]),
        ('{"h":{"id":1},"h":5,"a":[{"id":1,"id":2,"b":[{}]}]}', [(None, 2, None)]),
        ('{"H":{"id":1},"a":[{"ID":2,"b":[{"v":{"X":1}}]}]}', [(None, None, None)]),
        ('{"H":{"id":1},"a":[0,{"ID":2,"b":[{"v":{"X":1}}]}]}', [(None, None, None)]),
        ('{"a":[{"b":[{"v":{"\\u0078":" \\u00e9\\n"}}]}]}', [(None, None, " é\n")]),
        ('{"a":[{"b":{"v":{"x":1}}},{"b":null},{"b":[]},{}]}', []),
        ('[{"a":[{"b":[{}]}]}]', []),
        ("null", []),
    ],
)
def test_flattens_varied_document_structures(spark, text, rows):
    assert read(spark, text) == rows


def test_non_object_document_has_null_header_fields(spark):
    header_spec = FlattenSpec("header", "any", "", {"head": Field("h.id", "int")})
    assert read(spark, "[]", header_spec) == [(None,)]


@pytest.mark.parametrize("neighbour", ["{}", "7"])
def test_string_fields_preserve_number_format_regardless_of_sibling_type(
    spark, neighbour
):
    literals = [
        "1901",
        "1.50",
        "1e3",
        "-0",
        "0",
        "1E400",
        "-1e-400",
        "[1.50]",
        '{"x":-0}',
        "9" * 1200,
    ]
    input_rows = [(f'{{"a":[{neighbour},{{"v":{value}}}]}}',) for value in literals]
    flattened_df = flatten(
        literal_rows(spark, input_rows, "raw_data string"),
        make_single_field_listing(Field("a[].v")),
    )
    assert collect_rows(flattened_df.dropna()) == [(value,) for value in literals]


def test_names_and_groups_differing_only_in_number_format_remain_distinct(spark):
    teams_json = '{"teams":[{"id":1,"name":1.5},{"id":1,"name":1.50},{"id":2,"name":2.50,"area":7}]}'
    entities = build_entities(
        spark, teams=teams_json, matches='{"matches":[{"group":1.1},{"group":1.10}]}'
    )
    names = collect_rows(entities.rows("int_teams"), "team_id", "team_name")
    assert sorted(names) == [(1, "1.5"), (1, "1.50"), (2, "2.50")]
    assert dict(collect_rows(entities.labels("int_teams", "team_name"))) == {
        1: "1.5",
        2: "2.50",
    }
    assert collect_rows(entities.rows("int_matches", "match_group")) == [
        ("1.1",),
        ("1.10",),
    ]


@pytest.mark.parametrize(
    "member",
    [
        f'"deep":{"[" * 3000}"]\\"",1.5{"]" * 3000}',
        f'"long":{"9" * 1200}',
        f'"{"k" * 60_000}":1',
    ],
    ids=["nesting", "number", "key"],
)
def test_reads_documents_exceeding_parser_limits(spark, member):
    text = f'{{{member},"a":[7,{{{member},"id":2,"b":[{{"v":{{"x":1.50}}}}]}}],"h":{{"id":1}}}}'
    assert read(spark, text) == [(1, 2, "1.50")]


def test_counts_round_half_away_from_zero_to_two_decimals(spark):
    text = '{"a":[{"v":0.125},{"v":-0.125},{"v":"1.005"},{"v":2e1},{"v":0.1249999999999999999}]}'
    values = read(
        spark, text, make_single_field_listing(Field("a[].v", "decimal(12,2)"))
    )
    assert values == [
        (Decimal(value),) for value in ("0.13", "-0.13", "1.01", "20", "0.12")
    ]


def test_timestamps_apply_utc_offset_in_all_formats(spark):
    expected_utc_times = {
        "2026-03-01T15:00:00Z": (15, 0),
        "2026-03-01T15:00Z": (15, 0),
        "2026-03-01T15:00+02:00": (13, 0),
        "2026-03-02T01:30:00+02": (23, 30),
        "20260301T150000-0130": (16, 30),
        "2026-03-01T15Z": (15, 0),
        "2026-03-01T15:00:07,25Z": (15, 0, 7, 250_000),
        "2026-03-01 15:00:00": (15, 0),
    }
    text = json.dumps({"a": [{"v": value} for value in expected_utc_times]})
    assert read(
        spark, text, make_single_field_listing(Field("a[].v", "timestamp"))
    ) == [
        (datetime(2026, 3, 1, *time, tzinfo=timezone.utc),)
        for time in expected_utc_times.values()
    ]


@pytest.mark.parametrize(
    "value",
    [
        '"15:00:00"',
        "2026",
        '"2026-03"',
        '"now"',
        '"2026-02-30T15:00Z"',
        '"2026-3-1T15Z"',
    ],
)
def test_invalid_timestamp_raises_cast_error(spark, value):
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        read(
            spark,
            f'{{"a":[{{"v":{value}}}]}}',
            make_single_field_listing(Field("a[].v", "timestamp")),
        )


@pytest.mark.parametrize("neighbour", ["{}", "0"])
@pytest.mark.parametrize(
    "value", ['"x"', '""', "1.5", "2.0", "true", "2147483648", "[1]"]
)
def test_invalid_integer_raises_cast_error(spark, value, neighbour):
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        read(
            spark,
            f'{{"a":[{neighbour},{{"v":{value}}}]}}',
            make_single_field_listing(Field("a[].v", "int")),
        )


def test_invalid_value_in_unselected_field_is_ignored(spark):
    assert read(
        spark, '{"a":[{"id":"x","b":[{"v":{"x":1}}]}]}', NESTED_LISTING.only("leaf")
    ) == [("1",)]


def test_flatten_leniently_flags_invalid_values(spark):
    text = '{"a":[{"v":1},{"v":"x"},{}]}'
    rows = read(
        spark, text, make_single_field_listing(Field("a[].v", "int")), flatten_leniently
    )
    assert rows == [(1, False), (None, True), (None, False)]
