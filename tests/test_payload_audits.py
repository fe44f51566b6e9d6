"""Test the payload audits against plain Python implementations, using synthetic invalid values."""

import json
import re
from collections import Counter

import pytest

from pitchlake.quality.payloads import find_invalid_integers, profile_json_schema
from pitchlake.queries.quality import payload_shape_profile, payload_type_audit
from tests.datasets import RESOURCES, delivery, read_rows
from tests.support import (
    assert_same_rows,
    create_delivery_df,
    is_strict_json,
    collect_rows,
    build_staging_from_documents,
)

_HEADER_PATHS = ["competition.id", "season.id"]
_MATCH_PATHS = (
    "id matchday competition.id season.id homeTeam.id awayTeam.id referees[].id"
)
_SCORE_PATHS = "score.fullTime.home score.fullTime.away"
_SCORER_PATHS = "player.id player.shirtNumber team.id"
_STANDINGS_ENTRY_PATHS = "team.id position playedGames won draw lost points goalsFor goalsAgainst goalDifference"
INTEGER_PATHS = {
    "matches": [
        f"matches[].{leaf}" for leaf in f"{_MATCH_PATHS} {_SCORE_PATHS}".split()
    ],
    "teams": [f"teams[].{leaf}" for leaf in ("id", "area.id", "squad[].id")]
    + _HEADER_PATHS,
    "scorers": [f"scorers[].{leaf}" for leaf in _SCORER_PATHS.split()] + _HEADER_PATHS,
    "standings": [
        f"standings[].table[].{leaf}" for leaf in _STANDINGS_ENTRY_PATHS.split()
    ]
    + _HEADER_PATHS,
}


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
def test_type_audit_matches_python_reference(request, spark, inputs):
    input_dir = request.getfixturevalue(inputs)
    expected_counts = Counter(
        (row["object_id"], path, text, row["source_file"])
        for row in {
            row["object_id"]: row for row in read_rows(input_dir, "bronze_objects")
        }.values()
        if is_strict_json(row["raw_data"])
        for path in INTEGER_PATHS.get(row["resource"], [])
        for text in _extract_strings_at_path(
            json.loads(row["raw_data"], parse_float=str), path.split(".")
        )
        if not re.fullmatch(r" *[+-]?[0-9]+ *", text)
    )
    actual = collect_rows(payload_type_audit(spark, input_dir))
    assert_same_rows(
        actual, [(*finding, count) for finding, count in expected_counts.items()]
    )


def test_type_audit_checks_exactly_the_integer_paths_of_each_resource(spark):
    all_paths = sorted({path for paths in INTEGER_PATHS.values() for path in paths})
    cases = [(resource, path) for resource in RESOURCES for path in all_paths]
    rows = [
        delivery(n, resource, _nest_at_path(path, "n/a"))
        for n, (resource, path) in enumerate(cases)
    ]
    actual = collect_rows(
        find_invalid_integers(create_delivery_df(spark, rows)), "object_id", "json_path"
    )
    expected = [
        (n, path)
        for n, (resource, path) in enumerate(cases)
        if path in INTEGER_PATHS[resource]
    ]
    assert_same_rows(actual, expected)


def test_invalid_values_are_reported_verbatim(spark):
    matchdays = [
        "1.50",
        "1.50",
        "1e3",
        "2.0",
        '" x"',
        '""',
        "true",
        "2147483648",
        '" +7 "',
        "null",
    ]
    elements = ",".join(
        f'{{"id":2147483648,"matchday":{matchday}}}' for matchday in matchdays
    )
    row = delivery(1, "matches", f'{{"matches":[{elements}]}}')
    findings_df = find_invalid_integers(create_delivery_df(spark, [row, row]))
    actual = dict(collect_rows(findings_df, "bad_value", "occurrences"))
    assert actual == {
        "1.50": 2,
        "1e3": 1,
        "2.0": 1,
        " x": 1,
        "": 1,
        "true": 1,
        "2147483648": 1,
    }


def test_huge_numbers_and_arrays_are_reported_verbatim(spark):
    literals = ["1E400", "[1.50]", '["1.50"]', "9" * 1200]
    rows = [
        delivery(n, "teams", f'{{"teams":[{{"id":{literal}}}]}}')
        for n, literal in enumerate(literals)
    ]
    actual = collect_rows(
        find_invalid_integers(create_delivery_df(spark, rows)), "object_id", "bad_value"
    )
    assert sorted(actual) == list(enumerate(literals))


def test_schema_profile_handles_unpaired_surrogates_and_huge_numbers(spark):
    staging = build_staging_from_documents(
        spark, teams=f'{{"\\ud800":{"9" * 5000},"\\udc00":1}}'
    )
    actual = collect_rows(profile_json_schema(staging).drop("table_name"))
    assert sorted(actual) == [("$", "object", 1, 1), ("$.?", "number", 2, 1)]


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
def test_schema_profile_matches_recursive_traversal(request, spark, inputs):
    input_dir = request.getfixturevalue(inputs)
    occurrences = Counter()
    document_counts = Counter()
    for table in (f"{resource}_raw" for resource in RESOURCES):
        for row in read_rows(input_dir, table):
            fields = [
                (table, *field)
                for field in _walk_json(json.loads(row["raw_data"]), "$")
            ]
            occurrences.update(fields)
            document_counts.update(set(fields))
    expected = [
        (*field, count, document_counts[field]) for field, count in occurrences.items()
    ]
    assert_same_rows(collect_rows(payload_shape_profile(spark, input_dir)), expected)


def test_schema_profile_counts_document_once_for_colliding_paths(spark):
    staging = build_staging_from_documents(
        spark, teams='{"a":"lost","\\u0061":{"b":1},"a.b":2.5,"":[[]]}'
    )
    assert_same_rows(
        collect_rows(profile_json_schema(staging).drop("table_name")),
        [
            ("$", "object", 1, 1),
            ("$.a", "object", 1, 1),
            ("$.a.b", "number", 2, 1),
            ("$.", "array", 1, 1),
            ("$.[]", "array", 1, 1),
        ],
    )


def test_schema_profile_handles_nesting_beyond_recursion_limit(spark):
    depth = 12_000
    innermost = r'{"a":"lost","a":-1.5e+3,"]\\":"\"{","t":true,"n":null}'
    staging = build_staging_from_documents(
        spark, teams="[" * depth + innermost + "]" * depth
    )
    suffix_expr = f"substr(json_path, {2 * depth + 2})"
    actual = Counter(
        collect_rows(
            profile_json_schema(staging).selectExpr(
                suffix_expr, "json_type", "occurrences"
            )
        )
    )
    assert actual == {
        ("", "array", 1): depth,
        ("", "object", 1): 1,
        (".a", "number", 1): 1,
        (".]\\", "string", 1): 1,
        (".t", "boolean", 1): 1,
        (".n", "null", 1): 1,
    }


def _extract_strings_at_path(value, segments):
    if not segments:
        if value is not None:
            yield value if isinstance(value, str) else json.dumps(value)
    elif isinstance(value, dict):
        child = value.get(segments[0].removesuffix("[]"))
        if not segments[0].endswith("[]"):
            yield from _extract_strings_at_path(child, segments[1:])
        elif isinstance(child, list):
            for element in child:
                yield from _extract_strings_at_path(element, segments[1:])


def _nest_at_path(path, value):
    for segment in reversed(path.split(".")):
        value = {
            segment.removesuffix("[]"): [value] if segment.endswith("[]") else value
        }
    return value


def _walk_json(value, path):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, type_names.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from _walk_json(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from _walk_json(element, f"{path}[]")
