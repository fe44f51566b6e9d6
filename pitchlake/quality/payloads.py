"""Audit raw JSON payloads for invalid values and schema drift."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pitchlake.functions.json_text import is_integer, is_valid_json
from pitchlake.operators.coverage import union_staging_tables
from pitchlake.operators.deliveries import KNOWN_RESOURCE
from pitchlake.operators.documents import Field, parse, values_at
from pitchlake.operators.listings import COUNT, ID, INT, FLATTEN_SPECS
from pitchlake.relational import aggregate
from pitchlake.sources.inputs import RESOURCES, Staging

_SCHEMA_PROFILE_KEY = ("table_name", "json_path", "json_type")
_BRACKET_OR_SCALAR = r'[\[\]{}]|"[^"\\]*(?:\\.[^"\\]*)*"|[\w.+-]+'


def find_invalid_integers(deliveries: DataFrame) -> DataFrame:
    """Return values that would fail a warehouse integer cast, per delivery and JSON path.

    Paths come from the flatten specs, so the audit stays in sync with them. Superseded deliveries
    are also checked. Only the violations are shuffled.
    """
    fields = {resource: _integer_fields(resource) for resource in RESOURCES}
    documents = parse(
        deliveries.filter(f"{KNOWN_RESOURCE} AND {is_valid_json('raw_data')}"),
        # Parse these like decimal fields to preserve the original text of invalid values.
        (
            Field(field.path, COUNT)
            for resource in RESOURCES
            for field in fields[resource]
        ),
        keep=["object_id", "source_file", "resource"],
    )

    def build_violations_expr(field: Field) -> str:
        is_invalid = f"value IS NOT NULL AND NOT {is_integer('value', field.type)}"
        invalid_values = (
            f"filter({values_at('document', field.path)}, value -> {is_invalid})"
        )
        violation_struct = (
            f"named_struct('json_path', '{field.path}', 'bad_value', value)"
        )
        return f"transform({invalid_values}, value -> {violation_struct})"

    resource_cases = " ".join(
        f"WHEN '{resource}' THEN array({', '.join(map(build_violations_expr, fields[resource]))})"
        for resource in RESOURCES
    )
    violations_expr = (
        f"flatten(array_compact(CASE resource {resource_cases} END)) AS found"
    )
    deduplicated = documents.selectExpr(
        "object_id", "source_file", violations_expr
    ).distinct()
    return aggregate(
        deduplicated.selectExpr(
            "object_id", "source_file", "inline_outer(found)"
        ).filter("json_path IS NOT NULL"),
        ["object_id", "json_path", "bad_value", "source_file"],
        "count(*) AS occurrences",
    )


def profile_json_schema(staging: Staging) -> DataFrame:
    """Count occurrences and documents per staging table, JSON path and type, at any depth.

    No Spark built-in traverses arbitrarily nested JSON, so tasks traverse documents in Python.
    Partial counts are computed per Arrow batch and summed by Spark. Unpaired surrogates in keys
    are replaced with ``?``, consistent with Spark.
    """

    def parse_json(text: str) -> object:
        try:
            return json.loads(text, parse_int=len)
        except RecursionError:
            stack = [[]]
            for token in re.findall(_BRACKET_OR_SCALAR, text):
                if token in ("[", "{"):
                    stack.append([])
                elif token in ("]", "}"):
                    items = stack.pop()
                    stack[-1].append(
                        items if token == "]" else dict(zip(items[::2], items[1::2]))
                    )
                else:
                    stack[-1].append(parse_json(token))
            return stack[0][0]

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        for batch in batches:
            occurrences, document_counts = Counter(), Counter()
            for table, payload in zip(
                batch["table_name"].to_pylist(), batch["raw_data"]
            ):
                path_type_counts = Counter()
                pending = [("$", [parse_json(payload.as_py())])]
                while pending:
                    path, values = pending.pop()
                    type_counts = Counter(map(type, values))
                    for value_type, count in type_counts.items():
                        path_type_counts[
                            table, path, json_types.get(value_type, "number")
                        ] += count
                    if list in type_counts:
                        items = [
                            item
                            for value in values
                            if type(value) is list
                            for item in value
                        ]
                        pending.append((f"{path}[]", items))
                    if dict in type_counts:
                        objects = [value for value in values if type(value) is dict]
                        for key in set().union(*objects):
                            field_values = [
                                value[key] for value in objects if key in value
                            ]
                            sanitized_key = key.encode(errors="replace").decode()
                            pending.append((f"{path}.{sanitized_key}", field_values))
                occurrences.update(path_type_counts)
                document_counts.update(path_type_counts.keys())
            if occurrences:
                rows = [
                    (*group_key, count, document_counts[group_key])
                    for group_key, count in occurrences.items()
                ]
                yield pa.record_batch(
                    list(zip(*rows)), [*_SCHEMA_PROFILE_KEY, "occurrences", "documents"]
                )

    staged = union_staging_tables(staging).selectExpr(
        "target_table AS table_name", "raw_data"
    )
    partial_counts = staged.mapInArrow(
        profile_batches,
        "table_name string, json_path string, json_type string, occurrences long, documents long",
    )
    return aggregate(
        partial_counts,
        _SCHEMA_PROFILE_KEY,
        "sum(occurrences) AS occurrences",
        "sum(documents) AS documents",
    )


def _integer_fields(resource: str) -> list[Field]:
    """Return the distinct integer fields of a resource."""
    return list(
        dict.fromkeys(
            field
            for spec in FLATTEN_SPECS
            for field in spec.fields.values()
            if spec.resource == resource and field.type in (ID, INT)
        )
    )
