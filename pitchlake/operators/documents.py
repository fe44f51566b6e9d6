"""Flatten JSON documents into typed rows.

A path identifies a value in a document: ``season.id`` is a nested field, and
``teams[].squad[].id`` traverses two arrays. The same parsing rules apply everywhere:

* A path resolves to null if a key is missing, the value is null or the parent is not an object.
* A non-array value has no elements. All fields of a non-object element are null.
* If a key is duplicated, its last value is used.
* A number read as a string keeps its original formatting, including ``1.50``, ``1e3`` and ``-0``.
* Values are read as strings and then cast, so ``"7"`` becomes 7, while ``"x"`` or ``1.5`` in an
  integer field fails the job. So does a timestamp that is not in ISO 8601 format.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from pitchlake.functions.instants import normalize_instant
from pitchlake.functions.json_text import restore_numbers, parse_preserving_numbers
from pitchlake.runtime import configure

# Matches ``from_json`` output for a fractional or very large number, an array or an object, with
# one value per line. In a string field, 0 is also ambiguous because it may have been -0.
_REFORMATTED_VALUE_PATTERN = r'-?\d++\.[\dE-]++\n|"-?Infinity|[\[{]'
_AMBIGUOUS_VALUE_PATTERNS = {
    "string": rf"\n(?:0\n|{_REFORMATTED_VALUE_PATTERN})",
    "decimal": rf"\n(?:{_REFORMATTED_VALUE_PATTERN})",
}


@dataclass(frozen=True)
class Field:
    """The path to a value in a document and its target data type."""

    path: str
    type: str = "string"

    def converted(self, text_expr: str, cast_function: str = "CAST") -> str:
        """Return a SQL expression that casts ``text_expr`` to the field's type."""
        return f"{cast_function}({normalize_instant(text_expr) if self.type == 'timestamp' else text_expr} AS {self.type})"


@dataclass(frozen=True)
class FlattenSpec:
    """Defines how to flatten a resource's documents to one row per element of the ``grain`` arrays.

    An empty grain yields one row per document. A field may belong to the element or any enclosing
    object. A field in an array nested within the element has an array type and holds all values.
    """

    name: str
    resource: str
    grain: str
    fields: Mapping[str, Field]

    def only(self, *columns: str) -> FlattenSpec:
        """Return a copy of this spec pruned to ``columns``. Omitted fields are not parsed."""
        return replace(self, fields={column: self.fields[column] for column in columns})

    def conversions(self) -> list[str]:
        """Return the expressions that cast :func:`flatten_text` columns to their target types."""
        return [
            f"{field.converted(name)} AS {name}" for name, field in self.fields.items()
        ]


def flatten(
    documents: DataFrame, listing: FlattenSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten documents into the ``keep`` columns followed by the typed fields of ``listing``.

    ``documents`` must have ``raw_data`` or the ``document`` column from :func:`parse_for_specs`.
    """
    df, text_exprs = _unnest(documents, listing, keep)
    cast_exprs = (
        f"{field.converted(text_exprs[name])} AS {name}"
        for name, field in listing.fields.items()
    )
    return df.selectExpr(*keep, *cast_exprs)


def flatten_text(
    documents: DataFrame, listing: FlattenSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`flatten`, but skip casts and add the innermost array index ``element_index``."""
    df, text_exprs = _unnest(documents, listing, keep)
    index_columns = ["element_index"] if listing.grain else []
    return df.selectExpr(
        *keep,
        *(f"{expr} AS {name}" for name, expr in text_exprs.items()),
        *index_columns,
    )


def flatten_leniently(
    documents: DataFrame, listing: FlattenSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`flatten`, but a failed cast yields null and flags the row ``unconvertible``."""
    cast_exprs = {
        name: field.converted(name, "try_cast")
        for name, field in listing.fields.items()
    }
    any_cast_failed = " OR ".join(
        f"{name} IS NOT NULL AND {expr} IS NULL" for name, expr in cast_exprs.items()
    )
    return flatten_text(documents, listing, keep).selectExpr(
        *keep,
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        f"{any_cast_failed} AS unconvertible",
    )


def parse_for_specs(
    documents: DataFrame, specs: Sequence[FlattenSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse all fields required by ``specs`` in a single pass."""
    fields = [field for spec in specs for field in spec.fields.values()]
    return parse(documents, fields, keep, arrays=[spec.grain for spec in specs])


def parse(
    documents: DataFrame,
    fields: Iterable[Field],
    keep: Sequence[str] = (),
    arrays: Sequence[str] = (),
) -> DataFrame:
    """Parse the valid JSON in ``raw_data`` into ``document``, a struct with string leaf fields.

    The struct contains only ``fields`` and ``arrays`` (paths that end in ``[]``).

    ``from_json`` is Spark's fastest parser, but it drops a whole array if one element mismatches
    the schema, reformats numbers and has size limits. Potentially affected documents fall back to
    variant parsing, which is lossless and about half as fast. Integers and timestamps need no
    formatting check, since a reformatted value casts to the same result as the original.
    """
    configure(documents.sparkSession)
    fields = list(fields)
    paths = [*(field.path for field in fields), *filter(None, arrays)]
    schema = f"struct<{_struct_fields_ddl(paths)},_misfit:string>"
    from_json_expr = (
        f"from_json(raw_data, '{schema}', map('columnNameOfCorruptRecord', '_misfit'))"
    )
    variant_expr = f"try_cast({parse_preserving_numbers('raw_data')} AS {schema})"
    fallback_expr = f"transform(array({variant_expr}), node -> {_strip_number_markers('node', [*paths, '_misfit'])})[0]"

    fallback_conditions = ["quick._misfit IS NOT NULL"]
    for type_prefix, pattern in _AMBIGUOUS_VALUE_PATTERNS.items():
        if paths_to_check := dict.fromkeys(
            field.path for field in fields if field.type.startswith(type_prefix)
        ):
            value_exprs = ", ".join(values_at("quick", path) for path in paths_to_check)
            fallback_conditions.append(
                rf"concat_ws('\n', '', {value_exprs}, '') RLIKE r'{pattern}'"
            )
    parse_expr = f"transform(array({from_json_expr}), quick -> if({' OR '.join(fallback_conditions)}, {fallback_expr}, quick))"
    # The generator blocks predicate pushdown; each pushed-down filter would reparse the document.
    return documents.selectExpr(*keep, f"explode({parse_expr}) AS document")


def values_at(document: str, path: str) -> str:
    """Return SQL for all values at ``path`` in a parsed ``document``, as a flat array or null."""
    expr, in_array = document, False
    for segment in path.split("."):
        expr = f"{expr}.{_quote_path(segment.removesuffix('[]'))}"
        if segment.endswith("[]"):
            expr = f"flatten(array_compact({expr}))" if in_array else expr
            in_array = True
    return expr if in_array else f"array({expr})"


def _unnest(
    documents: DataFrame, listing: FlattenSpec, keep: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Explode documents to the spec's grain; return the rows and each field's string expression."""
    df = (
        documents
        if "document" in documents.columns
        else parse_for_specs(documents, [listing], keep)
    )
    node, ancestor_columns = "document", []
    paths = {name: field.path for name, field in listing.fields.items()}
    for array_path in filter(None, listing.grain.removesuffix("[]").split("[].")):
        array_expr = f"{node}.{_quote_path(array_path)}"
        parent_columns = [
            name
            for name, path in paths.items()
            if not path.startswith(f"{array_path}[].")
        ]
        if parent_columns:
            # Project parent fields first to avoid copying the whole parent struct to every element.
            parent_exprs = [
                f"{_text_at(node, paths.pop(name))} AS {name}"
                for name in parent_columns
            ]
            df = df.selectExpr(
                *keep, *ancestor_columns, *parent_exprs, f"{array_expr} AS elements"
            )
            array_expr = "elements"
            ancestor_columns = ancestor_columns + parent_columns
        # With a plain explode, Spark adds an empty-array filter that re-evaluates the input.
        explode_expr = f"posexplode_outer({array_expr}) AS (element_index, element)"
        df = df.selectExpr(*keep, *ancestor_columns, explode_expr).filter(
            "element_index IS NOT NULL"
        )
        node = "element"
        paths = {
            name: path.removeprefix(f"{array_path}[].") for name, path in paths.items()
        }
    text_exprs = {name: name for name in listing.fields}
    text_exprs.update((name, _text_at(node, path)) for name, path in paths.items())
    return df, text_exprs


def _text_at(node: str, path: str) -> str:
    return values_at(node, path) if "[]" in path else f"{node}.{_quote_path(path)}"


def _struct_fields_ddl(paths: Sequence[str]) -> str:
    """Return the field DDL for the minimal struct type that contains ``paths``."""
    field_ddls = []
    for segment, subpaths in _group_by_first_segment(paths).items():
        if segment.endswith("[]"):
            field_ddls.append(
                f"`{segment.removesuffix('[]')}`:array<struct<{_struct_fields_ddl(subpaths)}>>"
            )
        else:
            field_ddls.append(
                f"`{segment}`:struct<{_struct_fields_ddl(subpaths)}>"
                if subpaths
                else f"`{segment}`:string"
            )
    return ",".join(field_ddls)


def _strip_number_markers(node: str, paths: Sequence[str]) -> str:
    """Return SQL that restores the original number literals in variant-parsed struct ``node``."""
    struct_args = []
    for segment, subpaths in _group_by_first_segment(paths).items():
        name = segment.removesuffix("[]")
        field_expr = f"{node}.`{name}`"
        if segment.endswith("[]"):
            value_expr = f"transform({field_expr}, item -> {_strip_number_markers('item', subpaths)})"
        else:
            value_expr = (
                _strip_number_markers(field_expr, subpaths)
                if subpaths
                else restore_numbers(field_expr)
            )
        struct_args.append(f"'{name}', {value_expr}")
    return f"named_struct({', '.join(struct_args)})"


def _group_by_first_segment(paths: Sequence[str]) -> dict[str, list[str]]:
    subpaths_by_segment: dict[str, list[str]] = {}
    for path in paths:
        segment, _, subpath = path.partition(".")
        subpaths_by_segment.setdefault(segment, []).extend([subpath] if subpath else [])
    return subpaths_by_segment


def _quote_path(path: str) -> str:
    return ".".join(f"`{segment}`" for segment in path.split("."))
