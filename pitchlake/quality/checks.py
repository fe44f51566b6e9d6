"""Declarative data quality checks. Checks on the same table share its scans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchlake.operators.marts import Tables
from pitchlake.operators.sieve import find_duplicate_hashes, filter_by_hashes
from pitchlake.relational import aggregate, literal_rows, explode_flags, union_all

CHECK_ID = ("table_name", "check_name", "target")
_FAILURE_COUNT_SCHEMA = (
    "table_name string, check_name string, target string, failures bigint"
)
REPORT_SCHEMA = f"{_FAILURE_COUNT_SCHEMA}, passed boolean"


@dataclass(frozen=True)
class Check:
    """An assertion about a table. Create one with the factory functions below.

    Rows matching the ``suspect`` predicate are grouped by ``columns``, and each group of more than
    ``allowed`` rows counts as one failure. Without columns, each matching row is a failure.
    """

    table: str
    kind: str
    target: str
    suspect: str
    columns: tuple[str, ...] = ()
    allowed: int = 0


def not_null(table: str, *columns: str) -> list[Check]:
    """Require each of ``columns`` to be non-null."""
    return [Check(table, "not_null", column, f"{column} IS NULL") for column in columns]


def unique(table: str, *columns: str) -> list[Check]:
    """Require each of ``columns`` to be unique on its own. Nulls are ignored."""
    return [
        Check(table, "unique", column, f"{column} IS NOT NULL", (column,), allowed=1)
        for column in columns
    ]


def unique_combination(table: str, *columns: str) -> Check:
    """Require the combination of ``columns`` to be unique. Nulls compare as equal."""
    return Check(
        table, "unique_combination", ",".join(columns), "true", columns, allowed=1
    )


def accepted_values(table: str, column: str, values: Iterable[str]) -> Check:
    """Require ``column`` to be null or one of ``values``."""
    values_sql = ", ".join(map(_sql_literal, values))
    return Check(
        table, "accepted_values", column, f"{column} NOT IN ({values_sql})", (column,)
    )


def rule(table: str, name: str, condition: str) -> Check:
    """Require every row to satisfy the SQL ``condition``. Rows where it evaluates to null pass."""
    return Check(table, "expression", name, f"NOT ({condition})")


def find_failing_groups(
    tables: Tables, checks: Sequence[Check], stored: bool = False
) -> DataFrame:
    """Return one row per failing group with its check, ``values`` as strings and ``occurrences``.

    Each input row is emitted once per check whose predicate it matches, and all tables share one
    aggregation. Hot keys are partially aggregated before the shuffle.

    Tables are scanned once, unless they are ``stored`` and therefore cheap to reread. Uniqueness is
    then tested on hashes first, and only values with duplicate hashes are shuffled and compared.
    """
    direct_checks = {
        index: check
        for index, check in enumerate(checks)
        if not (stored and check.allowed)
    }
    candidates = (
        [_select_candidate_rows(tables, direct_checks)] if direct_checks else []
    )
    if hashed_checks := {
        index: check for index, check in enumerate(checks) if index not in direct_checks
    }:
        values = _select_candidate_rows(tables, hashed_checks)
        group_hash = "xxhash64(number, values)"
        candidates.append(
            filter_by_hashes(
                values, find_duplicate_hashes(values.selectExpr(group_hash)), group_hash
            )
        )
    groups = aggregate(
        union_all(candidates),
        ["int(number) AS number", "values"],
        "count(*) AS occurrences",
    )

    def lookup_by_check(literals: Iterable[str]) -> str:
        return f"array({', '.join(literals)})[number]"

    failing = groups.filter(
        f"occurrences > {lookup_by_check(str(check.allowed) for check in checks)}"
    )
    return failing.selectExpr(
        f"{lookup_by_check(_sql_literal(check.table) for check in checks)} AS table_name",
        f"{lookup_by_check(_sql_literal(check.kind) for check in checks)} AS check_name",
        f"{lookup_by_check(_sql_literal(check.target) for check in checks)} AS target",
        "values",
        "occurrences",
    )


def run_checks(
    tables: Tables, checks: Sequence[Check], stored: bool = False
) -> DataFrame:
    """Return one row for every check, with its ``failures`` count and ``passed`` flag."""
    failures = find_failing_groups(tables, checks, stored).selectExpr(
        *CHECK_ID, "if(size(values) = 0, occurrences, 1) AS failures"
    )
    zero_counts = literal_rows(
        failures.sparkSession,
        [(check.table, check.kind, check.target, 0) for check in checks],
        _FAILURE_COUNT_SCHEMA,
    )
    totals = aggregate(
        failures.unionByName(zero_counts), CHECK_ID, "sum(failures) AS failures"
    )
    return totals.selectExpr("*", "failures = 0 AS passed")


def violating_rows(
    tables: Tables, checks: Sequence[Check], output_columns: Sequence[str]
) -> DataFrame:
    """Return one row per violation of a row-level check, with ``output_columns`` cast to strings.

    Columns missing from a table are filled with null.
    """
    violations = []
    for table in _checked_tables(checks):
        df = tables(table)
        predicates = {
            check.target: check.suspect for check in checks if check.table == table
        }
        output_exprs = (
            f"string({name if name in df.columns else 'NULL'}) AS {name}"
            for name in output_columns
        )
        flagged = explode_flags(df, predicates, "target")
        violations.append(
            flagged.selectExpr(
                f"{_sql_literal(table)} AS table_name", "target", *output_exprs
            )
        )
    return union_all(violations)


def _select_candidate_rows(tables: Tables, checks: Mapping[int, Check]) -> DataFrame:
    """Return the check index (``number``) and grouping ``values`` for each predicate match."""
    candidates = []
    for table in _checked_tables(checks.values()):
        check_exprs = [
            f"if({check.suspect}, {_as_text_array(check.columns)}, NULL) AS `{index}`"
            for index, check in checks.items()
            if check.table == table
        ]
        candidates.append(
            tables(table).selectExpr(*check_exprs).unpivot([], None, "number", "values")
        )
    return union_all(candidates).filter("values IS NOT NULL")


def _checked_tables(checks: Iterable[Check]) -> list[str]:
    return list(dict.fromkeys(check.table for check in checks))


def _as_text_array(columns: Sequence[str]) -> str:
    return f"CAST(array({', '.join(f'string({name})' for name in columns)}) AS array<string>)"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
