"""Build the 19 warehouse tables from staging, with or without the quality gate."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from pitchlake.operators.entities import (
    ENTITY_COLUMNS,
    Entities,
    StoredEntities,
    from_documents,
    parsed_once,
)
from pitchlake.operators.gains import change_report, compute_deltas
from pitchlake.operators.marts import MARTS, Tables, define_table
from pitchlake.operators.sieve import find_duplicate_hashes, filter_by_hashes
from pitchlake.quality.checks import REPORT_SCHEMA, Check, run_checks
from pitchlake.quality.declared import WAREHOUSE_CHECKS
from pitchlake.relational import aggregate, literal_rows, row_counts, union_all
from pitchlake.runtime import map_concurrently, materialize
from pitchlake.sources.inputs import Staging
from pitchlake.sources.store import TableStore

logger = logging.getLogger(__name__)

CHECK_RESULTS = "quality/check_results"
BUILD_REPORT = "quality/build_report"

# Tables in a stage depend only on earlier stages and are built concurrently.
BUILD_STAGES = (
    (*ENTITY_COLUMNS, "dim_date"),
    ("dim_competitions", "dim_seasons", "dim_teams", "dim_players"),
    ("bridge_player_team_season", "fct_matches", "fct_scorers", "fct_standings"),
    ("fct_team_matches",),
)
TABLES = tuple(table for stage in BUILD_STAGES for table in stage)
MART_TABLES = tuple(table for table in TABLES if table not in ENTITY_COLUMNS)

# Serializes an entire row to JSON. Only equal rows produce the same string.
_ROW_JSON_EXPR = (
    "to_json(struct(*), map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
)

_BUILD_RESULT_SCHEMA = "table_name string, layer string, status string, row_count bigint, failed_checks int"


class _BuildResult(NamedTuple):
    """A row of the build report."""

    table_name: str
    layer: str
    status: str = "skipped"
    row_count: int | None = None
    failed_checks: int | None = None


def get_layer(table: str) -> str:
    """Return 'intermediate' for an entity table and 'marts' otherwise."""
    return "intermediate" if table in ENTITY_COLUMNS else "marts"


def stored_name(table: str) -> str:
    """Return a warehouse table's name in the store, which is also its relative path."""
    return f"{get_layer(table)}/{table}"


def validate_table_names(tables: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``tables`` is empty or contains an unknown table name."""
    if not tables or set(tables) - set(TABLES):
        raise ValueError(
            f"Cannot build {list(tables)}; the tables are {', '.join(TABLES)}."
        )


def warehouse_tables(store: TableStore) -> Tables:
    """Return a reader that loads built warehouse tables by unqualified name."""
    return lambda table: store.read(stored_name(table)).drop("source_file")


def warehouse_entities(store: TableStore) -> Entities:
    """Return the stored entity tables, so that analyses do not have to parse documents."""
    return StoredEntities(warehouse_tables(store))


def register_views(store: TableStore) -> None:
    """Register each built table as a temporary view under its unqualified name."""
    for table in TABLES:
        if stored_name(table) in store:
            store.read(stored_name(table)).createOrReplaceTempView(table)


def build_warehouse(
    spark: SparkSession,
    staging: Staging,
    warehouse_dir: str,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Build and validate each table, skipping tables downstream of a failed check.

    A failing table is still written, for inspection. Downstream tables are 'skipped' and keep their
    previous version. Tables, check results and the returned report are committed together.
    """
    store = TableStore(spark, warehouse_dir)
    build_results = {table: _BuildResult(table, get_layer(table)) for table in TABLES}
    check_results: list[Row] = []

    def dependencies_passed(table: str) -> bool:
        return all(
            build_results[dep].status == "passed" for dep in _get_dependencies(table)
        )

    for stage in BUILD_STAGES:
        ready_tables = list(filter(dependencies_passed, stage))
        _write_tables(store, staging, ready_tables)
        counts, stage_results = _count_and_check(store, ready_tables, checks)
        check_results += stage_results
        for table in ready_tables:
            num_failed = sum(
                row.table_name == table and not row.passed for row in stage_results
            )
            status = "failed" if num_failed else "passed"
            build_results[table] = _BuildResult(
                table, get_layer(table), status, counts[table], num_failed
            )
            logger.info(
                "Built %s: %d rows, %d failed checks", table, counts[table], num_failed
            )

    store.replace(CHECK_RESULTS, literal_rows(spark, check_results, REPORT_SCHEMA))
    store.replace(
        BUILD_REPORT, literal_rows(spark, build_results.values(), _BUILD_RESULT_SCHEMA)
    )
    store.commit()
    return store.read(BUILD_REPORT)


def refresh_warehouse(
    spark: SparkSession, staging: Staging, warehouse_dir: str
) -> TableStore:
    """Replace all tables in one commit, without running quality checks."""
    store = TableStore(spark, warehouse_dir)
    for stage in BUILD_STAGES:
        _write_tables(store, staging, stage)
    store.commit()
    return store


def rebuild_tables(
    spark: SparkSession, staging: Staging, warehouse_dir: str, selected: Sequence[str]
) -> DataFrame:
    """Rebuild the ``selected`` tables and everything downstream, without running quality checks.

    Marts read the stored tables, even stale ones. Other tables are left unchanged. Returns each
    table's ``action`` ('chosen', 'dependent' or 'kept') and a summary of its row changes.
    """
    validate_table_names(selected)
    store = TableStore(spark, warehouse_dir)
    actions = {}
    for table in TABLES:
        is_downstream = any(actions[dep] != "kept" for dep in _get_dependencies(table))
        actions[table] = (
            "chosen" if table in selected else "dependent" if is_downstream else "kept"
        )
    to_rebuild = [table for table in TABLES if actions[table] != "kept"]
    read_table = warehouse_tables(store)
    before = {
        table: read_table(table) for table in TABLES if stored_name(table) in store
    }
    if missing := {dep for table in to_rebuild for dep in _get_dependencies(table)} - {
        *before,
        *to_rebuild,
    }:
        raise ValueError(
            f"{warehouse_dir} lacks {', '.join(sorted(missing))}; choose them too."
        )

    for stage in BUILD_STAGES:
        _write_tables(store, staging, [table for table in stage if table in to_rebuild])
    store.commit()

    deltas = {}
    for table in to_rebuild:
        new_df = read_table(table)
        old_df = before.setdefault(table, new_df.limit(0))
        deltas[table] = compute_deltas(_hash_rows(old_df), _hash_rows(new_df))
    actions_df = literal_rows(
        spark, actions.items(), "table_name string, action string"
    )
    return actions_df.join(change_report(before, deltas), "table_name", "left").fillna(
        0
    )


def table_sizes(store: TableStore) -> DataFrame:
    """Return the layer, row count and distinct row count of each warehouse table.

    Only rows with duplicate hashes are compared in full, as JSON so all tables share one shuffle.
    """
    table_dfs = {table: warehouse_tables(store)(table) for table in TABLES}
    hash_exprs = {table: f"xxhash64('{table}', struct(*))" for table in TABLES}
    hashes = union_all(
        table_dfs[table].selectExpr(f"{hash_exprs[table]} AS hash") for table in TABLES
    )
    duplicate_hashes = materialize(find_duplicate_hashes(hashes))
    candidates = union_all(
        filter_by_hashes(
            table_dfs[table], duplicate_hashes, hash_exprs[table]
        ).selectExpr(f"'{table}' AS table_name", f"{_ROW_JSON_EXPR} AS content")
        for table in TABLES
    )
    duplicate_counts = aggregate(
        candidates, candidates.columns, "count(*) - 1 AS surplus"
    ).drop("content")
    counts = aggregate(
        union_all([row_counts(table_dfs), duplicate_counts], fill=True),
        ["table_name"],
        "sum(row_count) AS row_count",
        "sum(coalesce(row_count, -surplus)) AS distinct_rows",
    )
    layers = [(table, get_layer(table)) for table in TABLES]
    layers_df = literal_rows(store.spark, layers, "table_name string, layer string")
    return layers_df.join(counts, "table_name", "left").fillna(0)


def _hash_rows(df: DataFrame) -> DataFrame:
    """Return each row's SHA-256 digest, used in place of the row when only counts are needed."""
    return df.selectExpr(f"unhex(sha2({_ROW_JSON_EXPR}, 256)) AS digest")


def _get_dependencies(table: str) -> Sequence[str]:
    return MARTS[table].needs if table in MARTS else ()


def _write_tables(store: TableStore, staging: Staging, tables: Sequence[str]) -> None:
    spark = store.spark
    with parsed_once(
        spark, staging, [name for name in tables if name in ENTITY_COLUMNS]
    ) as parsed:
        entities = from_documents(parsed)

        def write_table(table: str) -> None:
            df = define_table(spark, table, entities, warehouse_tables(store))
            store.replace(stored_name(table), df)

        map_concurrently(spark, tables, write_table)


def _count_and_check(
    store: TableStore, tables: Sequence[str], checks: Sequence[Check]
) -> tuple[dict[str, int], list[Row]]:
    """Return row counts and check results for the stored ``tables``, using a single query."""
    count_checks = [Check(table, "row_count", "*", suspect="true") for table in tables]
    checks_to_run = [
        *count_checks,
        *(check for check in checks if check.table in tables),
    ]
    results = (
        run_checks(warehouse_tables(store), checks_to_run, stored=True).collect()
        if checks_to_run
        else []
    )
    counts = {
        row.table_name: row.failures for row in results if row.check_name == "row_count"
    }
    return counts, [row for row in results if row.check_name != "row_count"]
