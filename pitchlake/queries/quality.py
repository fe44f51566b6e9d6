"""Data quality checks and diagnostic reports for staging and the warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.marts import Tables, get_upstream_entities, star_schema
from pitchlake.plans.warehouse import CHECK_RESULTS
from pitchlake.quality import (
    checks,
    declared,
    integrity,
    monitoring,
    payloads,
    reconciliation,
)
from pitchlake.queries.context import (
    resolve_output_dir,
    read_entities,
    read_star_schema,
    read_stored_entities,
)
from pitchlake.sources.inputs import RESOURCES, InputFolder, staging_table
from pitchlake.sources.store import publish


def dq_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all 88 warehouse checks, publish the results, and report each as passed or failed."""
    tables = _stored_tables(
        spark, data_dir, {check.table for check in declared.WAREHOUSE_CHECKS}
    )
    results = checks.run_checks(tables, declared.WAREHOUSE_CHECKS)
    return publish(resolve_output_dir(spark, output_dir), CHECK_RESULTS, results)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each of the 62 columns with a not-null check."""
    suite = declared.checks_of_kind("not_null")
    results = checks.run_checks(
        _stored_tables(spark, data_dir, {check.table for check in suite}), suite
    )
    return results.selectExpr(
        "table_name", "target AS column_name", "failures AS null_rows"
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in the 17 columns with a uniqueness check."""
    suite = declared.checks_of_kind("unique")
    duplicates = checks.find_failing_groups(
        _stored_tables(spark, data_dir, {check.table for check in suite}), suite
    )
    return duplicates.selectExpr(
        "table_name",
        "target AS column_name",
        "values[0] AS repeated_value",
        "occurrences",
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match results outside the three accepted values."""
    suite = declared.checks_of_kind("accepted_values")
    violations = checks.find_failing_groups(read_star_schema(spark, data_dir), suite)
    return violations.selectExpr("table_name", "values[0] AS bad_value", "occurrences")


def dq_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate composite keys in the bridge table and the standings fact table."""
    suite = declared.checks_of_kind("unique_combination")
    duplicates = checks.find_failing_groups(
        read_star_schema(spark, data_dir, ["scorers", "teams"]), suite
    )
    map_expr = "map_from_arrays(split(target, ','), values)"
    columns = dict.fromkeys(column for check in suite for column in check.columns)
    return duplicates.selectExpr(
        "table_name",
        *(f"{map_expr}['{column}'] AS {column}" for column in columns),
        "occurrences",
    )


def dq_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of fact rows that violate any of the five row-level rules."""
    suite = declared.checks_of_kind("expression")
    keys = ("competition_key", "season_key", "match_key", "team_key", "player_key")
    violations = checks.violating_rows(
        read_star_schema(spark, data_dir, ["scorers", "teams"]), suite, keys
    )
    return violations.withColumnRenamed("target", "rule_name")


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity and return orphaned competition, season and team IDs."""
    return integrity.find_orphan_ids(
        read_entities(spark, data_dir, ["scorers", "teams"])
    )


def dq_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fact table's grain and report fan-out from dimension joins."""
    return integrity.check_fact_grains(
        _stored_tables(spark, data_dir, integrity.FACT_GRAINS)
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes that conflict between rows with the same ID."""
    return integrity.find_attribute_conflicts(read_entities(spark, data_dir))


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between published standings and staged match results."""
    return reconciliation.reconcile_standings(read_entities(spark, data_dir))


def player_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer's name, birth date and nationality with the squad data."""
    return reconciliation.reconcile_players(InputFolder(spark, data_dir).staged)


def staging_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staging table has one complete row per source file."""
    inputs = InputFolder(spark, data_dir)
    tables = {
        staging_table(resource): inputs.staged(resource) for resource in RESOURCES
    }
    suite = [check for table in tables for check in declared.staging_checks(table)]
    return checks.run_checks(tables.__getitem__, suite)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the current season's documents as fresh, stale or missing in staging."""
    inputs = InputFolder(spark, data_dir)
    return monitoring.check_freshness(inputs.leagues(), inputs.staged)


def source_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming and staged record counts per document to detect drops before a load."""
    inputs = InputFolder(spark, data_dir)
    return monitoring.compare_volumes(inputs.deliveries(), inputs.staged)


def payload_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values in landed documents that would fail a warehouse integer cast."""
    return payloads.find_invalid_integers(InputFolder(spark, data_dir).deliveries())


def payload_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON paths and types in staging to detect drift that fixed schemas would hide."""
    return payloads.profile_json_schema(InputFolder(spark, data_dir).staged)


def _stored_tables(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> Tables:
    """Return warehouse tables that share materialized entities to avoid reparsing per table."""
    return star_schema(
        spark, read_stored_entities(spark, data_dir, get_upstream_entities(tables))
    )
