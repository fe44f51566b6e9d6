"""Ingest API responses into bronze, load bronze into staging, and audit both steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.functions.json_text import is_valid_json
from pitchlake.operators import deliveries, responses
from pitchlake.operators.coverage import union_staging_tables
from pitchlake.plans import backfill, bronze, staging
from pitchlake.queries.context import resolve_output_dir
from pitchlake.sources.inputs import InputFolder
from pitchlake.sources.object_tree import read_objects


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged response as accept, retry or fail according to the failure policy."""
    classified = responses.classify_responses(InputFolder(spark, data_dir).responses())
    return classified.selectExpr(
        "response_id", "topic", "status_code", "outcome", "action", "detail"
    )


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed document is exactly one strictly valid JSON value."""
    landed = InputFolder(spark, data_dir).deliveries()
    return landed.selectExpr(
        "object_id", "source_file", f"{is_valid_json('raw_data')} AS is_valid"
    )


def bronze_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each logged response's bronze storage location from its topic and date."""
    enriched = responses.with_object_metadata(InputFolder(spark, data_dir).responses())
    return enriched.selectExpr("response_id", *bronze.OBJECT_METADATA)


def extract_to_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the latest valid response per league, season and resource, and list bronze objects."""
    response_stream = InputFolder(spark, data_dir).response_stream()
    objects = bronze.land_responses(
        response_stream, resolve_output_dir(spark, output_dir)
    ).read(bronze.OBJECTS_TABLE)
    return objects.selectExpr(*bronze.OBJECT_DESCRIPTION, "md5(raw_data) AS body_md5")


def bronze_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest valid responses as JSON files and list the files in the output tree."""
    output_root = resolve_output_dir(spark, output_dir)
    bronze.export_responses(InputFolder(spark, data_dir).responses(), output_root)
    files = read_objects(spark, output_root)
    return files.selectExpr("source_file", "byte_count", "md5(raw_data) AS payload_md5")


def staging_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed document's target staging table, or null for an unknown resource."""
    target_expr = f"{deliveries.TARGET_TABLE} AS target_table"
    landed = InputFolder(spark, data_dir).deliveries()
    return landed.selectExpr("object_id", "source_file", "resource", target_expr)


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert of landed documents and return the resulting staging rows."""
    inputs = InputFolder(spark, data_dir)
    merged = deliveries.upsert_documents(
        union_staging_tables(inputs.staged), inputs.deliveries()
    )
    return merged.selectExpr(
        "target_table",
        "source_file",
        "ingestion_timestamp",
        "md5(raw_data) AS payload_md5",
    )


def bronze_to_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed documents into staging and report each row as inserted, updated or kept."""
    inputs = InputFolder(spark, data_dir)
    store = staging.open_staging(
        spark, resolve_output_dir(spark, output_dir), inputs.staged
    )
    return staging.load_deliveries(store, inputs.deliveries())


def staging_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine landed documents that cannot be staged and list their rejection reasons."""
    landed = InputFolder(spark, data_dir).deliveries()
    rejects = staging.quarantine_rejects(landed, resolve_output_dir(spark, output_dir))
    return rejects.selectExpr(
        "object_id", "explode(reasons) AS reason", "source_file", "resource"
    )


def season_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill staging for the configured past seasons and report on each expected document."""
    inputs = InputFolder(spark, data_dir)
    store = staging.open_staging(
        spark, resolve_output_dir(spark, output_dir), inputs.staged
    )
    past_seasons = inputs.seasons()[:-1]
    return backfill.backfill_seasons(
        store, inputs.responses(), inputs.leagues(), past_seasons
    )


def extraction_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record extraction attempts and outcomes per run and topic."""
    response_log = InputFolder(spark, data_dir).responses()
    return bronze.audit_extraction(response_log, resolve_output_dir(spark, output_dir))


def retry_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that were retried too soon, too often, unnecessarily or too few times."""
    return responses.retry_violations(InputFolder(spark, data_dir).responses())
