"""Streaming jobs. Each consumes files not yet processed for ``output_dir`` and returns its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.coverage import staged_digests
from pitchlake.operators.deliveries import DOCUMENT_KEY
from pitchlake.plans.staging import ARRIVALS_TABLE, get_staging_tables
from pitchlake.queries.context import resolve_output_dir
from pitchlake.sources.inputs import InputFolder
from pitchlake.streaming import health, rankings, staging


def staging_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream landed documents into staging and return each row with its source object ID."""
    inputs = InputFolder(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    store = staging.stream_into_staging(
        inputs.delivery_stream(), output_root, inputs.staged
    )
    staged = staged_digests(get_staging_tables(store)).join(
        store.read(ARRIVALS_TABLE), list(DOCUMENT_KEY), "left"
    )
    return staged.selectExpr(
        "target_table", "source_file", "object_id", "ingestion_timestamp", "payload_md5"
    )


def live_table_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update league tables, retracting results corrected by newer documents."""
    delivery_stream = InputFolder(spark, data_dir).delivery_stream()
    return rankings.LEAGUE_TABLES.follow(
        delivery_stream, resolve_output_dir(spark, output_dir)
    )


def top_scorers_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the top ten contributors per competition and season."""
    delivery_stream = InputFolder(spark, data_dir).delivery_stream()
    return rankings.TOP_SCORERS.follow(
        delivery_stream, resolve_output_dir(spark, output_dir)
    )


def api_health_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update rate limit and outage counts in ten-minute windows."""
    response_stream = InputFolder(spark, data_dir).response_stream()
    return health.watch_api_health(
        response_stream, resolve_output_dir(spark, output_dir)
    )
