"""Freshness and volume monitoring for source documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.operators.coverage import (
    union_staging_tables,
    expected_documents,
    staged_index,
)
from pitchlake.operators.deliveries import DOCUMENT_KEY, filter_loadable
from pitchlake.operators.documents import parse, values_at
from pitchlake.operators.listings import MATCHES, SCORERS, STANDINGS, TEAMS
from pitchlake.relational import aggregate
from pitchlake.sources.inputs import Staging

_MICROSECONDS_PER_HOUR = 3_600_000_000

# Flatten specs whose row counts define a document's volume.
_VOLUME_SPECS = (STANDINGS, MATCHES, SCORERS, TEAMS)


def check_freshness(
    leagues: DataFrame, staging: Staging, stale_after_hours: int = 24
) -> DataFrame:
    """Classify each league's current-season documents as 'fresh', 'stale' or 'missing'.

    Age is measured against the latest ingestion timestamp in staging, so the report does not
    depend on when it is run. Payloads are not read.
    """
    staged = staged_index(staging)
    latest_ingestion = staged.selectExpr("max(ingestion_timestamp)").scalar()
    leagues_as_of = leagues.withColumn("now", latest_ingestion).filter(
        "now IS NOT NULL"
    )
    expected = expected_documents(leagues_as_of.selectExpr("*", "year(now) AS season"))
    age_expr = f"(unix_micros(now) - unix_micros(ingestion_timestamp)) div {_MICROSECONDS_PER_HOUR}"
    state_expr = f"""CASE
        WHEN age_hours >= {stale_after_hours:d} THEN 'stale'
        WHEN age_hours IS NOT NULL THEN 'fresh'
        ELSE 'missing'
    END"""
    return (
        expected.join(staged, list(DOCUMENT_KEY), "left")
        .selectExpr(
            "league", *DOCUMENT_KEY, "ingestion_timestamp", f"{age_expr} AS age_hours"
        )
        .selectExpr("*", f"{state_expr} AS state")
    )


def compare_volumes(deliveries: DataFrame, staging: Staging) -> DataFrame:
    """Compare each incoming document's record count with the staged version it would replace.

    Records are counted map-side, so only the counts are shuffled.
    """
    incoming = aggregate(
        _count_entries(filter_loadable(deliveries), *DOCUMENT_KEY, "object_id"),
        DOCUMENT_KEY,
        "max(object_id) AS object_id",
        "max_by(volume, object_id) AS incoming_volume",
    )
    staged = _count_entries(union_staging_tables(staging), *DOCUMENT_KEY).toDF(
        *DOCUMENT_KEY, "staged_volume"
    )
    verdict_expr = """CASE
        WHEN staged_volume IS NULL THEN 'new'
        WHEN incoming_volume < staged_volume THEN if(incoming_volume = 0, 'emptied', 'shrunk')
        WHEN incoming_volume > staged_volume THEN 'grown'
        ELSE 'same'
    END"""
    volumes = incoming.join(staged, list(DOCUMENT_KEY), "left")
    return volumes.selectExpr("*", f"{verdict_expr} AS verdict")


def _count_entries(documents: DataFrame, *keep_columns: str) -> DataFrame:
    parsed = parse(
        documents, [], keep_columns, arrays=[spec.grain for spec in _VOLUME_SPECS]
    )
    size_cases = ", ".join(
        f"'{spec.resource}', array_size({values_at('document', spec.grain)})"
        for spec in _VOLUME_SPECS
    )
    return parsed.selectExpr(
        *keep_columns, f"coalesce(decode(resource, {size_cases}), 0L) AS volume"
    )
