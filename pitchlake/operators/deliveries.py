"""Validate and deduplicate landed documents, and route them to their staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.functions.json_text import is_valid_json
from pitchlake.relational import get_latest_records, with_shuffle_reuse
from pitchlake.sources.inputs import RESOURCES, staging_table

DOCUMENT_KEY = ("resource", "source_file")

KNOWN_RESOURCE = f"(resource IS NOT NULL AND resource IN {RESOURCES})"

# The resource and season parsed from a document's key, such as 'teams_2026'. Most loads touch only
# the current season. Keys are arbitrary text, so those that don't match use the directory 'other'.
KEY_GROUP = (
    rf"coalesce(nullif(regexp_extract(source_file, r'_(({'|'.join(RESOURCES)})_\d{{4}})\.json\z'),"
    " ''), 'other')"
)

# The staging table for a delivery's resource, or null if the resource is unknown.
TARGET_TABLE = "decode(resource, {})".format(
    ", ".join(f"'{resource}', '{staging_table(resource)}'" for resource in RESOURCES)
)

REJECT_REASONS = {
    "null_source_file": "source_file IS NULL",
    "null_landed_at": "landed_at IS NULL",
    "null_raw_data": "raw_data IS NULL",
    "unknown_resource": f"NOT {KNOWN_RESOURCE}",
    "invalid_json": f"raw_data IS NOT NULL AND NOT {is_valid_json('raw_data')}",
}

# Predicates on the ``reasons`` column added by ``with_reject_reasons``.
IS_ACCEPTED = "size(reasons) = 0"
IS_REJECTED = "size(reasons) > 0"


def with_reject_reasons(deliveries: DataFrame) -> DataFrame:
    """Add a ``reasons`` array of failed validation rules, which is empty for a valid delivery."""
    reason_exprs = ", ".join(
        f"if({rule}, '{reason}', NULL)" for reason, rule in REJECT_REASONS.items()
    )
    return deliveries.selectExpr(
        "*", f"array_compact(array({reason_exprs})) AS reasons"
    )


def filter_loadable(deliveries: DataFrame, resource: str | None = None) -> DataFrame:
    """Return the deliveries that pass validation, optionally for a single resource."""
    if resource is not None:
        deliveries = deliveries.filter(f"resource = '{resource}'")
    return deliveries.filter(
        " AND ".join(f"NOT ({rule})" for rule in REJECT_REASONS.values())
    )


def filter_rejected(deliveries: DataFrame) -> DataFrame:
    """Return the deduplicated deliveries that fail validation, with their ``reasons``."""
    rejected_df = with_reject_reasons(deliveries).filter(IS_REJECTED)
    return rejected_df.dropDuplicates(["object_id", "source_file"])


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the latest valid delivery per document and each rejected one once, with ``reasons``.

    Deliveries are ordered by arrival, not ``landed_at``, so a late-arriving old version replaces a
    newer one. Valid and rejected rows come from a single pass, so each payload is validated once.
    """
    dedup_keys = [*DOCUMENT_KEY, f"if({IS_REJECTED}, object_id, NULL)"]
    return get_latest_records(
        with_reject_reasons(deliveries), dedup_keys, order=["object_id"]
    )


def to_staging_rows(deliveries: DataFrame) -> DataFrame:
    """Project deliveries onto the staging schema, using ``landed_at`` as the ingestion time."""
    return deliveries.selectExpr(
        "source_file", "landed_at AS ingestion_timestamp", "raw_data"
    )


def upsert_documents(staged_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the result of upserting valid ``deliveries`` into ``staged_df``, for all resources."""
    incoming_df = (
        with_shuffle_reuse(
            get_latest_records(filter_loadable(deliveries), DOCUMENT_KEY, ["object_id"])
        )
        .selectExpr(
            "*", f"{TARGET_TABLE} AS target_table", "landed_at AS ingestion_timestamp"
        )
        .selectExpr(*staged_df.columns)
    )
    return staged_df.join(incoming_df, list(DOCUMENT_KEY), "left_anti").unionByName(
        incoming_df
    )
