"""Backfill past seasons into staging, since the daily run only requests the current season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchlake.operators.coverage import (
    expected_documents,
    expand_by_season,
    staged_index,
)
from pitchlake.operators.deliveries import DOCUMENT_KEY
from pitchlake.operators.responses import RESPONSE_ORDER, SUCCEEDED
from pitchlake.plans.staging import get_staging_tables, upsert_staged
from pitchlake.relational import aggregate, get_latest_records
from pitchlake.runtime import materialize
from pitchlake.sources.inputs import RESOURCES
from pitchlake.sources.store import TableStore

_OUTCOME_EXPR = """CASE
    WHEN response_id IS NOT NULL THEN if(was_staged, 'replaced', 'inserted')
    WHEN was_staged THEN 'kept'
    WHEN responses > 0 THEN 'failed'
    ELSE 'not_requested'
END"""


def backfill_seasons(
    store: TableStore, responses: DataFrame, leagues: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """Stage and commit the latest successful response per league, season and resource.

    Returns one row per expected document with its ``outcome``. The fetch time is used as the
    ingestion timestamp, so the writes are idempotent.
    """
    request_key = ["topic", "season"]
    expected_df = expected_documents(expand_by_season(leagues, seasons))
    season_responses = responses.selectExpr("*", "year(logical_date) AS season")
    season_responses = season_responses.filter(col("season").isin(list(seasons)))
    successful_df = season_responses.filter(SUCCEEDED).selectExpr(
        *request_key, *RESPONSE_ORDER, "body"
    )
    latest_df = materialize(
        get_latest_records(successful_df, request_key, RESPONSE_ORDER).join(
            expected_df, request_key
        )
    )

    existing_df = staged_index(get_staging_tables(store)).selectExpr(
        *DOCUMENT_KEY, "true AS was_staged"
    )
    columns = ("source_file", "fetched_at AS ingestion_timestamp", "body AS raw_data")
    upsert_staged(
        store,
        {
            name: latest_df.filter(f"resource = '{name}'").selectExpr(*columns)
            for name in RESOURCES
        },
    )
    store.commit()

    response_counts = aggregate(
        season_responses, request_key, "count(DISTINCT response_id) AS responses"
    )
    return (
        expected_df.join(response_counts, request_key, "left")
        .join(latest_df.selectExpr(*request_key, "response_id"), request_key, "left")
        .join(existing_df, list(DOCUMENT_KEY), "left")
        .selectExpr(
            "league",
            "season",
            *DOCUMENT_KEY,
            "coalesce(responses, 0) AS responses",
            "response_id",
            f"{_OUTCOME_EXPR} AS outcome",
        )
    )
