"""Windowed metrics on rate limiting and outages of the source API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from pitchlake.operators.responses import RETRYABLE, TRANSIENT_FAILURE_COUNTS
from pitchlake.relational import aggregate
from pitchlake.sources.store import Key, TableStore
from pitchlake.streaming.runner import drain

HEALTH_TABLE = "api_health"


def health_windows(
    responses_df: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Deduplicate and count responses per ``fetched_at`` window, for batch or streaming input.

    There is no watermark, so late data is never dropped and every response ID stays in state.
    IDs are evenly distributed across state stores, and windows are pre-aggregated before shuffling.
    """
    deduplicated_df = responses_df.selectExpr(
        "response_id", "fetched_at", "status_code"
    ).dropDuplicates(["response_id"])
    windows_df = aggregate(
        deduplicated_df.withColumn("window", window("fetched_at", window_duration)),
        ["window.start AS window_start"],
        "count(*) AS responses",
        "count_if(status_code = 200) AS status_ok",
        *TRANSIENT_FAILURE_COUNTS,
        f"count_if(status_code != 200 AND NOT {RETRYABLE}) AS other_failures",
    )
    return windows_df.selectExpr(
        "*",
        "(rate_limited + server_errors + transport_errors) / responses AS retry_share",
    )


def watch_api_health(responses_df: DataFrame, output_dir: str) -> DataFrame:
    """Process all available data in the response stream and return the stored window metrics.

    Each micro-batch emits updated totals for the affected windows, so replays are idempotent.
    """
    store = drain(
        health_windows(responses_df),
        output_dir,
        _upsert_windows,
        HEALTH_TABLE,
        "update",
    )
    return store.read(HEALTH_TABLE)


def _upsert_windows(store: TableStore, windows: DataFrame) -> None:
    store.upsert(HEALTH_TABLE, windows, Key(["window_start"]))
