"""Incrementally update the staging tables from a stream of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.plans.staging import (
    ARRIVALS_TABLE,
    new_deliveries,
    open_staging,
    stage_deliveries,
)
from pitchlake.sources.inputs import Staging
from pitchlake.sources.store import TableStore
from pitchlake.streaming.runner import drain


def stream_into_staging(
    deliveries: DataFrame, staging_dir: str, initial: Staging | None = None
) -> TableStore:
    """Load all available ``deliveries`` into staging, keeping the highest ``object_id`` per document.

    This applies regardless of how late or in which batch a delivery arrives, so no watermark is used.
    """
    open_staging(deliveries.sparkSession, staging_dir, initial)
    return drain(deliveries, staging_dir, stage_batch, creates=ARRIVALS_TABLE)


def stage_batch(store: TableStore, deliveries: DataFrame) -> None:
    """Stage the new deliveries in one micro-batch. A replayed or superseded batch is a no-op."""
    with new_deliveries(store, deliveries) as resolved_deliveries:
        stage_deliveries(store, resolved_deliveries)
