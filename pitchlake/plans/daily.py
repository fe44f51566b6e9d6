"""Daily job that loads responses through bronze and staging into the validated warehouse."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pitchlake.operators.deliveries import DOCUMENT_KEY, KNOWN_RESOURCE
from pitchlake.plans.bronze import OBJECTS_TABLE, land_responses
from pitchlake.plans.staging import (
    ARRIVALS_TABLE,
    open_staging,
    stage_deliveries,
    get_staging_tables,
)
from pitchlake.plans.warehouse import build_warehouse
from pitchlake.relational import row_counts
from pitchlake.runtime import cached, materialize, run_concurrently
from pitchlake.sources.inputs import RESOURCES, Staging, staging_table
from pitchlake.sources.store import TableStore


def run_daily(
    responses: DataFrame,
    output_dir: str,
    initial_staging: Staging | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Update the ``bronze``, ``staging`` and ``warehouse`` layers under ``output_dir``.

    Each layer is committed separately and reads the previous layer's committed output, so the next
    run resumes one that was interrupted between steps.

    Returns the warehouse build report with an additional row for each staging table.
    """
    spark = responses.sparkSession
    bronze, staging = run_concurrently(
        spark,
        lambda: land_responses(responses, f"{output_dir}/bronze"),
        lambda: open_staging(spark, f"{output_dir}/staging", initial_staging),
    )
    with _find_unstaged_objects(bronze, staging) as objects:
        stage_deliveries(
            staging,
            _to_validated_deliveries(objects, loaded_at or datetime.now(timezone.utc)),
        )
    staging.commit()
    build_report = build_warehouse(
        spark, get_staging_tables(staging), f"{output_dir}/warehouse"
    )

    staging_counts = row_counts(
        {table: staging.read(table) for table in map(staging_table, RESOURCES)}
    )
    return build_report.unionByName(
        staging_counts.selectExpr(
            "*", "'staging' AS layer", "'passed' AS status", "0 AS failed_checks"
        )
    )


@contextmanager
def _find_unstaged_objects(
    bronze: TableStore, staging: TableStore
) -> Iterator[DataFrame]:
    """Yield the bronze objects not yet loaded into staging, comparing only their identifiers."""
    objects = bronze.read(OBJECTS_TABLE)
    if ARRIVALS_TABLE not in staging:
        yield objects
        return
    versions = objects.selectExpr(*DOCUMENT_KEY, "response_id AS object_id")
    unstaged_keys = versions.join(
        staging.read(ARRIVALS_TABLE), versions.columns, "left_anti"
    )
    with cached(
        bronze.lookup(
            OBJECTS_TABLE, materialize(unstaged_keys.selectExpr("source_file"))
        )
    ) as unstaged_objects:
        yield unstaged_objects


def _to_validated_deliveries(objects: DataFrame, loaded_at: datetime) -> DataFrame:
    """Convert bronze objects to deliveries, flagging unknown resources.

    Bronze already holds one valid document per key, so no other validation is needed.
    """
    return objects.withColumn("landed_at", lit(loaded_at)).selectExpr(
        "response_id AS object_id",
        "source_file",
        "resource",
        "league",
        "season",
        "landed_at",
        "raw_data",
        f"if({KNOWN_RESOURCE}, array(), array('unknown_resource')) AS reasons",
    )
