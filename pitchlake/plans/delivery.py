"""Load landed documents through staging and the validated warehouse into the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.plans.dashboard import DATA_SETS, refresh_dashboard
from pitchlake.plans.staging import load_deliveries, open_staging, get_staging_tables
from pitchlake.plans.warehouse import (
    build_warehouse,
    warehouse_entities,
    warehouse_tables,
)
from pitchlake.relational import aggregate, literal_rows, union_all
from pitchlake.sources.inputs import RESOURCES, Staging, staging_table
from pitchlake.sources.store import TableStore

# A table's control total is the sum of the first of these columns present in its schema.
_CONTROL_COLUMNS = ("goals", "goals_for")


def run_dashboard_pipeline(
    deliveries: DataFrame, output_dir: str, initial_staging: Staging | None = None
) -> DataFrame:
    """Update the ``staging``, ``warehouse`` and ``dashboard`` layers under ``output_dir``.

    Each step reads only the previous step's committed output, so it can also run independently.
    Returns one row per table with its layer, status, stored row count and total goals.
    """
    spark = deliveries.sparkSession
    load_deliveries(
        open_staging(spark, f"{output_dir}/staging", initial_staging), deliveries
    )
    staging = TableStore(spark, f"{output_dir}/staging")
    build_report = build_warehouse(
        spark, get_staging_tables(staging), f"{output_dir}/warehouse"
    )
    warehouse = TableStore(spark, f"{output_dir}/warehouse")
    refresh_dashboard(spark, warehouse_entities(warehouse), f"{output_dir}/dashboard")
    dashboard = TableStore(spark, f"{output_dir}/dashboard")

    table_statuses = build_report.select("table_name", "layer", "status").collect()
    written_tables = {
        table: warehouse_tables(warehouse)(table)
        for table, _, status in table_statuses
        if status != "skipped"
    }
    for table in map(staging_table, RESOURCES):
        written_tables[table] = staging.read(table)
        table_statuses.append((table, "staging", "passed"))
    for name in DATA_SETS:
        table = name.partition("/")[2]
        written_tables[table] = dashboard.read(name)
        table_statuses.append((table, "dashboard", "published"))

    metrics_df = aggregate(
        union_all(
            _select_control_columns(table, df) for table, df in written_tables.items()
        ),
        ["table_name"],
        "count(*) AS row_count",
        "double(sum(goals)) AS goals_total",
    )
    status_df = literal_rows(
        spark, table_statuses, "table_name string, layer string, status string"
    )
    return status_df.join(metrics_df, "table_name", "left").selectExpr(
        *status_df.columns,
        "if(status = 'skipped', NULL, coalesce(row_count, 0)) AS row_count",
        "goals_total",
    )


def _select_control_columns(table: str, df: DataFrame) -> DataFrame:
    """Select the table name and goals, cast to decimal so the sum is independent of row order."""
    goals_col = next(
        (column for column in _CONTROL_COLUMNS if column in df.columns), "NULL"
    )
    return df.selectExpr(
        f"'{table}' AS table_name", f"CAST({goals_col} AS decimal(28, 2)) AS goals"
    )
