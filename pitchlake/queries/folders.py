"""Jobs that run on an existing directory tree of JSON files or an existing warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchlake.plans import staging, warehouse
from pitchlake.sources.inputs import InputFolder
from pitchlake.sources.object_tree import read_objects


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON files under ``data_dir`` with path metadata, checksums and validity flags."""
    return read_objects(spark, data_dir).selectExpr(
        "* EXCEPT (raw_data, is_valid)", "md5(raw_data) AS payload_md5", "is_valid"
    )


def bronze_tree_load(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Load the JSON files under ``data_dir`` into staging and report each document's status."""
    return staging.load_tree(staging.open_staging(spark, output_dir), data_dir)


def warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tables: Sequence[str] = warehouse.TABLES,
) -> DataFrame:
    """Rebuild ``tables`` and their downstream tables in an existing warehouse from staging."""
    return warehouse.rebuild_tables(
        spark, InputFolder(spark, data_dir).staged, output_dir, tables
    )
