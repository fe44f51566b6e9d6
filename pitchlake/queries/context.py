"""Resolve input tables and output directories for the named queries."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession

from pitchlake.operators.entities import (
    ENTITY_COLUMNS,
    Entities,
    from_documents,
    materialize_entities,
    materialize_parsed,
)
from pitchlake.operators.marts import Tables, star_schema
from pitchlake.plans.warehouse import stored_name, warehouse_entities
from pitchlake.runtime import scratch_folder
from pitchlake.sources.inputs import InputFolder
from pitchlake.sources.store import TableStore


def find_warehouse(inputs: InputFolder, tables: Collection[str]) -> TableStore | None:
    """Return the warehouse in the input directory if it contains ``tables``, otherwise None."""
    return inputs.store_with(map(stored_name, tables), "warehouse")


def read_entities(
    spark: SparkSession, data_dir: str, reused_resources: Sequence[str] = ()
) -> Entities:
    """Read entity tables from the warehouse in ``data_dir``, falling back to its staging tables.

    ``reused_resources`` lists resources that the query reads multiple times. When reading from
    staging, these are parsed once and materialized.
    """
    inputs = InputFolder(spark, data_dir)
    if warehouse := find_warehouse(inputs, ENTITY_COLUMNS):
        return warehouse_entities(warehouse)
    return from_documents(materialize_parsed(spark, inputs.staged, reused_resources))


def read_stored_entities(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> Entities:
    """Like :func:`read_entities`, but materialize ``tables`` for repeated full scans."""
    inputs = InputFolder(spark, data_dir)
    if warehouse := find_warehouse(inputs, ENTITY_COLUMNS):
        return warehouse_entities(warehouse)
    return materialize_entities(spark, inputs.staged, tables)


def read_star_schema(
    spark: SparkSession, data_dir: str, reused_resources: Sequence[str] = ()
) -> Tables:
    """Return all warehouse tables as views over :func:`read_entities`."""
    return star_schema(spark, read_entities(spark, data_dir, reused_resources))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path under the shared checkpoint directory."""
    return str(output_dir) if output_dir else scratch_folder(spark, "output")
