"""Schemas and reader for the text corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.runtime import configure

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Lowered from the 64 MB default: each Arrow batch is copied several times en route to the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    if configure(spark).conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{str(data_dir).rstrip('/')}/{table}.parquet"
    )
