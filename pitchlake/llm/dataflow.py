"""Helpers for materializing intermediate results and joining them back to the documents."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, max_by, pmod, struct, xxhash64

from pitchlake.runtime import resolve_hadoop_path, write_scratch

# A scratch table is broadcast only if its measured size is within both limits.
MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 1_000_000

# Applied while writing a scratch table. Rows often overlap, so zstd's larger window compresses them well.
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class ScratchTable:
    """A table and its size, stored in the shared checkpoint directory to survive executor loss."""

    rows: DataFrame
    bytes: int

    def lookup(self) -> DataFrame:
        """Return the rows for use in a join, with a broadcast hint if the table is small.

        A larger table feeds the join directly from a shuffle, so Spark can split skewed join keys.
        """
        can_broadcast = (
            self.bytes <= MAX_BROADCAST_BYTES
            and self.rows.count() <= MAX_BROADCAST_ROWS
        )
        return broadcast(self.rows) if can_broadcast else self.rows


def store(df: DataFrame) -> ScratchTable:
    """Materialize ``df`` as a scratch table and clean up its shuffle files right after the write."""
    spark = df.sparkSession
    original_conf = {key: spark.conf.get(key) for key in _LOW_DISK_CONF}
    try:
        for key, value in _LOW_DISK_CONF.items():
            spark.conf.set(key, value)
        scratch_dir = write_scratch(df)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    hadoop_fs, path = resolve_hadoop_path(spark, scratch_dir)
    materialized = spark.read.schema(df.schema).parquet(scratch_dir)
    return ScratchTable(materialized, hadoop_fs.getContentSummary(path).getLength())


def ensure_deterministic_order(df: DataFrame) -> DataFrame:
    """Ensure that a retried task reads the rows of ``df`` in the same order.

    Plain file scans are returned unchanged. Any other plan may include a shuffle and is materialized.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        df
        if plan.nodeName() in ("LogicalRelation", "LocalRelation")
        else store(df).rows
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Keep one row per non-null ``key``, choosing one with the greatest ``content_column`` value.

    In the common case of no duplicates, only the keys are scanned and no text is shuffled.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = df.select(key).groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    ids = store(duplicate_keys).lookup()
    unique_rows, duplicate_rows = (
        df.join(ids, df[key] == ids[key], how) for how in ("anti", "semi")
    )
    deduplicated = duplicate_rows.groupBy(key).agg(
        max_by(struct("*"), struct(content_column)).alias("row")
    )
    return store(unique_rows.union(deduplicated.select("row.*"))).rows


def select_texts(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id as a long and ``text``, treating null text as empty and repairing invalid UTF-8."""
    return docs.selectExpr(
        f"CAST({id_column} AS long) AS {id_column}",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )


def without(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id``, leaving remaining rows unchanged."""
    ids = store(excluded_docs.select("doc_id")).lookup()
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def training_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most ``max_rows`` rows to the driver, sampled and ordered by a hash of ``doc_id``."""
    fraction = min(1.0, 1.1 * max_rows / max(df.count(), 1))
    sample_hash = pmod(xxhash64("doc_id"), lit(1 << 40))
    return (
        df.filter(sample_hash < fraction * (1 << 40))
        .orderBy(sample_hash, "doc_id")
        .limit(max_rows)
        .toArrow()
    )


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use inside a task."""
    return fs.FileSystem.from_uri(
        re.sub(r"^file:/+", "/", re.sub(r"^s3[an]:", "s3:", uri))
    )
