"""Read and write a directory tree with one JSON file per document, as non-Spark loaders use."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchlake.functions.json_text import is_valid_json
from pitchlake.runtime import configure, resolve_hadoop_path

# {league}/{season}/{league}_{resource}_{season}.json, capturing league, season and resource.
_KEY_PATTERN = r"([A-Za-z0-9]+)/([0-9]{4})/\1_([A-Za-z0-9]+)_\2\.json"

HAS_TREE_KEY = rf"source_file RLIKE r'\A{_KEY_PATTERN}\z'"


def write_objects(documents_df: DataFrame, root: str) -> None:
    """Write each row's ``raw_data`` to ``root``/``source_file``, leaving other files unchanged.

    Object keys must be unique. A key that does not match the layout fails the job, which prevents
    path traversal. Spark has no sink that names a file per row, so tasks write the files directly.
    Each file is written to a temporary path and renamed, which makes task retries idempotent.
    """
    uri = _arrow_uri(documents_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for key, content in zip(
                batch["source_file"].to_pylist(), batch["raw_data"]
            ):
                parent_dir = f"{base_path}/{key.rpartition('/')[0]}"
                temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{base_path}/{key}")
            yield batch.select(["source_file"])

    fs, base_path = FileSystem.from_uri(uri)
    fs.create_dir(base_path)
    error_expr = (
        "raise_error(concat('Not an object key: ', coalesce(source_file, 'null')))"
    )
    validated_df = documents_df.selectExpr(
        f"if({HAS_TREE_KEY}, source_file, {error_expr}) AS source_file", "raw_data"
    )
    written_df = validated_df.mapInArrow(write_partition, "source_file string")
    written_df.write.format("noop").mode("append").save()


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Read each non-empty ``.json`` file under ``root`` as one row, including multiline files.

    Columns: ``source_file``, the ``league``, ``season`` and ``resource`` parsed from the path (null
    if it does not match the layout), ``byte_count``, ``raw_data`` and ``is_valid``.
    """
    is_valid_expr = f"is_valid_utf8(raw_data) AND {is_valid_json('raw_data')}"
    return _read_files(spark, root).selectExpr("*", f"{is_valid_expr} AS is_valid")


def read_as_deliveries(
    spark: SparkSession, root: str, landed_at: datetime | None = None
) -> DataFrame:
    """Read the files under ``root`` as a batch for the staging load. ``landed_at`` defaults to now.

    The tree holds only the current version of each document, so these deliveries have a null
    ``object_id`` and no arrival order. Each one overwrites the staged document.
    """
    landed_at_column = lit(landed_at or datetime.now(timezone.utc))
    deliveries_df = _read_files(spark, root).withColumn("landed_at", landed_at_column)
    return deliveries_df.selectExpr(
        "bigint(NULL) AS object_id",
        "source_file",
        "resource",
        "league",
        "season",
        "landed_at",
        "try_validate_utf8(raw_data) AS raw_data",
    )


def _read_files(spark: SparkSession, root: str) -> DataFrame:
    def extract_key_field(group: int) -> str:
        return (
            rf"nullif(regexp_extract(source_file, r'\A{_KEY_PATTERN}\z', {group}), '')"
        )

    fs, root_path = resolve_hadoop_path(configure(spark), root)
    prefix = fs.makeQualified(root_path).toString().rstrip("/")
    files_df = spark.read.load(
        str(root),
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    return files_df.selectExpr(
        f"substr(path, {len(prefix) + 2}) AS source_file", "*"
    ).selectExpr(
        "source_file",
        f"{extract_key_field(1)} AS league",
        f"int({extract_key_field(2)}) AS season",
        f"{extract_key_field(3)} AS resource",
        "length AS byte_count",
        "string(content) AS raw_data",
    )


def _arrow_uri(spark: SparkSession, root: str) -> str:
    """Resolve ``root`` as Spark does and return its Arrow URI, mapping ``s3a`` to ``s3``."""
    fs, root_path = resolve_hadoop_path(spark, root)
    return re.sub(r"^s3a:", "s3:", fs.makeQualified(root_path).toUri().toASCIIString())
