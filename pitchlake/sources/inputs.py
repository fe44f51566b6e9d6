"""Readers and explicit schemas for the input tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitchlake.runtime import configure
from pitchlake.sources.store import TableStore

# The document types that the source API provides for each league and season.
RESOURCES = ("standings", "matches", "scorers", "teams")

RESPONSE_SCHEMA = (
    "response_id bigint, run_id string, topic string, logical_date date, attempt int,"
    " fetched_at timestamp, status_code int, reset_seconds string, body string"
)
DELIVERY_SCHEMA = (
    "object_id bigint, source_file string, resource string, league string, season int,"
    " landed_at timestamp, raw_data string"
)
STAGING_SCHEMA = "source_file string, ingestion_timestamp timestamp, raw_data string"

# Default micro-batch size limit. Each batch reads as many whole files as fit.
BATCH_BYTES = 16 << 30

# Returns the staged documents for a resource, regardless of where they are stored.
Staging = Callable[[str], DataFrame]


def staging_table(resource: str) -> str:
    """Return the name of the staging table that holds the latest ``resource`` documents."""
    return f"{resource}_raw"


class InputFolder:
    """A directory with one Parquet file or subdirectory, ``<table>.parquet``, per input table.

    If it is the output directory of an earlier job, that job's staging tables are read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")

    def responses(self) -> DataFrame:
        """Read the API response log, which has one row per request attempt."""
        return self._read("api_responses", RESPONSE_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Read the raw bronze documents. A higher ``object_id`` means a later arrival."""
        return self._read("bronze_objects", DELIVERY_SCHEMA)

    def staged(self, resource: str) -> DataFrame:
        """Read the staging table for ``resource``, with the latest document per source file."""
        if self._staging:
            return self._staging.read(staging_table(resource))
        return self._read(staging_table(resource), STAGING_SCHEMA)

    def store_with(self, tables: Iterable[str], subdir: str) -> TableStore | None:
        """Find a store containing all ``tables`` at this path or in ``subdir``, or return None."""
        required_tables = set(tables)
        stores = (
            TableStore(self.spark, root)
            for root in (self.path, f"{self.path}/{subdir}")
        )
        return next(
            (store for store in stores if required_tables <= set(store.names())), None
        )

    def leagues(self) -> DataFrame:
        """Return the distinct league codes configured for ingestion."""
        return self._read("config_competitions", "league string").dropna().distinct()

    def seasons(self) -> list[int]:
        """Collect the few season years configured for retention, sorted. The last is current."""
        seasons_df = self._read("config_seasons", "season int").dropna().distinct()
        return sorted(row.season for row in seasons_df.collect())

    def response_stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the API response log as a file stream."""
        return self._stream("api_responses", RESPONSE_SCHEMA, batch_bytes)

    def delivery_stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the bronze documents as a file stream."""
        return self._stream("bronze_objects", DELIVERY_SCHEMA, batch_bytes)

    @cached_property
    def _staging(self) -> TableStore | None:
        return self.store_with(map(staging_table, RESOURCES), "staging")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")

    def _stream(self, table: str, schema: str, batch_bytes: int) -> DataFrame:
        # By default, Spark skips a new file whose timestamp is a week older than the newest one.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.path}/{{{table}.parquet}}")
