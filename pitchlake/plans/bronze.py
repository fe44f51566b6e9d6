"""Ingest the response log into the bronze layer, keeping the latest valid document per key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.operators.responses import (
    RESPONSE_ORDER,
    SUCCEEDED,
    extraction_summary,
    deduplicate_responses,
    with_object_metadata,
)
from pitchlake.plans.staging import SOURCE_FILE_KEY
from pitchlake.relational import get_latest_records
from pitchlake.runtime import cached, run_concurrently
from pitchlake.sources.object_tree import HAS_TREE_KEY, write_objects
from pitchlake.sources.store import Key, TableStore
from pitchlake.streaming.runner import drain

OBJECTS_TABLE = "objects"
REJECTED_RESPONSES_TABLE = "refused_responses"
AUDIT_TABLE = "extraction_audit"

OBJECT_METADATA = ("source_file", "bucket", "resource", "league", "season")
OBJECT_DESCRIPTION = (*OBJECT_METADATA, "response_id", "fetched_at")


def land_responses(responses: DataFrame, bronze_dir: str) -> TableStore:
    """Write valid responses to ``objects`` and the rest, with a reason, to ``refused_responses``.

    An object is replaced only by a later response, so loading is idempotent and independent of
    batch boundaries and order. For streaming input, only new files are read.
    Objects are partitioned by resource and season, and each file is sorted by league.
    """
    if responses.isStreaming:
        return drain(responses, bronze_dir, _land_batch, creates=OBJECTS_TABLE)
    store = TableStore(responses.sparkSession, bronze_dir)
    _land_batch(store, responses)
    store.commit()
    return store


def export_responses(responses: DataFrame, root: str) -> None:
    """Write the latest valid response per key as a JSON file under ``root`` for external tools.

    Keys with a non-alphanumeric league or resource are skipped.
    """
    valid_df = with_object_metadata(responses).filter(f"{HAS_TREE_KEY} AND {SUCCEEDED}")
    documents = valid_df.selectExpr("source_file", *RESPONSE_ORDER, "body AS raw_data")
    write_objects(get_latest_records(documents, ["source_file"], RESPONSE_ORDER), root)


def audit_extraction(responses: DataFrame, audit_dir: str) -> DataFrame:
    """Upsert an extraction summary per run and topic. ``responses`` must contain complete runs.

    Auditing a run again replaces its rows and leaves other runs unchanged.
    """
    store = TableStore(responses.sparkSession, audit_dir)
    store.upsert(AUDIT_TABLE, extraction_summary(responses), Key(["run_id", "topic"]))
    store.commit()
    return store.read(AUDIT_TABLE)


def _land_batch(store: TableStore, responses: DataFrame) -> None:
    with cached(deduplicate_responses(responses)) as deduped_df:
        rejected_df = deduped_df.filter("reason IS NOT NULL").selectExpr(
            *responses.columns, "reason"
        )
        run_concurrently(
            store.spark,
            lambda: _upsert_objects(store, deduped_df.filter("reason IS NULL")),
            lambda: store.insert_missing(
                REJECTED_RESPONSES_TABLE, rejected_df, Key(["response_id"])
            ),
        )


def _upsert_objects(store: TableStore, valid_df: DataFrame) -> None:
    objects = valid_df.selectExpr(*OBJECT_DESCRIPTION, "body AS raw_data")
    if OBJECTS_TABLE in store:
        version = f"struct({', '.join(RESPONSE_ORDER)})"
        existing_df = store.lookup(OBJECTS_TABLE, objects.selectExpr("source_file"))
        existing_df = existing_df.selectExpr("source_file", f"{version} AS stored")
        joined_df = objects.join(existing_df, "source_file", "left")
        objects = joined_df.filter(f"({version} > stored) IS NOT FALSE").drop("stored")
    store.upsert(
        OBJECTS_TABLE, objects.sortWithinPartitions("source_file"), SOURCE_FILE_KEY
    )
