"""Jobs that maintain a table with exactly one row per match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.deliveries import filter_loadable
from pitchlake.operators.entities import ENTITY_COLUMNS, from_documents
from pitchlake.operators.history import get_latest_matches, get_match_upserts
from pitchlake.operators.marts import star_schema
from pitchlake.quality.integrity import validate_matches, clean_match_fact
from pitchlake.runtime import cached, materialize, run_concurrently
from pitchlake.sources.inputs import Staging
from pitchlake.sources.store import Key, TableStore

MERGED_MATCHES = "matches"
CLEAN_MATCH_FACT = "fct_matches"
QUARANTINED_MATCHES = "quarantined_matches"

_MATCH_KEY = Key(["match_id"])


def merge_matches(
    staged: DataFrame, deliveries: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert delivered matches into the stored table, seeding it from ``staged`` on first use.

    A delivered match replaces the entire stored row, and matches are never deleted. Only new or
    changed rows are written. Returns the merged table with each row's ``merge_action``.
    """
    store = TableStore(staged.sparkSession, output_dir)
    if MERGED_MATCHES not in store:
        initial_matches = get_latest_matches(
            staged, ["ingestion_timestamp", "source_file"]
        )
        store.replace(MERGED_MATCHES, initial_matches, _MATCH_KEY)
        store.commit()

    with cached(
        get_latest_matches(filter_loadable(deliveries, "matches"), ["object_id"])
    ) as incoming:
        existing = store.lookup(MERGED_MATCHES, incoming.select("match_id"))
        upserts = materialize(get_match_upserts(existing, incoming))
    store.upsert(MERGED_MATCHES, upserts.drop("merge_action"), _MATCH_KEY)
    store.commit()

    actions = upserts.selectExpr("match_id", "merge_action")
    merged = store.read(MERGED_MATCHES).join(actions, "match_id", "left")
    return merged.fillna({"merge_action": "unchanged"})


def publish_clean_matches(
    spark: SparkSession, staging: Staging, output_dir: str
) -> DataFrame:
    """Publish valid matches to the match fact table and quarantine the invalid ones.

    Returns every input match with its ``verdict``.
    """
    entities = from_documents(staging)
    columns = [*ENTITY_COLUMNS["int_matches"], "source_file"]
    matches = entities.reusable("int_matches", *columns)
    validated = materialize(validate_matches(matches, star_schema(spark, entities)))

    store = TableStore(spark, output_dir)
    quarantined = validated.filter("verdict != 'published'").selectExpr(
        *columns, "verdict"
    )
    run_concurrently(
        spark,
        lambda: store.replace(CLEAN_MATCH_FACT, clean_match_fact(validated)),
        lambda: store.replace(QUARANTINED_MATCHES, quarantined),
    )
    store.commit()
    return validated
