"""Tests for intermediate results that must be deterministic across task retries."""

from pitchlake.llm.dataflow import (
    deduplicate_by_key,
    ensure_deterministic_order,
    store,
    select_texts,
)


def create_stored_documents(spark):
    return store(spark.range(40).selectExpr("id AS doc_id", "string(id) AS text")).rows


def test_plain_file_scan_is_not_materialized(spark):
    texts = select_texts(deduplicate_by_key(create_stored_documents(spark)))
    assert ensure_deterministic_order(texts) is texts


def test_shuffled_rows_are_materialized_for_deterministic_order(spark):
    shuffled = select_texts(create_stored_documents(spark).repartition(3, "text"))
    materialized = ensure_deterministic_order(shuffled)
    assert sorted(materialized.collect()) == sorted(shuffled.collect())
    assert set(materialized.inputFiles()).isdisjoint(shuffled.inputFiles())
    assert ensure_deterministic_order(materialized) is materialized
