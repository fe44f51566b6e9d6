"""Tests for bronze and staging loads with reruns, split batches and synthetic invalid input."""

from datetime import timedelta

import pytest

from pitchlake.operators.coverage import union_staging_tables
from pitchlake.plans import bronze
from pitchlake.plans.staging import (
    QUARANTINE_TABLE,
    StagingContractError,
    load_deliveries,
    open_staging,
    get_staging_tables,
)
from pitchlake.queries import ingest
from pitchlake.sources.store import TableStore
from tests.datasets import (
    NOON,
    delivery,
    key_of,
    read_rows,
    response,
    staged,
    write_inputs,
)
from tests.support import (
    assert_same_rows,
    create_delivery_df,
    expected_rows,
    create_response_df,
    collect_rows,
    create_staging_df,
    build_staging_from_documents,
)


def test_bronze_load_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    responses = read_rows(awkward_dir, "api_responses")
    for batch in (responses[200:], responses[:100], responses[50:200]):
        store = bronze.land_responses(create_response_df(spark, batch), tmp_path)
    stored_rows = collect_rows(
        store.read(bronze.OBJECTS_TABLE), *bronze.OBJECT_DESCRIPTION, "md5(raw_data)"
    )
    assert_same_rows(stored_rows, expected_rows("extract_to_bronze", awkward_dir))
    assert (
        bronze.land_responses(create_response_df(spark, responses), tmp_path).version
        == store.version
    )


def test_rejected_responses_are_recorded_without_overwriting_objects(spark, tmp_path):
    topic = "competitions/PL/teams"
    responses = [
        response(1, topic, "{}"),
        response(2, topic, "{} x"),
        response(3, topic, "{}", status=429),
        response(3, topic, "{}", status=429),
        response(4, "competitions//teams", "{}"),
    ]
    store = bronze.land_responses(create_response_df(spark, responses), tmp_path)
    stored_rows = collect_rows(
        store.read(bronze.OBJECTS_TABLE), "source_file", "response_id"
    )
    assert stored_rows == [(key_of("teams"), 1)]
    assert list(tmp_path.glob("objects/*/part=teams_2024-0/*.parquet"))
    rejected_rows = collect_rows(
        store.read(bronze.REJECTED_RESPONSES_TABLE), "response_id", "reason"
    )
    assert_same_rows(
        rejected_rows, [(2, "invalid_json"), (3, "rate_limited"), (4, "bad_topic")]
    )


def test_bronze_load_preserves_arbitrary_resource_names(spark, tmp_path):
    names = ["équipes", " teams", "x" * 300, "..", "__HIVE_DEFAULT_PARTITION__"]
    responses = [
        response(n, f"competitions/PL/{name}", "{}") for n, name in enumerate(names)
    ]
    store = bronze.land_responses(create_response_df(spark, responses), tmp_path)
    assert_same_rows(
        collect_rows(store.read(bronze.OBJECTS_TABLE), "resource"), zip(names)
    )


def test_audit_has_one_row_per_run_and_topic_after_reruns(spark, tmp_path):
    first = response(1, "t", None, status=500)
    second = response(2, "t", "{}")
    bronze.audit_extraction(
        create_response_df(spark, [first, response(3, "t", "", run="x")]), tmp_path
    )
    audit_df = bronze.audit_extraction(
        create_response_df(spark, [first, second]), tmp_path
    )
    rows = collect_rows(audit_df, "run_id", "attempts", "final_state")
    assert_same_rows(rows, [("daily", 2, "succeeded"), ("x", 1, "failed")])


def test_missing_staging_tables_are_created_empty(spark, tmp_path):
    open_staging(spark, tmp_path)
    store = TableStore(spark, tmp_path)
    assert store.names() == ["matches_raw", "scorers_raw", "standings_raw", "teams_raw"]
    assert store.read("teams_raw").columns == [
        "source_file",
        "ingestion_timestamp",
        "raw_data",
    ]
    assert union_staging_tables(get_staging_tables(store)).isEmpty()


def test_upsert_keeps_last_valid_delivery_even_with_older_timestamp(spark, tmp_path):
    last_week = NOON - timedelta(days=7)
    batch = [
        delivery(1, "teams", "[1]"),
        delivery(2, "teams", "[2]", at=last_week),
        delivery(3, "teams", "[3"),
        delivery(4, "odds", None),
    ]
    for _ in range(2):
        store = open_staging(
            spark, tmp_path, build_staging_from_documents(spark, teams="[0]")
        )
        load_deliveries(store, create_delivery_df(spark, batch))
        assert collect_rows(store.read("teams_raw")) == [
            (key_of("teams"), last_week, "[2]")
        ]
        assert_same_rows(
            collect_rows(
                store.read(QUARANTINE_TABLE), "object_id", "raw_data", "reasons"
            ),
            [
                (3, "[3", ["invalid_json"]),
                (4, None, ["null_raw_data", "unknown_resource"]),
            ],
        )


@pytest.mark.parametrize(
    ("rows", "check"),
    [([staged("teams", "1")] * 2, "unique"), ([staged("teams", None)], "not_null")],
)
def test_rows_violating_staging_contract_are_not_committed(
    spark, tmp_path, rows, check
):
    with pytest.raises(StagingContractError, match=check):
        open_staging(spark, tmp_path, lambda resource: create_staging_df(spark, rows))
    assert TableStore(spark, tmp_path).names() == []


def test_backfill_does_not_modify_current_season_or_other_leagues(spark, tmp_path):
    keys = [("PL", 2024), ("PL", 2026), ("CL", 2024)]
    input_dir = write_inputs(
        tmp_path / "inputs",
        teams_raw=[staged("teams", "[0]", *key) for key in keys],
        api_responses=[
            response(n, f"competitions/{league}/teams", "[1]", year=year)
            for n, (league, year) in enumerate([*keys, ("PL", 2025)])
        ],
        config_competitions=[{"league": "PL"}],
        config_seasons=[{"season": year} for year in (2024, 2025, 2026)],
    )
    expected = {
        ("PL", 2024): "[1]",
        ("PL", 2025): "[1]",
        ("PL", 2026): "[0]",
        ("CL", 2024): "[0]",
    }
    for _ in range(2):
        ingest.season_backfill(spark, input_dir, tmp_path / "staging")
        stored_rows = collect_rows(
            TableStore(spark, tmp_path / "staging").read("teams_raw")
        )
        assert_same_rows(
            stored_rows,
            [(key_of("teams", *key), NOON, expected[key]) for key in expected],
        )
