"""Tests for the jobs that publish warehouse tables: quality gate, idempotency and recovery."""

from collections import Counter
from datetime import timedelta

import pytest

from pitchlake.analytics.competitions import home_away_split
from pitchlake.operators.coverage import union_staging_tables
from pitchlake.operators.entities import ENTITY_COLUMNS
from pitchlake.plans import incremental, matches
from pitchlake.plans.daily import run_daily
from pitchlake.plans.staging import QUARANTINE_TABLE, get_staging_tables
from pitchlake.plans.warehouse import (
    CHECK_RESULTS,
    build_warehouse,
    register_views,
    warehouse_entities,
)
from pitchlake.quality.checks import find_failing_groups
from pitchlake.quality.declared import WAREHOUSE_CHECKS
from pitchlake.queries import dashboard, warehouse
from pitchlake.sources.inputs import InputFolder
from pitchlake.sources.store import TableStore
from tests.datasets import (
    NOON,
    RESOURCES,
    make_valid_documents,
    delivery,
    response,
    write_inputs,
)
from tests.support import (
    write_upserted_tables,
    assert_same_rows,
    create_delivery_df,
    expected_records,
    expected_rows,
    create_response_df,
    collect_rows,
    build_staging_from_documents,
)


def test_failed_check_leaves_downstream_tables_unchanged(spark, clean_dir, tmp_path):
    documents = make_valid_documents()
    first_report = build_warehouse(
        spark, build_staging_from_documents(spark, **documents), tmp_path
    )
    assert_same_rows(
        collect_rows(first_report), expected_rows("warehouse_build", clean_dir)
    )
    assert set(collect_rows(first_report, "status")) == {("passed",)}
    split_df = home_away_split(warehouse_entities(TableStore(spark, tmp_path)))
    assert_same_rows(
        collect_rows(split_df), expected_rows("home_away_split", clean_dir)
    )

    documents["teams"]["teams"][1]["squad"] = [{"id": 1, "name": "ARI STONE"}]
    documents["matches"]["matches"][0]["score"]["fullTime"]["home"] = -1
    second_report = build_warehouse(
        spark, build_staging_from_documents(spark, **documents), tmp_path
    )
    assert dict(
        collect_rows(second_report.filter("status != 'passed'"), "table_name", "status")
    ) == {
        "int_players": "failed",
        "dim_players": "skipped",
        "bridge_player_team_season": "skipped",
        "fct_scorers": "skipped",
        "fct_matches": "failed",
        "fct_team_matches": "skipped",
    }
    store = TableStore(spark, tmp_path)
    register_views(store)
    assert (spark.table("int_players").count(), spark.table("dim_players").count()) == (
        4,
        3,
    )
    failed_checks = collect_rows(
        store.read(CHECK_RESULTS).filter("NOT passed"), "target", "failures"
    )
    assert_same_rows(failed_checks, [("player_id", 1), ("scores_not_negative", 1)])


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
def test_daily_run_builds_warehouse_from_updated_staging(
    request, spark, tmp_path, inputs
):
    input_dir = request.getfixturevalue(inputs)
    tables = {f"{name}_raw": {} for name in RESOURCES}
    selected_responses = expected_records("winning_responses", input_dir)
    for row in expected_records("staged_documents", input_dir) + selected_responses:
        document = {"ingestion_timestamp": NOON, "raw_data": row.get("body"), **row}
        tables.get(f"{row['resource']}_raw", {})[row["source_file"]] = document
    updated_dir = write_inputs(
        tmp_path, **{name: rows.values() for name, rows in tables.items()}
    )
    expected = expected_rows("warehouse_build", updated_dir)
    expected += [
        (name, "staging", "passed", len(rows), 0) for name, rows in tables.items()
    ]
    assert_same_rows(collect_rows(warehouse.daily_run(spark, input_dir)), expected)


def test_interrupted_daily_run_completes_on_next_run(
    spark, clean_dir, tmp_path, stop_at_commit
):
    documents = {**make_valid_documents(), "odds": {}}
    responses = [
        response(index, f"competitions/PL/{name}", document)
        for index, (name, document) in enumerate(documents.items())
    ]
    stop_at_commit(3)
    with pytest.raises(InterruptedError):
        run_daily(create_response_df(spark, responses), tmp_path)
    assert union_staging_tables(
        get_staging_tables(TableStore(spark, tmp_path / "staging"))
    ).isEmpty()

    tomorrow = NOON + timedelta(days=1)
    report = run_daily(create_response_df(spark, []), tmp_path, loaded_at=tomorrow)
    warehouse_rows = collect_rows(report.filter("layer != 'staging'"))
    assert_same_rows(warehouse_rows, expected_rows("warehouse_build", clean_dir))
    staging = TableStore(spark, tmp_path / "staging")
    assert (
        collect_rows(
            union_staging_tables(get_staging_tables(staging)), "ingestion_timestamp"
        )
        == [(tomorrow,)] * 4
    )
    quarantined_rows = collect_rows(
        staging.read(QUARANTINE_TABLE), "resource", "reasons"
    )
    assert quarantined_rows == [("odds", ["unknown_resource"])]

    assert_same_rows(
        collect_rows(run_daily(create_response_df(spark, responses), tmp_path)),
        collect_rows(report),
    )
    assert TableStore(spark, tmp_path / "staging").version == staging.version


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
def test_incremental_refresh_equals_full_rebuild(request, spark, tmp_path, inputs):
    input_dir = request.getfixturevalue(inputs)
    updated_dir = write_upserted_tables(input_dir, tmp_path / "updated")

    report = warehouse.entities_incremental_refresh(
        spark, input_dir, tmp_path / "store"
    )
    entities = warehouse_entities(TableStore(spark, tmp_path / "store"))
    expected = []
    for table in ENTITY_COLUMNS:
        before, after = (
            Counter(expected_rows(table, path)) for path in (input_dir, updated_dir)
        )
        assert_same_rows(collect_rows(entities.rows(table)), after.elements())
        row_counters = (before, after, after - before, before - after)
        expected.append((table, *(counter.total() for counter in row_counters)))
    assert_same_rows(collect_rows(report), expected)


def test_refresh_adds_and_removes_scorers_on_squad_change(
    spark, clean_dir, tmp_path, stop_at_commit
):
    def refresh_and_get_state(*batch):
        store = incremental.open_entities(
            spark, tmp_path, InputFolder(spark, clean_dir).staged
        )
        incremental.refresh_entities(store, create_delivery_df(spark, batch))
        players_df = warehouse_entities(TableStore(spark, tmp_path)).rows(
            "int_players", "player_name"
        )
        return sorted(name for (name,) in collect_rows(players_df)), store.version

    empty_teams = delivery(1, "teams", "{}", at=NOON - timedelta(days=30))
    stop_at_commit(3)
    with pytest.raises(InterruptedError):
        refresh_and_get_state(empty_teams)
    assert refresh_and_get_state(empty_teams) == ([" Nilo", "Ariel Stone"], 3)
    restored_teams = delivery(2, "teams", make_valid_documents()["teams"])
    assert refresh_and_get_state(restored_teams) == (
        [" Nilo", "Ari Stone", "Kit Marsh"],
        4,
    )
    assert refresh_and_get_state(empty_teams, restored_teams) == (
        [" Nilo", "Ari Stone", "Kit Marsh"],
        4,
    )


def test_match_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_rows = collect_rows(warehouse.match_merge(spark, awkward_dir, tmp_path))
    version = TableStore(spark, tmp_path).version
    second_rows = collect_rows(warehouse.match_merge(spark, awkward_dir, tmp_path))
    assert_same_rows(second_rows, [(*row[:-1], "unchanged") for row in first_rows])
    assert TableStore(spark, tmp_path).version == version


def test_clean_match_fact_passes_checks_and_other_matches_are_quarantined(
    spark, sample_dir, tmp_path
):
    verdicts_df = warehouse.match_quarantine(spark, sample_dir, tmp_path)
    verdicts = collect_rows(verdicts_df, "match_id", "verdict")
    published_ids = {
        match_id for match_id, verdict in verdicts if verdict == "published"
    }
    store = TableStore(spark, tmp_path)
    fact_df = store.read(matches.CLEAN_MATCH_FACT)
    all_fact_rows = expected_rows("fct_matches", sample_dir)
    assert_same_rows(
        collect_rows(fact_df), [row for row in all_fact_rows if row[1] in published_ids]
    )
    checks = [check for check in WAREHOUSE_CHECKS if check.table == "fct_matches"]
    assert find_failing_groups(lambda table: fact_df, checks).isEmpty()
    quarantined_df = store.read(matches.QUARANTINED_MATCHES).filter(
        "source_file IS NOT NULL"
    )
    expected_quarantined = [row for row in verdicts if row[1] != "published"]
    assert_same_rows(
        collect_rows(quarantined_df, "match_id", "verdict"), expected_quarantined
    )


def test_interrupted_dashboard_refresh_preserves_published_tables(
    spark, awkward_dir, clean_dir, tmp_path, stop_at_commit
):
    dashboard.dashboard_refresh(spark, awkward_dir, tmp_path)
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        dashboard.dashboard_refresh(spark, clean_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    assert len(store.names()) == 14
    for name in store.names():
        assert_same_rows(
            collect_rows(store.read(name)),
            expected_rows(name.split("/")[1], awkward_dir),
        )
