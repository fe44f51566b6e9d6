"""Tests that jobs consume upstream outputs and that partial rebuilds match a full rebuild."""

import os
from collections import Counter
from uuid import uuid4

import pytest

from pitchlake import cli
from pitchlake.operators.marts import MARTS
from pitchlake.plans import incremental
from pitchlake.plans.dashboard import DATA_SETS
from pitchlake.plans.staging import QUARANTINE_TABLE
from pitchlake.plans.warehouse import MART_TABLES, TABLES, stored_name, warehouse_tables
from pitchlake.queries import dashboard, folders, ingest, warehouse
from pitchlake.sources.inputs import InputFolder
from pitchlake.sources.object_tree import read_as_deliveries
from pitchlake.sources.store import TableStore
from pitchlake.streaming.staging import stage_batch
from tests.datasets import (
    add_file,
    as_text,
    make_valid_documents,
    make_staged_league,
    delivery,
    key_of,
    match,
    response,
    write_inputs,
)
from tests.support import (
    write_upserted_tables,
    assert_same_rows,
    create_delivery_df,
    expected_records,
    expected_rows,
    capture_plans,
    collect_rows,
)


def write_tables_with_match_update(input_dir) -> str:
    """Write valid league data and a delivery that finishes the pending match 4-3 against a new team."""
    document = make_valid_documents()["matches"]
    document["matches"][1] = match(1002, 58, 59, (4, 3))
    return write_inputs(
        input_dir,
        **make_staged_league(),
        bronze_objects=[delivery(1, "matches", document)],
    )


def test_cli_chains_jobs_through_output_directories(spark, tmp_path):
    input_dir = write_tables_with_match_update(tmp_path / "in")
    staging_dir, warehouse_dir, dashboard_dir, output_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    assert cli.main(["bronze_to_staging", input_dir, staging_dir]) == 0
    assert cli.main(["warehouse_build", staging_dir, warehouse_dir]) == 1

    def run_downstream_jobs():
        assert cli.main(["dashboard_refresh", warehouse_dir, dashboard_dir]) == 0
        assert cli.main(["overview_kpis", warehouse_dir, "--save-to", output_dir]) == 0

    assert "from_json" not in capture_plans(spark, run_downstream_jobs)
    for store_dir, name in (
        (output_dir, "overview_kpis"),
        (dashboard_dir, "overview/overview_kpis"),
    ):
        assert collect_rows(
            TableStore(spark, store_dir).read(name), "played_matches", "goals"
        ) == [(2, 10)]

    assert (
        cli.main(["table_refresh", staging_dir, output_dir, "--table", "int_referees"])
        == 0
    )
    assert TableStore(spark, output_dir).names() == [
        "intermediate/int_referees",
        "overview_kpis",
    ]
    assert (
        cli.main(
            [
                "warehouse_rebuild",
                staging_dir,
                warehouse_dir,
                "--tables",
                "fct_team_matches",
            ]
        )
        == 0
    )
    scorecard = dashboard.team_season_scorecard(spark, warehouse_dir)
    assert all(f"{warehouse_dir}/marts/" in file for file in scorecard.inputFiles())
    assert_same_rows(
        collect_rows(scorecard, *scorecard.columns[5:]),
        [("Alder FC", 1, 2, 3, 2, 2.0, 1.0), ("Birch United", 2, 5, 0, 1, 1.0, 0.2)],
    )


@pytest.mark.parametrize("inputs", ["sample_dir", "empty_dir"])
def test_deliveries_propagate_to_dashboard(request, spark, tmp_path, inputs):
    input_dir = request.getfixturevalue(inputs)
    upserted_dir = write_upserted_tables(input_dir, tmp_path)

    def compute_metrics(table):
        rows = expected_records(table, upserted_dir)
        goals = [row.get("goals", row.get("goals_for")) for row in rows]
        goals = [float(value) for value in goals if value is not None]
        return len(rows), sum(goals) if goals else None

    staged_counts = Counter(
        row["target_table"] for row in expected_records("loaded_documents", input_dir)
    )
    expected = [
        (name, "staging", "passed", staged_counts[name], None)
        for name in make_staged_league()
    ]
    for table, layer, status, *_ in expected_rows("warehouse_build", upserted_dir):
        metrics = (None, None) if status == "skipped" else compute_metrics(table)
        expected.append((table, layer, status, *metrics))
    for table in (name.split("/")[1] for name in DATA_SETS):
        expected.append((table, "dashboard", "published", *compute_metrics(table)))
    assert_same_rows(
        collect_rows(dashboard.delivery_to_dashboard(spark, input_dir)), expected
    )


def test_selective_rebuild_rewrites_only_selected_and_downstream_tables(
    spark, tmp_path
):
    input_dir = write_tables_with_match_update(tmp_path / "in")
    output_dir = tmp_path / "out"
    with pytest.raises(ValueError, match="Cannot build"):
        warehouse.warehouse_selective_rebuild(
            spark, input_dir, output_dir, ["int_matches", "nothing"]
        )
    assert not output_dir.exists()

    report = warehouse.warehouse_selective_rebuild(spark, input_dir, output_dir)
    assert_same_rows(
        collect_rows(report.filter("action != 'kept' OR table_name = 'dim_date'")),
        [
            ("int_matches", "chosen", 2, 2, 1, 1),
            ("int_standings", "chosen", 2, 2, 0, 0),
            ("fct_matches", "dependent", 2, 2, 1, 1),
            ("fct_standings", "dependent", 2, 2, 0, 0),
            ("fct_team_matches", "dependent", 4, 4, 2, 2),
            ("dim_date", "kept", 4017, 4017, 0, 0),
        ],
    )
    version_counts = {
        t: len(list((output_dir / "warehouse" / stored_name(t)).iterdir()))
        for t in TABLES
    }
    assert version_counts == dict(
        collect_rows(report, "table_name", "if(action = 'kept', 1, 2)")
    )
    rerun_report = warehouse.warehouse_selective_rebuild(spark, input_dir, output_dir)
    assert set(collect_rows(rerun_report, "rows_added", "rows_removed")) == {(0, 0)}


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_incremental_mart_refresh_matches_full_refresh(
    request, spark, tmp_path, inputs
):
    input_dir = request.getfixturevalue(inputs)
    upserted_dir = write_upserted_tables(input_dir, tmp_path / "updated")
    report = warehouse.marts_incremental_refresh(spark, input_dir, tmp_path / "store")
    read_table = warehouse_tables(TableStore(spark, tmp_path / "store"))
    expected = []
    for table in MARTS:
        before, after = (
            Counter(expected_rows(table, path)) for path in (input_dir, upserted_dir)
        )
        assert_same_rows(collect_rows(read_table(table)), after.elements())
        row_counters = (before, after, after - before, before - after)
        expected.append((table, *(counter.total() for counter in row_counters)))
    assert_same_rows(collect_rows(report), [*expected, ("dim_date", 4017, 4017, 0, 0)])


def test_late_arriving_team_backfills_facts_without_rewriting_other_marts(
    spark, tmp_path
):
    documents = make_valid_documents()
    documents["matches"]["matches"].append(match(1003, 59, 57, (1, 0)))
    input_dir = write_inputs(tmp_path / "in", **make_staged_league(documents))
    output_dir = tmp_path / "out"
    warehouse.warehouse_refresh(spark, input_dir, output_dir)
    store = incremental.open_marts(
        spark, output_dir, InputFolder(spark, input_dir).staged
    )
    dirs_before = {table: store.folders(stored_name(table)) for table in MART_TABLES}

    documents["teams"]["teams"].append({"id": 59, "name": "Cedar Town"})
    batch_df = create_delivery_df(spark, [delivery(1, "teams", documents["teams"])])
    report = incremental.refresh_marts(store, batch_df).filter(
        "rows_added + rows_removed > 0"
    )
    expected_changes = [("dim_teams", 2, 3, 1, 0), ("fct_matches", 3, 3, 1, 1)]
    expected_changes.append(("fct_team_matches", 6, 6, 2, 2))
    assert_same_rows(collect_rows(report), expected_changes)
    rewritten = [
        table
        for table in dirs_before
        if store.folders(stored_name(table)) != dirs_before[table]
    ]
    assert rewritten == [table for table, *_ in expected_changes]


def test_files_overwritten_in_place_are_reingested(spark, tmp_path):
    def write_tree(name: str) -> None:
        files = {
            key_of("teams", f"L{n}"): {"teams": [{"id": n, "name": name}]}
            for n in range(40)
        }
        files |= {
            key_of("scorers"): "{}",
            key_of("matches"): name,
            key_of("odds"): "{}",
        }
        for key, document in files.items():
            (root / key).parent.mkdir(parents=True, exist_ok=True)
            (root / key).write_text(as_text(document))
            os.utime(root / key, (1e9, 1e9))

    root = tmp_path / "tree"
    streaming_store = TableStore(spark, tmp_path / "streamed")
    entity_store = incremental.open_entities(spark, tmp_path / "entities")
    for name, expected_outcomes in (
        ("old", {"inserted": 41}),
        ("new", {"changed": 40, "same": 1}),
    ):
        write_tree(name)
        report = folders.bronze_tree_load(spark, root, tmp_path / "staging")
        outcomes = Counter(outcome for (outcome,) in collect_rows(report, "found"))
        assert outcomes == expected_outcomes | {
            "invalid_json": 1,
            "unknown_resource": 1,
        }
        stage_batch(streaming_store, read_as_deliveries(spark, root))
        incremental.refresh_entities(entity_store, read_as_deliveries(spark, root))

    expected_teams = [(n, "new") for n in range(40)]
    for subdir in ("staging", "entities"):
        teams = warehouse.int_teams(spark, tmp_path / subdir)
        assert_same_rows(collect_rows(teams, "team_id", "team_name"), expected_teams)
    assert (
        streaming_store.read("teams_raw").filter("raw_data LIKE '%new%'").count() == 40
    )
    assert sorted(collect_rows(streaming_store.read(QUARANTINE_TABLE), "raw_data")) == [
        ("new",),
        ("old",),
        ("{}",),
    ]


@pytest.mark.parametrize("job", [ingest.extract_to_bronze, warehouse.daily_run])
def test_second_run_reads_only_new_log_files(spark, tmp_path, job):
    def write_log_file(response_id: int):
        row = response(response_id, f"competitions/L{response_id}/teams", "{}")
        return add_file(input_dir, "api_responses", [row])

    input_dir = write_inputs(tmp_path / "in")
    output_dir = tmp_path / "out"
    first_file = write_log_file(1)
    job(spark, input_dir, output_dir)
    # Deliberately corrupt the processed file so that reading it again would fail.
    first_file.write_bytes(uuid4().bytes)
    write_log_file(2)
    job(spark, input_dir, output_dir)
    bronze_store = InputFolder(spark, output_dir).store_with(["objects"], "bronze")
    assert sorted(collect_rows(bronze_store.read("objects"), "response_id")) == [
        (1,),
        (2,),
    ]
