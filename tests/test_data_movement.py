"""Tests that warehouse jobs shuffle only changed or duplicate rows, not entire wide tables."""

import pytest

from pitchlake.analytics.scorecard import team_season_scorecard
from pitchlake.operators import marts, sieve
from pitchlake.operators.gains import compute_deltas
from pitchlake.plans import incremental, warehouse
from pitchlake.plans.staging import SOURCE_FILE_KEY, load_deliveries, open_staging
from pitchlake.quality import checks
from pitchlake.runtime import spooled
from pitchlake.sources import store as store_module
from pitchlake.sources.store import Key, TableStore
from tests.datasets import make_valid_documents, delivery
from tests.support import (
    assert_same_rows,
    create_delivery_df,
    collect_rows,
    measure_shuffle_bytes,
    capture_stage_metrics,
    build_staging_from_documents,
)

# Synthetic test data: 512 incompressible characters per id.
PADDING_EXPR = "concat({})".format(
    ", ".join(f"sha2(concat(id, '/{n}'), 512)" for n in range(4))
)
NUM_ROWS = 2000
PADDING_BYTES = 512 * NUM_ROWS
# Synthetic test data: one megabyte that compresses well, like JSON.
LONG_NAME = "Stone" * 200_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def built(session, tmp_path_factory):
    staging = build_staging_from_documents(session, **make_valid_documents())
    return warehouse.refresh_warehouse(
        session, staging, tmp_path_factory.mktemp("built")
    ).root


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (1 << 20, 110)])
def test_hash_filter_has_no_false_negatives_even_when_saturated(
    session, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    hashes_df = session.range(50).selectExpr("xxhash64(id)")
    filtered_df = sieve.filter_by_hashes(
        session.range(5000), hashes_df, "xxhash64(id)", "xxhash64(id - 1000)"
    )
    ids = [row_id for (row_id,) in collect_rows(filtered_df)]
    assert {*range(50), *range(1000, 1050)} <= set(ids) and len(set(ids)) == len(
        ids
    ) <= most


def test_large_key_lookup_does_not_shuffle_table(session, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_BROADCAST_BYTES", 0)
    store = TableStore(session, tmp_path)
    matched_rows = []
    store.replace(
        "t",
        session.range(NUM_ROWS).selectExpr(
            "nullif(id, 0) AS k", f"{PADDING_EXPR} AS v"
        ),
    )
    keys_df = session.range(3).selectExpr("int(nullif(id, 0)) AS k")
    matched_df = store.lookup("t", keys_df, sieve=True)
    shuffle_bytes = measure_shuffle_bytes(
        session, lambda: matched_rows.extend(collect_rows(matched_df))
    )
    assert_same_rows([row[:1] for row in matched_rows], [(None,), (1,), (2,)])
    assert shuffle_bytes < PADDING_BYTES / 10


def test_venue_change_does_not_rebuild_matches(session, built, monkeypatch):
    store = TableStore(session, built)
    mart = marts.MARTS["fct_matches"]
    row_counts = []
    before = {name: warehouse.warehouse_tables(store)(name) for name in mart.needs}
    fact_df = store.read("marts/fct_matches")
    store.replace("marts/fct_matches", fact_df, incremental._MART_KEYS["fct_matches"])
    updated_teams_df = before["dim_teams"].withColumn(
        "team_venue", before["dim_teams"].team_key
    )
    deltas = {
        "int_matches": compute_deltas(before["int_matches"], before["int_matches"]),
        "dim_teams": compute_deltas(
            before["dim_teams"], store.replace("marts/dim_teams", updated_teams_df)
        ),
    }

    def build_spy(matches_df, *dimensions):
        row_counts.append(matches_df.count())
        return mart.build(matches_df, *dimensions)

    monkeypatch.setitem(marts.MARTS, "fct_matches", mart._replace(build=build_spy))
    assert incremental._update_mart(store, "fct_matches", before, deltas).isEmpty()
    assert row_counts == [0, 0]


def test_selective_rebuild_counts_changes_without_shuffling_rows(
    session, built, tmp_path
):
    teams_df = (
        TableStore(session, built)
        .read("intermediate/int_teams")
        .limit(1)
        .drop("team_venue")
    )
    venues_df = session.range(NUM_ROWS).selectExpr(
        f"if(id < 2, NULL, {PADDING_EXPR}) AS team_venue"
    )
    store, report = TableStore(session, tmp_path), []
    teams_df = store.replace("intermediate/int_teams", venues_df.crossJoin(teams_df))
    store.replace("marts/dim_teams", marts.dim_teams(teams_df.fillna("", "team_venue")))
    for name in set(map(warehouse.stored_name, warehouse.TABLES)) - set(store.names()):
        store.replace(name, TableStore(session, built).read(name).limit(0))
    store.commit()
    changes_df = warehouse.rebuild_tables(
        session, build_staging_from_documents(session), tmp_path, ["dim_teams"]
    )
    assert (
        measure_shuffle_bytes(session, lambda: report.extend(collect_rows(changes_df)))
        < PADDING_BYTES / 2
    )
    assert ("dim_teams", "chosen", NUM_ROWS, NUM_ROWS, 2, 2) in report


def test_quality_checks_shuffle_only_candidate_duplicates(session, tmp_path):
    store, results = TableStore(session, tmp_path), []
    ids_df = session.range(NUM_ROWS).union(session.range(3))
    store.replace(
        "marts/dim_teams",
        ids_df.selectExpr(f"if(id = 0, NULL, {PADDING_EXPR}) AS team_key"),
    )
    quality_checks = [
        *checks.unique("dim_teams", "team_key"),
        *checks.not_null("dim_teams", "team_key"),
        checks.unique_combination("dim_teams", "team_key"),
    ]
    shuffle_bytes = measure_shuffle_bytes(
        session,
        lambda: results.extend(
            warehouse._count_and_check(store, ["dim_teams"], quality_checks)
        ),
    )
    row_counts, check_results = results
    assert row_counts == {"dim_teams": NUM_ROWS + 3}
    failures = {row.check_name: row.failures for row in check_results}
    assert failures == {"unique": 2, "not_null": 2, "unique_combination": 3}
    assert shuffle_bytes < PADDING_BYTES / 4


def test_table_sizes_shuffles_only_candidate_duplicates(session, built):
    store, sizes = TableStore(session, built), []
    wide_df = (
        session.range(NUM_ROWS)
        .union(session.range(3))
        .selectExpr(f"{PADDING_EXPR} AS a", "'' AS b")
    )
    hash_collision_df = session.sql("VALUES ('x', NULL), (NULL, 'x')")
    store.replace("marts/dim_teams", wide_df.union(hash_collision_df))
    shuffle_bytes = measure_shuffle_bytes(
        session, lambda: sizes.extend(collect_rows(warehouse.table_sizes(store)))
    )
    assert ("dim_teams", "marts", NUM_ROWS + 5, NUM_ROWS + 2) in sizes
    assert shuffle_bytes < PADDING_BYTES / 4


def test_season_documents_are_not_shuffled_to_single_task(session, tmp_path):
    store = TableStore(session, tmp_path)
    documents_df = session.range(NUM_ROWS, numPartitions=4).selectExpr(
        "concat(id, '/2026/', id, '_teams_2026.json') AS source_file",
        f"{PADDING_EXPR} AS raw_data",
    )
    assert (
        measure_shuffle_bytes(
            session, lambda: store.upsert("t", documents_df, SOURCE_FILE_KEY)
        )
        < PADDING_BYTES / 10
    )
    assert (len(store.read("t").inputFiles()), store.read("t").count()) == (4, NUM_ROWS)


def test_unpartitioned_keyed_table_is_written_and_updated_by_all_tasks(
    session, tmp_path
):
    store = TableStore(session, tmp_path)
    key = Key(["id"])
    ids_df = session.range(NUM_ROWS, numPartitions=4)
    initial_df = store.replace("t", ids_df.selectExpr("id", "0 AS v"), key)
    store.swap("t", ids_df, ids_df.selectExpr("id", "1 AS v"), key)
    assert len(initial_df.inputFiles()) == 4
    for directory in store.folders("t"):
        rows_per_file_df = (
            session.read.parquet(directory).groupBy("_metadata.file_name").count()
        )
        assert set(collect_rows(rows_per_file_df, "count")) == {(NUM_ROWS // 4,)}
    assert_same_rows(
        collect_rows(store.read("t")), [(row_id, 1) for row_id in range(NUM_ROWS)]
    )


def make_large_teams_document(*player_ids):
    squad = [{"id": player_id, "name": LONG_NAME} for player_id in player_ids]
    return make_valid_documents()["teams"] | {"teams": [{"id": 1, "squad": squad}]}


def measure_max_stage_read_bytes(spark, action):
    return max(
        stage.inputBytes() + stage.shuffleReadBytes()
        for stage in capture_stage_metrics(spark, action)
    )


def test_refresh_does_not_read_uncompressed_documents(session, tmp_path):
    staging = build_staging_from_documents(session, teams=make_large_teams_document(1))
    report = []

    def refresh(object_id, *player_ids):
        store = incremental.open_entities(session, tmp_path, staging)
        batch_df = create_delivery_df(
            session,
            [delivery(object_id, "teams", make_large_teams_document(*player_ids))],
        )
        report.extend(collect_rows(incremental.refresh_entities(store, batch_df)))

    assert (
        measure_max_stage_read_bytes(session, lambda: refresh(1, 2))
        < len(LONG_NAME) / 2
    )
    assert (
        measure_max_stage_read_bytes(session, lambda: refresh(2, 2, 3))
        < len(LONG_NAME) / 2
    )
    assert [row[1:] for row in report if row[0] == "int_players"] == [
        (1, 1, 1, 1),
        (1, 2, 1, 0),
    ]


def test_load_does_not_read_uncompressed_deliveries(session, tmp_path):
    store = open_staging(session, tmp_path)
    actions = []
    batch_df = create_delivery_df(
        session, [delivery(1, "teams", make_large_teams_document(1))]
    )
    read_bytes = measure_max_stage_read_bytes(
        session,
        lambda: actions.extend(
            collect_rows(load_deliveries(store, batch_df), "load_action")
        ),
    )
    assert actions == [("inserted",)]
    assert read_bytes < len(LONG_NAME) / 2


def test_spooled_table_deletes_only_its_own_files_on_exit(spark, tmp_path, monkeypatch):
    (tmp_path / "other").touch()
    monkeypatch.setattr(
        "pitchlake.runtime.scratch_folder", lambda *_: str(tmp_path / "rows")
    )
    with pytest.raises(InterruptedError), spooled(spark.range(2)) as df:
        assert_same_rows(collect_rows(df), [(0,), (1,)])
        assert (tmp_path / "rows").is_dir()
        raise InterruptedError("stopped by the test")
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_scorecard_shuffles_fact_table_once(session, built):
    session = session.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    store = TableStore(session, built)
    squad_sizes = []
    memberships_df = session.range(NUM_ROWS).selectExpr(
        "string(id) AS player_key",
        "string(id DIV 10) AS team_key",
        "'s' AS season_key",
        "'c' AS competition_key",
    )
    store.replace("marts/bridge_player_team_season", memberships_df)
    scorecard_df = team_season_scorecard(warehouse.warehouse_tables(store))
    stages = capture_stage_metrics(
        session,
        lambda: squad_sizes.extend(
            collect_rows(scorecard_df, "season_key", "squad_size")
        ),
    )
    assert squad_sizes.count(("s", 10)) == NUM_ROWS // 10
    assert sum(stage.shuffleWriteRecords() > NUM_ROWS / 4 for stage in stages) == 1


def test_team_names_are_joined_per_match_not_per_side(session, built):
    read_table = warehouse.warehouse_tables(TableStore(session, built))
    matches_df = (
        read_table("fct_matches")
        .limit(1)
        .selectExpr("*", f"explode(sequence(1, {NUM_ROWS}))")
    )
    sides_df = marts.fct_team_matches(
        matches_df, read_table("dim_teams"), read_table("dim_date")
    )
    assert (
        max(
            stage.shuffleWriteRecords()
            for stage in capture_stage_metrics(session, sides_df.collect)
        )
        <= NUM_ROWS
    )
