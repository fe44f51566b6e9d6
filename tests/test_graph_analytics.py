"""Tests comparing ratings and club networks with single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from pitchlake.analytics import networks, ratings, standings
from pitchlake.analytics.networks import club_networks
from pitchlake.analytics.ratings import elo_ratings, power_scores
from pitchlake.operators import graph
from pitchlake.queries import analysis
from pitchlake.runtime import scratch_folder
from tests.datasets import match
from tests.support import (
    assert_same_rows,
    build_entities,
    expected_records,
    collect_rows,
)


@pytest.fixture(params=["sample", "awkward with hubs", "empty"])
def folder(request, monkeypatch):
    if "hubs" in request.param:
        monkeypatch.setattr(graph, "HUB_DEGREE", 3)
    return request.getfixturevalue(f"{request.param.split()[0]}_dir")


def test_elo_ratings(spark, folder):
    sides_by_month = defaultdict(list)
    for side in _get_valid_match_sides(folder):
        if side["match_date"]:
            sides_by_month[side["match_date"].replace(day=1)].append(side)
    current_ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month in sorted(sides_by_month):
        residuals = defaultdict(list)
        for side in sides_by_month[month]:
            rating_diff = (
                current_ratings[side["opponent_id"]] - current_ratings[side["team_id"]]
            )
            residuals[side["team_id"]].append(
                (side["edge"] + 1) / 2 - 1 / (1 + 10 ** (rating_diff / 400))
            )
        for team, values in residuals.items():
            current_ratings[team] += 20 * sum(values)
            expected.append((team, month, len(values), current_ratings[team]))
    assert_same_rows(collect_rows(analysis.team_elo_ratings(spark, folder)), expected)


def test_elo_updates_use_start_of_month_ratings(spark):
    entities = build_entities(
        spark, matches={"matches": [match(n, 1, 2, (1, 0)) for n in range(3)]}
    )
    assert dict(collect_rows(elo_ratings(entities), "team_id", "rating")) == {
        1: 1530.0,
        2: 1470.0,
    }


def test_monthly_elo_update_processes_only_active_teams(spark, monkeypatch):
    row_counts = []
    original_rate_month = ratings._rate_month

    def rate_month_spy(pairings_df, k_factor):
        row_counts.append(pairings_df.count())
        return original_rate_month(pairings_df, k_factor)

    monkeypatch.setattr(ratings, "_rate_month", rate_month_spy)
    matches = [match(n, 2 * n, 2 * n + 1, (0, 0)) for n in range(50)]
    matches.append(match(99, 0, 7, (1, 0), "2099-01-01T00:00:00Z"))
    ratings_df = elo_ratings(build_entities(spark, matches={"matches": matches}))
    assert dict(
        collect_rows(ratings_df.filter("rating != 1500"), "team_id", "rating")
    ) == {0: 1510, 7: 1490}
    assert row_counts == [100, 2]


def test_power_scores(spark, folder):
    _assert_power_scores(
        analysis.team_power_scores(spark, folder), _get_match_results(folder)
    )


def test_power_scores_converge_when_many_teams_link_to_closed_cycle(spark):
    wins = [(0, loser) for loser in range(2, 200)] + [(0, 1), (1, 0)]
    wins += [(team + 1, team) for team in range(300, 360)]
    entities = build_entities(
        spark, matches={"matches": [match(0, *pair, (1, 0)) for pair in wins]}
    )
    results = [
        side
        for winner, loser in wins
        for side in ((winner, loser, 1), (loser, winner, -1))
    ]
    _assert_power_scores(power_scores(entities), results)


def test_iterations_recover_from_loss_of_all_executor_state(
    spark, awkward_dir, monkeypatch
):
    spark_env = spark._jsc.sc().env()
    original_write = DataFrameWriter.parquet

    def write_then_clear_executor_state(writer, *args, **options):
        original_write(writer, *args, **options)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_clear_executor_state)
    _assert_power_scores(
        analysis.team_power_scores(spark, awkward_dir), _get_match_results(awkward_dir)
    )


def test_graph_operations_inherit_caller_checkpoint_dir(spark, tmp_path):
    options = {"spark.checkpoint.dir": str(tmp_path)}
    session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), options
    )
    nodes_df = graph.Graph(session.sql("SELECT 1L AS node, 2L AS neighbour")).nodes()
    assert scratch_folder(nodes_df.sparkSession, "rows").startswith(str(tmp_path))
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"


def test_club_networks(spark, folder):
    memberships = expected_records("int_player_team_season", folder)
    expected = _compute_expected_networks(
        (row["player_id"], row["team_id"]) for row in memberships
    )
    assert_same_rows(collect_rows(analysis.club_networks(spark, folder)), expected)


def test_long_transfer_chain_forms_one_connected_component(spark):
    pairs = [
        (player, team)
        for player in range(1500)
        for team in (player - 700, player - 699)
    ]
    pairs += [(None, 5000), (None, 5001), (9000, 5002)]
    assert_same_rows(
        collect_rows(club_networks(_build_squad_entities(spark, pairs))),
        _compute_expected_networks(pairs),
    )


def test_network_counts_are_exact_with_high_degree_players(spark):
    rng = random.Random(4)
    team_counts = [60, 25, 25, 6] + [rng.randint(1, 5) for _ in range(120)]
    teams_by_player = [rng.sample(range(150), num_teams) for num_teams in team_counts]
    pairs = [
        (player, team) for player, teams in enumerate(teams_by_player) for team in teams
    ]
    networks_df = club_networks(_build_squad_entities(spark, pairs), career_teams=5)
    assert_same_rows(collect_rows(networks_df), _compute_expected_networks(pairs))


def test_high_degree_player_aggregation_scales_linearly_with_team_count(
    spark, monkeypatch
):
    row_counts = []
    original_aggregate = networks.aggregate

    def aggregate_spy(df, by, *measures):
        if "bitmap_or_agg" in measures[0]:
            row_counts.append(df.count())
        return original_aggregate(df, by, *measures)

    monkeypatch.setattr(networks, "aggregate", aggregate_spy)
    for num_teams in (1000, 2000):
        rng = random.Random(6)
        pairs = [
            (n, team)
            for n in range(20)
            for team in range(num_teams)
            if rng.random() < 0.3
        ]
        assert_same_rows(
            collect_rows(club_networks(_build_squad_entities(spark, pairs))),
            _compute_expected_networks(pairs),
        )
    assert row_counts[1] < 2.2 * row_counts[0] < 15_000


def test_large_league_table_is_distributed_across_tasks(spark, monkeypatch):
    file_counts = []
    original_materialize = standings.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(standings, "materialize", materialize_spy)
    matches = [match(n, n, n + 1, (1, 0), matchday=n % 30) for n in range(400)]
    standings_df = standings.table_by_matchday(
        build_entities(spark, matches={"matches": matches})
    )
    assert standings_df.count() == 401 * 30 and file_counts[-1] == 8


def _get_valid_match_sides(input_dir):
    sides = expected_records("played_sides", input_dir)
    return [
        side
        for side in sides
        if len({side["team_id"], side["opponent_id"]} - {None}) == 2
    ]


def _get_match_results(input_dir):
    return [
        (side["team_id"], side["opponent_id"], side["edge"])
        for side in _get_valid_match_sides(input_dir)
    ]


def _assert_power_scores(scores_df, results):
    teams = sorted({team for team, _, _ in results})
    wins = Counter(team for team, _, outcome in results if outcome > 0)
    losses = Counter(team for team, _, outcome in results if outcome < 0)
    coefficients = np.eye(len(teams))
    for team, opponent, outcome in results:
        if outcome > 0:
            coefficients[teams.index(team), teams.index(opponent)] -= (
                0.85 / losses[opponent]
            )
    expected_scores = np.linalg.solve(coefficients, np.full(len(teams), 0.15))
    actual = sorted(collect_rows(scores_df))
    assert [row[:3] for row in actual] == [
        (team, wins[team], losses[team]) for team in teams
    ]
    np.testing.assert_allclose([row[3] for row in actual], expected_scores, rtol=1e-3)


def _build_squad_entities(spark, pairs):
    teams = [{"id": team, "squad": [{"id": player}]} for player, team in pairs]
    return build_entities(spark, teams={"teams": teams})


def _compute_expected_networks(pairs):
    teams_by_player = defaultdict(set)
    adjacency = defaultdict(set)
    for player, team in pairs:
        if player is not None and team is not None:
            teams_by_player[player].add(team)
    for teams in teams_by_player.values():
        for team in teams:
            adjacency[team] |= teams
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component, frontier = set(), {min(unvisited)}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[team] for team in frontier)) - component
        unvisited -= component
        rows += [
            (team, min(component), len(component), len(adjacency[team]) - 1)
            for team in component
        ]
    return rows
