"""Tests that estimates stay within error bounds and models beat baselines on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from pitchlake.analytics.players import contribution_quantiles
from pitchlake.analytics.sketches import estimate_players, player_sketches
from pitchlake.models import goals_forecast, match_outcome, player_profiles
from pitchlake.operators.entities import StoredEntities
from pitchlake.queries import analysis
from pitchlake.queries.context import read_entities
from pitchlake.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    build_entities,
    expected_records,
    expected_rows,
    collect_rows,
)

ALL_INPUTS = pytest.mark.parametrize(
    "inputs", ["sample_dir", "awkward_dir", "clean_dir", "empty_dir"]
)
OUTCOMES = ["HOME_TEAM", "DRAW", "AWAY_TEAM"]


@ALL_INPUTS
def test_approx_distinct_player_counts(request, spark, inputs):
    input_dir = request.getfixturevalue(inputs)
    season_years = _get_season_years(input_dir)
    groups = defaultdict(list)
    for player, _, season, competition, *_ in expected_rows(
        "int_player_team_season", input_dir
    ):
        year = season_years.get(season)
        if None not in (player, competition, year):
            groups["competition_season", competition, year].append(player)
            groups["competition", competition, None].append(player)
            groups["season", None, year].append(player)
            groups["total", None, None].append(player)
    actual = collect_rows(analysis.distinct_players_approx(spark, input_dir))
    assert_same_rows(
        [row[:4] for row in actual], [(*key, len(ids)) for key, ids in groups.items()]
    )
    for row in actual:
        assert row[4] == pytest.approx(len(set(groups[row[:3]])), rel=0.03)


def test_sketches_have_bounded_size_and_count_shared_players_once(spark):
    tables = {
        "int_player_team_season": spark.range(600_000).selectExpr(
            "id div 2 AS player_id", "id % 2 AS competition_id", "1L AS season_id"
        ),
        "int_seasons": spark.sql("SELECT 1L AS season_id, '2024' AS season_year"),
    }
    sketches_df = player_sketches(StoredEntities(tables.__getitem__))
    header_bytes = 40
    assert (
        collect_rows(sketches_df, "length(player_sketch)")
        == [(2**14 + header_bytes,)] * 2
    )
    for (estimate,) in collect_rows(estimate_players(sketches_df), "approx_players"):
        assert estimate == pytest.approx(300_000, rel=0.03)


@ALL_INPUTS
def test_contribution_percentiles_are_input_values_within_rank_error(
    request, spark, inputs
):
    input_dir = request.getfixturevalue(inputs)
    groups = defaultdict(list)
    for _, _, _, competition, played, goals, assists, _ in expected_rows(
        "int_scorers", input_dir
    ):
        if competition is not None and (played or 0) > 0:
            for key in (("competition", competition), ("total", None)):
                groups[key].append(float((goals or 0) + (assists or 0)) / float(played))
    actual = collect_rows(analysis.contribution_quantiles_approx(spark, input_dir))
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(v)) for key, v in groups.items()]
    )
    for row in actual:
        values = sorted(groups[row[:2]])
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in values
            assert bisect_left(values, value) + 1 <= math.ceil(
                (quantile + 0.01) * len(values)
            )
            assert bisect_right(values, value) >= math.floor(
                (quantile - 0.01) * len(values)
            )


def test_contribution_percentiles_on_high_cardinality_input(spark):
    scorers_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "1L AS competition_id",
        "200000 AS played_matches",
        "id * 7919 % 200000 AS goals",
        "0 AS assists",
    )
    for row in collect_rows(
        contribution_quantiles(StoredEntities(lambda table: scorers_df))
    ):
        assert row[3:] == pytest.approx((0.5, 0.9, 0.99), abs=0.002)


@ALL_INPUTS
def test_outcome_probabilities(request, spark, tmp_path, inputs):
    input_dir = request.getfixturevalue(inputs)
    train_rows, test_rows = [], []
    for side in expected_records("match_sides", input_dir):
        teams = side["team_id"], side["opponent_id"]
        if side["home_away"] == "Home" and None not in (side["match_date"], *teams):
            has_result = side["match_status"] == "FINISHED" and side["edge"] is not None
            row = (
                side["match_id"],
                *teams,
                OUTCOMES[1 - side["edge"]] if has_result else None,
            )
            (train_rows if side["match_date"] < date(2026, 1, 1) else test_rows).append(
                row
            )

    actual = collect_rows(analysis.match_outcome_model(spark, input_dir, tmp_path))
    assert_same_rows([row[:4] for row in actual], test_rows)
    assert all(
        min(row[4:]) > 0 and sum(row[4:]) == pytest.approx(1, abs=1e-9)
        for row in actual
    )
    if inputs == "sample_dir":
        class_counts = Counter(row[3] for row in train_rows if row[3])
        held_out = [row for row in actual if row[3]]
        log_loss = -np.mean(
            [math.log(row[4 + OUTCOMES.index(row[3])]) for row in held_out]
        )
        baseline_log_loss = -np.mean(
            [math.log(class_counts[row[3]] / class_counts.total()) for row in held_out]
        )
        assert log_loss < 0.95 * baseline_log_loss
        metrics = collect_rows(TableStore(spark, tmp_path).read(match_outcome.METRICS))
        assert_same_rows(
            metrics,
            [(class_counts.total(), len(held_out), log_loss, baseline_log_loss)],
        )


def test_future_results_do_not_leak_into_outcome_probabilities(
    spark, awkward_dir, tmp_path
):
    matches_df = read_entities(spark, awkward_dir).rows("int_matches")
    modified_df = matches_df.selectExpr(
        "* EXCEPT (home_team_score, match_status)",
        "if(year(match_date) < 2026, home_team_score, 9) AS home_team_score",
        "if(year(match_date) < 2026, match_status, 'FINISHED') AS match_status",
    )

    def predict_probabilities(df):
        store = match_outcome.predict_outcomes(
            StoredEntities(lambda table: df), tmp_path
        )
        return collect_rows(store.read(match_outcome.PREDICTIONS).drop("outcome"))

    assert_same_rows(
        predict_probabilities(modified_df), predict_probabilities(matches_df)
    )


@ALL_INPUTS
def test_goal_forecasts(request, spark, tmp_path, inputs):
    input_dir = request.getfixturevalue(inputs)
    season_years = _get_season_years(input_dir)
    goals = defaultdict(Counter)
    for row in expected_records("scorer_counts", input_dir):
        goals[season_years.get(row["season_id"])][row["player_id"]] += float(
            row["goals"]
        )
    expected = [
        (player, prior_goals, goals["2025"][player])
        for player, prior_goals in goals["2024"].items()
    ]

    actual = collect_rows(analysis.player_goals_forecast(spark, input_dir, tmp_path))
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] < math.inf for row in actual)
    if inputs == "sample_dir":
        _, _, actual_goals, predicted_goals = np.array(actual).T
        rmse = np.sqrt(np.mean((predicted_goals - actual_goals) ** 2))
        assert rmse < 0.9 * actual_goals.std()
        metrics_df = TableStore(spark, tmp_path).read(goals_forecast.METRICS)
        assert_same_rows(
            collect_rows(metrics_df, "rmse", "baseline_rmse"),
            [(rmse, actual_goals.std())],
        )


def test_future_seasons_do_not_leak_into_goal_forecasts(spark, sample_dir, tmp_path):
    entities = read_entities(spark, sample_dir)
    future_seasons = tuple(
        season
        for season, year in _get_season_years(sample_dir).items()
        if year > "2024"
    )

    def run_forecast(goals_expr):
        scorers_df = entities.rows("int_scorers").selectExpr(
            "* EXCEPT (goals)", f"{goals_expr} AS goals"
        )
        tables = {
            "int_scorers": scorers_df,
            "int_seasons": entities.rows("int_seasons"),
        }
        store = goals_forecast.forecast_goals(
            StoredEntities(tables.__getitem__), tmp_path
        )
        return collect_rows(store.read(goals_forecast.FORECASTS).drop("actual_goals"))

    assert_same_rows(
        run_forecast(f"if(season_id IN {future_seasons}, 50, goals)"),
        run_forecast("goals"),
    )


@ALL_INPUTS
def test_player_profiles(request, spark, tmp_path, inputs):
    input_dir = request.getfixturevalue(inputs)
    career_totals = defaultdict(lambda: np.zeros(4, dtype=object))
    for player, _, _, _, *counts in expected_rows("scorer_counts", input_dir):
        career_totals[player] += counts
    expected = [
        (player, *(float(count) / float(played) for count in counts))
        for player, (played, *counts) in career_totals.items()
        if played >= 10
    ]

    actual = collect_rows(analysis.player_profile_clusters(spark, input_dir, tmp_path))
    assert_same_rows([row[:4] for row in actual], expected)
    if inputs == "sample_dir":
        features = np.array(actual)[:, 1:4]
        labels = np.array([row[4] for row in actual])
        centroids = np.array([features[labels == n].mean(axis=0) for n in range(4)])
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
        assert ((features - centroids[labels]) ** 2).sum() < 0.4 * total_sum_of_squares
        assert np.mean(squared_distances.argmin(axis=1) == labels) > 0.98
        stored_centroids = collect_rows(
            TableStore(spark, tmp_path).read(player_profiles.CENTRES_TABLE)
        )
        assert_same_rows(
            stored_centroids,
            [(n, (labels == n).sum(), *centroids[n]) for n in range(4)],
        )


def test_identical_players_share_one_cluster(spark, tmp_path):
    scorers = [{"player": {"id": n}, "playedMatches": 10, "goals": 1} for n in range(3)]
    entities = build_entities(spark, scorers={"scorers": scorers})
    store = player_profiles.cluster_players(entities, tmp_path)
    assert (
        collect_rows(
            store.read(player_profiles.PLAYER_CLUSTERS_TABLE), "cluster_number"
        )
        == [(0,)] * 3
    )


def _get_season_years(input_dir):
    return dict(
        row for row in expected_rows("season_years", input_dir) if None not in row
    )
