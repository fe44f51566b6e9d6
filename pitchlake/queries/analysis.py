"""Analytical queries outside the dashboard: history, form, ratings, networks and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.analytics import (
    competitions,
    form,
    networks,
    players,
    ratings,
    sketches,
    standings,
    teams,
)
from pitchlake.models import goals_forecast, match_outcome, player_profiles
from pitchlake.operators import history
from pitchlake.operators.calendar import dim_date
from pitchlake.queries.context import resolve_output_dir, read_entities
from pitchlake.sources.inputs import InputFolder
from pitchlake.sources.store import publish


def match_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match changes between consecutive document versions."""
    inputs = InputFolder(spark, data_dir)
    return history.build_match_changelog(inputs.staged("matches"), inputs.deliveries())


def team_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each team's names and venues."""
    inputs = InputFolder(spark, data_dir)
    team_versions = history.build_team_history(
        inputs.staged("teams"), inputs.deliveries()
    )
    return publish(resolve_output_dir(spark, output_dir), "team_history", team_versions)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results and its longest winning and unbeaten streaks."""
    return form.team_form(read_entities(spark, data_dir))


def table_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points and league position after every matchday."""
    return standings.table_by_matchday(read_entities(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return teams.head_to_head(read_entities(spark, data_dir))


def referee_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match, goal and home win statistics per referee."""
    return competitions.referee_record(InputFolder(spark, data_dir).staged("matches"))


def squad_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's retained, new and departed players year over year."""
    return players.squad_turnover(read_entities(spark, data_dir))


def goals_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up matches and goals by month, quarter and year, with a grand total."""
    return competitions.goals_calendar_rollup(read_entities(spark, data_dir))


def fixture_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixtures, played matches and goals for every day in the date dimension."""
    return competitions.fixture_calendar(
        read_entities(spark, data_dir), dim_date(spark)
    )


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating after every month in which it played."""
    return ratings.elo_ratings(read_entities(spark, data_dir))


def team_power_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all teams, weighting wins by opponent strength."""
    return ratings.power_scores(read_entities(spark, data_dir))


def club_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of teams linked by shared players."""
    return networks.club_networks(read_entities(spark, data_dir))


def distinct_players_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sketches per competition and year, and estimate distinct players per rollup level."""
    player_sketches = sketches.player_sketches(read_entities(spark, data_dir))
    published = publish(
        resolve_output_dir(spark, output_dir), "player_sketches", player_sketches
    )
    return sketches.estimate_players(published)


def contribution_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of goals plus assists per match, by competition and overall."""
    return players.contribution_quantiles(read_entities(spark, data_dir))


def match_outcome_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on results before 2026 and predict outcome probabilities for later fixtures."""
    entities = read_entities(spark, data_dir)
    store = match_outcome.predict_outcomes(
        entities, resolve_output_dir(spark, output_dir)
    )
    return store.read(match_outcome.PREDICTIONS)


def player_goals_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each player's goals in 2025 from the previous two years."""
    entities = read_entities(spark, data_dir)
    store = goals_forecast.forecast_goals(
        entities, resolve_output_dir(spark, output_dir)
    )
    return store.read(goals_forecast.FORECASTS)


def player_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster players with at least ten matches into four attacking profiles."""
    entities = read_entities(spark, data_dir)
    store = player_profiles.cluster_players(
        entities, resolve_output_dir(spark, output_dir)
    )
    return store.read(player_profiles.PLAYER_CLUSTERS_TABLE)
