"""Dashboard dataset queries. User selections are applied as filters on the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.analytics import competitions, players, scorecard, standings, teams
from pitchlake.plans.dashboard import DASHBOARD_ENTITIES, refresh_dashboard
from pitchlake.plans.delivery import run_dashboard_pipeline
from pitchlake.plans.warehouse import MART_TABLES, refresh_warehouse, warehouse_tables
from pitchlake.queries.context import (
    resolve_output_dir,
    find_warehouse,
    read_entities,
    read_stored_entities,
)
from pitchlake.runtime import scratch_folder
from pitchlake.sources.inputs import InputFolder


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played matches, goals, goals per match, players and teams per competition season."""
    return competitions.overview_kpis(read_entities(spark, data_dir))


def goals_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count played matches and goals per competition, season and matchday."""
    return competitions.goals_by_matchday(read_entities(spark, data_dir))


def goals_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's goals and share of total goals per competition and season."""
    return teams.goals_by_team(read_entities(spark, data_dir))


def home_away_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare home and away results per competition and season."""
    return competitions.home_away_split(read_entities(spark, data_dir))


def competition_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three teams per competition and season, including ties."""
    return standings.competition_leaders(read_entities(spark, data_dir))


def standings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published overall standings with team details."""
    return standings.standings_table(read_entities(spark, data_dir))


def team_results_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's results per competition and season."""
    return teams.team_results_by_season(read_entities(spark, data_dir))


def team_position_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year changes in position and points per team and competition."""
    return standings.team_position_trend(read_entities(spark, data_dir))


def team_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's matches in order, with opponent, home/away side, score and result."""
    return teams.team_match_history(read_entities(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by goals plus assists per competition and season, with ties."""
    return players.top_contributors(read_entities(spark, data_dir, ["scorers"]))


def player_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year changes in each player's goals and assists."""
    return players.player_season_trend(read_entities(spark, data_dir, ["scorers"]))


def player_competition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career statistics per competition."""
    return players.player_competition_history(
        read_entities(spark, data_dir, ["scorers"])
    )


def squad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each squad member's position, goals and assists per team, competition and season."""
    return players.squad_performance(
        read_entities(spark, data_dir, ["scorers", "teams"])
    )


def multi_team_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players who have belonged to more than one team."""
    return players.multi_team_players(
        read_entities(spark, data_dir, ["scorers", "teams"])
    )


def team_season_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's results, points, squad and scorers from the materialized marts."""
    inputs = InputFolder(spark, data_dir)
    store = find_warehouse(inputs, MART_TABLES)
    if store is None:
        store = refresh_warehouse(
            spark, inputs.staged, scratch_folder(spark, "warehouse")
        )
    return scorecard.team_season_scorecard(warehouse_tables(store))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all 14 datasets together from a consistent snapshot and report their sizes."""
    entities = read_stored_entities(spark, data_dir, DASHBOARD_ENTITIES)
    return refresh_dashboard(spark, entities, resolve_output_dir(spark, output_dir))


def delivery_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed documents, build and validate the warehouse, and publish the dashboard."""
    inputs = InputFolder(spark, data_dir)
    return run_dashboard_pipeline(
        inputs.deliveries(), resolve_output_dir(spark, output_dir), inputs.staged
    )
