"""Publish the datasets for the four dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.analytics import competitions, players, standings, teams
from pitchlake.operators.entities import ENTITY_COLUMNS, Entities
from pitchlake.relational import row_counts
from pitchlake.runtime import map_concurrently
from pitchlake.sources.store import TableStore

# Dataset builders, keyed by table name in the form "page/dataset".
DATA_SETS = {
    "overview/overview_kpis": competitions.overview_kpis,
    "overview/goals_by_matchday": competitions.goals_by_matchday,
    "overview/goals_by_team": teams.goals_by_team,
    "overview/home_away_split": competitions.home_away_split,
    "standings/competition_leaders": standings.competition_leaders,
    "standings/standings_table": standings.standings_table,
    "team/team_results_by_season": teams.team_results_by_season,
    "team/team_position_trend": standings.team_position_trend,
    "team/team_match_history": teams.team_match_history,
    "player/top_contributors": players.top_contributors,
    "player/player_season_trend": players.player_season_trend,
    "player/player_competition_history": players.player_competition_history,
    "player/squad_performance": players.squad_performance,
    "player/multi_team_players": players.multi_team_players,
}

DASHBOARD_ENTITIES = tuple(table for table in ENTITY_COLUMNS if table != "int_referees")


def refresh_dashboard(
    spark: SparkSession, entities: Entities, dashboard_dir: str
) -> DataFrame:
    """Overwrite all datasets in a single commit so that readers see a consistent snapshot.

    ``entities`` is read repeatedly and should be materialized. Returns each dataset's row count.
    """
    store = TableStore(spark, dashboard_dir)

    def write_dataset(name: str) -> DataFrame:
        return store.replace(name, DATA_SETS[name](entities))

    written_tables = map_concurrently(spark, DATA_SETS, write_dataset)
    store.commit()
    return row_counts(written_tables).selectExpr(
        "split_part(table_name, '/', 2) AS dataset",
        "split_part(table_name, '/', 1) AS page",
        "row_count",
    )
