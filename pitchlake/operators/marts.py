"""The star schema: five dimensions, a bridge table and four fact tables.

Fact tables replace each natural key with the dimension's surrogate key. Rows with a null or
unmatched natural key are kept with a null surrogate key. Duplicate natural keys in a dimension
cause join fan-out; the uniqueness checks block such a dimension before the facts are built.

Only the date dimension has a broadcast hint. The other dimensions grow with the data, so Spark
chooses the join strategy by size and splits skewed partitions in shuffle joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from pitchlake.functions.keys import surrogate_key
from pitchlake.functions.scores import SIDE_RESULT, ratio
from pitchlake.operators.calendar import dim_date
from pitchlake.operators.entities import Entities
from pitchlake.operators.sides import unpivot_home_away

# Resolves a warehouse table name to its DataFrame.
Tables = Callable[[str], DataFrame]

MATCH_FACT_COLUMNS = (
    f"{surrogate_key('match_id')} AS match_key",
    "match_id",
    "competition_key",
    "season_key",
    "date_key",
    "match_datetime",
    "home_team_key",
    "away_team_key",
    "home_team_score",
    "away_team_score",
    "winner_team_key",
    "match_result",
    "match_status",
    "duration",
    "match_matchday",
    "match_stage",
    "match_group",
)


def dim_competitions(competitions: DataFrame) -> DataFrame:
    """Build the competition dimension with a surrogate key derived from ``competition_id``."""
    return competitions.selectExpr(
        f"{surrogate_key('competition_id')} AS competition_key", "*"
    )


def dim_seasons(seasons: DataFrame) -> DataFrame:
    """Build the season dimension with a surrogate key derived from the season's id and year."""
    return seasons.selectExpr(
        f"{surrogate_key('season_id', 'season_year')} AS season_key", "*"
    )


def dim_teams(teams: DataFrame) -> DataFrame:
    """Build the team dimension with a surrogate key derived from ``team_id``."""
    return teams.selectExpr(
        f"{surrogate_key('team_id')} AS team_key",
        "team_id",
        "team_name",
        "team_short_name",
        "team_tla",
        "team_crest",
        "team_club_colors",
        "team_founded",
        "team_address",
        "team_website",
        "team_venue",
        "area_id",
        "area_name",
        "area_code",
        "area_flag",
    )


def dim_players(players: DataFrame) -> DataFrame:
    """Build the player dimension with a surrogate key derived from ``player_id``."""
    return players.selectExpr(f"{surrogate_key('player_id')} AS player_key", "*")


def bridge_player_team_season(
    memberships: DataFrame,
    competitions: DataFrame,
    seasons: DataFrame,
    teams: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Build the bridge table linking players to teams per season and competition."""
    keyed_df = _with_dimension_keys(
        memberships,
        player=players,
        team=teams,
        season=seasons,
        competition=competitions,
    )
    matched_season_id = "if(season_key IS NULL, NULL, season_id)"
    key_expr = surrogate_key(
        "player_key", "team_key", matched_season_id, "competition_key"
    )
    return keyed_df.selectExpr(
        f"{key_expr} AS player_team_season_key",
        "player_key",
        "team_key",
        "season_key",
        "competition_key",
        "player_section",
        "player_position",
        "player_shirt_number",
        "relationship_source",
    )


def fct_matches(
    matches: DataFrame,
    competitions: DataFrame,
    seasons: DataFrame,
    teams: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Build the match fact table, including unplayed matches.

    ``date_key`` is null for dates outside the date dimension.
    """
    date_lookup = broadcast(calendar.selectExpr("date_day AS match_date", "date_key"))
    keyed_df = _with_dimension_keys(
        matches.join(date_lookup, "match_date", "left"),
        home_team=teams,
        away_team=teams,
        winner_team=teams,
        season=seasons,
        competition=competitions,
    )
    return keyed_df.selectExpr(*MATCH_FACT_COLUMNS)


def fct_scorers(
    scorers: DataFrame,
    competitions: DataFrame,
    seasons: DataFrame,
    teams: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Build the scorer fact table, including goals plus assists per match.

    Reports depend on the misspelled column name ``goals_and_assits_ratio``.
    """
    keyed_df = _with_dimension_keys(
        scorers, player=players, team=teams, season=seasons, competition=competitions
    )
    contributions_per_match = ratio(
        "coalesce(goals, 0) + coalesce(assists, 0)", "played_matches"
    )
    return keyed_df.selectExpr(
        "player_key",
        "team_key",
        "season_key",
        "competition_key",
        "played_matches",
        "goals",
        "assists",
        "penalties",
        f"{contributions_per_match} AS goals_and_assits_ratio",
    )


def fct_standings(
    standings: DataFrame, competitions: DataFrame, seasons: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build the standings fact table for all stages and types, with source measures unchanged."""
    keyed_df = _with_dimension_keys(
        standings, team=teams, season=seasons, competition=competitions
    )
    return keyed_df.selectExpr(
        "team_key",
        "competition_key",
        "season_key",
        "stage",
        "type",
        "team_position",
        "form",
        "played_games",
        "won",
        "draw",
        "lost",
        "points",
        "goals_for",
        "goals_against",
        "goals_difference",
    )


def fct_team_matches(
    match_fact: DataFrame, teams: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build a fact table with one row per match and team, including names, date and result."""
    date_lookup = broadcast(calendar.selectExpr("date_key", "date_day AS match_date"))
    enriched_df = match_fact
    for role in ("home_team", "away_team"):
        team_names = teams.filter("team_id IS NOT NULL").selectExpr(
            f"team_key AS {role}_key", f"team_name AS {role}_name"
        )
        enriched_df = enriched_df.join(team_names, f"{role}_key", "left")
    unpivoted_df = unpivot_home_away(
        enriched_df.join(date_lookup, "date_key", "left"),
        team_key=("team_key", "opponent_team_key"),
        team_name=("team_name", "opponent_team_name"),
        team_score=("team_score", "opponent_score"),
    )
    return unpivoted_df.selectExpr(
        f"{surrogate_key('match_id', 'team_key')} AS team_match_key",
        "match_key",
        "match_id",
        "competition_key",
        "season_key",
        "date_key",
        "team_key",
        "opponent_team_key",
        "team_name",
        "opponent_team_name",
        "match_date",
        "home_away",
        "team_score",
        "opponent_score",
        f"{SIDE_RESULT} AS result",
        "match_status",
        "match_matchday",
        "match_stage",
        "match_group",
    )


class Mart(NamedTuple):
    """A mart's build function and its upstream tables, in argument order.

    From dimensions other than ``dim_date``, the function reads only the surrogate key, the natural
    key and the ``labels`` columns.
    """

    build: Callable[..., DataFrame]
    needs: tuple[str, ...]
    labels: tuple[str, ...] = ()


_SHARED_DIMENSIONS = ("dim_competitions", "dim_seasons", "dim_teams")

MARTS = {
    "dim_competitions": Mart(dim_competitions, ("int_competitions",)),
    "dim_seasons": Mart(dim_seasons, ("int_seasons",)),
    "dim_teams": Mart(dim_teams, ("int_teams",)),
    "dim_players": Mart(dim_players, ("int_players",)),
    "bridge_player_team_season": Mart(
        bridge_player_team_season,
        ("int_player_team_season", *_SHARED_DIMENSIONS, "dim_players"),
    ),
    "fct_matches": Mart(fct_matches, ("int_matches", *_SHARED_DIMENSIONS, "dim_date")),
    "fct_scorers": Mart(
        fct_scorers, ("int_scorers", *_SHARED_DIMENSIONS, "dim_players")
    ),
    "fct_standings": Mart(fct_standings, ("int_standings", *_SHARED_DIMENSIONS)),
    "fct_team_matches": Mart(
        fct_team_matches,
        ("fct_matches", "dim_teams", "dim_date"),
        labels=("team_name",),
    ),
}


def define_table(
    spark: SparkSession, name: str, entities: Entities, get_table: Tables
) -> DataFrame:
    """Return the DataFrame for a warehouse table, resolving mart inputs with ``get_table``."""
    if name in MARTS:
        return MARTS[name].build(*map(get_table, MARTS[name].needs))
    return dim_date(spark) if name == "dim_date" else entities.rows(name)


def star_schema(spark: SparkSession, entities: Entities) -> Tables:
    """Expose all 19 warehouse tables as lazy views over ``entities``, without writing data."""

    @cache
    def get_table(name: str) -> DataFrame:
        return define_table(spark, name, entities, get_table)

    return get_table


def get_upstream_entities(tables: Iterable[str]) -> set[str]:
    """Return the entity tables that are in ``tables`` or upstream of them."""
    entities = set()
    for table in tables:
        entities |= (
            get_upstream_entities(MARTS[table].needs) if table in MARTS else {table}
        )
    return entities - {"dim_date"}


def _with_dimension_keys(df: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Look up ``<role>_id`` in each role's dimension and add ``<role>_key``.

    Role names must end in the dimension's entity name, as in ``home_team``. Pass the largest
    dimension first so that shuffle joins run while the rows are still narrow.
    """
    for role, dimension in dimensions.items():
        entity = role.rpartition("_")[2]
        key_lookup = dimension.selectExpr(
            f"{entity}_id AS {role}_id", f"{entity}_key AS {role}_key"
        )
        df = df.join(key_lookup, f"{role}_id", "left")
    return df
