"""Data quality check definitions for the staging and warehouse tables."""

from __future__ import annotations

from pitchlake.functions.scores import MATCH_RESULTS
from pitchlake.quality.checks import (
    Check,
    accepted_values,
    not_null,
    rule,
    unique,
    unique_combination,
)


def staging_checks(table: str) -> list[Check]:
    """Return the checks for the staging contract: one row per source file, with no nulls."""
    return [
        *not_null(table, "source_file", "ingestion_timestamp", "raw_data"),
        *unique(table, "source_file"),
    ]


def _unique_not_null_checks(table: str, *columns: str) -> list[Check]:
    return [*not_null(table, *columns), *unique(table, *columns)]


def _non_negative_check(table: str, name: str, *columns: str) -> Check:
    return rule(table, name, " AND ".join(f"{column} >= 0" for column in columns))


_PLAYER_GRAIN = ("player_key", "team_key", "season_key", "competition_key")
_STANDINGS_KEY = ("team_key", "competition_key", "season_key", "type")
_STANDINGS_TOTALS = ("played_games", "points", "goals_for", "goals_against")

_ENTITY_CHECKS = (
    *_unique_not_null_checks("int_competitions", "competition_id"),
    *not_null("int_competitions", "competition_name"),
    *_unique_not_null_checks("int_seasons", "season_id"),
    *_unique_not_null_checks("int_teams", "team_id"),
    *_unique_not_null_checks("int_players", "player_id"),
    *not_null("int_players", "player_name"),
    *not_null("int_player_team_season", "player_id", "team_id", "season_id"),
    *_unique_not_null_checks("int_matches", "match_id"),
    *not_null("int_matches", "competition_id", "season_id"),
    accepted_values("int_matches", "match_result", MATCH_RESULTS),
    *not_null("int_referees", "match_id", "refree_id"),
    *not_null("int_scorers", "player_id", "team_id", "season_id", "competition_id"),
    *not_null("int_standings", "team_id", "competition_id", "season_id"),
)

_DIMENSION_CHECKS = (
    *_unique_not_null_checks("dim_competitions", "competition_key", "competition_id"),
    *not_null("dim_competitions", "competition_name"),
    *_unique_not_null_checks("dim_seasons", "season_key", "season_id"),
    *not_null("dim_seasons", "season_year"),
    *_unique_not_null_checks("dim_teams", "team_key", "team_id"),
    *not_null("dim_teams", "team_name"),
    *_unique_not_null_checks("dim_players", "player_key", "player_id"),
    *not_null("dim_players", "player_name"),
    *_unique_not_null_checks("dim_date", "date_key"),
    *_unique_not_null_checks("bridge_player_team_season", "player_team_season_key"),
    *not_null("bridge_player_team_season", *_PLAYER_GRAIN),
    unique_combination("bridge_player_team_season", *_PLAYER_GRAIN),
)

_FACT_CHECKS = (
    *_unique_not_null_checks("fct_matches", "match_key", "match_id"),
    *not_null("fct_matches", "competition_key", "season_key", "date_key"),
    *not_null("fct_matches", "home_team_key", "away_team_key"),
    accepted_values("fct_matches", "match_result", MATCH_RESULTS),
    _non_negative_check(
        "fct_matches", "scores_not_negative", "home_team_score", "away_team_score"
    ),
    *not_null("fct_scorers", *_PLAYER_GRAIN, "played_matches", "goals"),
    _non_negative_check(
        "fct_scorers",
        "counts_not_negative",
        "played_matches",
        "goals",
        "assists",
        "penalties",
    ),
    _non_negative_check("fct_scorers", "ratio_not_negative", "goals_and_assits_ratio"),
    *not_null(
        "fct_standings",
        *_STANDINGS_KEY,
        "stage",
        *_STANDINGS_TOTALS,
        "goals_difference",
    ),
    unique_combination("fct_standings", *_STANDINGS_KEY),
    rule(
        "fct_standings",
        "difference_matches",
        "goals_difference = bigint(goals_for) - goals_against",
    ),
    _non_negative_check(
        "fct_standings",
        "figures_not_negative",
        "won",
        "draw",
        "lost",
        *_STANDINGS_TOTALS,
    ),
)

WAREHOUSE_CHECKS = (*_ENTITY_CHECKS, *_DIMENSION_CHECKS, *_FACT_CHECKS)


def checks_of_kind(kind: str) -> list[Check]:
    """Return the warehouse checks of the given kind, such as ``not_null``."""
    return [check for check in WAREHOUSE_CHECKS if check.kind == kind]
