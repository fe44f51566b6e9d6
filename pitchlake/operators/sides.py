"""Select played matches and unpivot matches into one row per team."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.functions.scores import IS_PLAYED
from pitchlake.operators.entities import Entities

SCORE_COLUMNS = ("match_status", "home_team_score", "away_team_score")
TEAM_COLUMNS = ("home_team_id", "away_team_id")


def unpivot_home_away(matches: DataFrame, **column_pairs: tuple[str, str]) -> DataFrame:
    """Unpivot each match into 'Home' and 'Away' rows, labeled by ``home_away``, in a single pass.

    ``team_score=("own", "other")`` adds ``own`` and ``other``, which hold ``home_team_score`` and
    ``away_team_score`` in the home row and the reverse in the away row.
    """

    def build_struct(label: str, team_prefix: str, opponent_prefix: str) -> str:
        fields = [f"'{label}' AS home_away"]
        for suffix, (team_col, opponent_col) in column_pairs.items():
            fields += [
                f"{team_prefix}_{suffix} AS {team_col}",
                f"{opponent_prefix}_{suffix} AS {opponent_col}",
            ]
        return f"struct({', '.join(fields)})"

    home = build_struct("Home", "home", "away")
    away = build_struct("Away", "away", "home")
    return matches.selectExpr("*", f"inline(array({home}, {away}))")


def team_sides(matches: DataFrame) -> DataFrame:
    """Return one row per match and non-null ``team_id``, with ``opponent_id`` and both scores."""
    unpivoted_df = unpivot_home_away(
        matches,
        team_id=("team_id", "opponent_id"),
        team_score=("team_score", "opponent_score"),
    )
    return unpivoted_df.filter("team_id IS NOT NULL")


def played_matches(entities: Entities, *columns: str) -> DataFrame:
    """Select ``columns`` and ``SCORE_COLUMNS`` from finished matches that have both scores."""
    return entities.rows("int_matches", *columns, *SCORE_COLUMNS).filter(IS_PLAYED)


def played_sides(entities: Entities, *columns: str) -> DataFrame:
    """Unpivot :func:`played_matches` into one row per match and team using :func:`team_sides`."""
    return team_sides(played_matches(entities, *columns, *TEAM_COLUMNS))
