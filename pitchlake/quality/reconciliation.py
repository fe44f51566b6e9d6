"""Reconcile overlapping data between source resources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.functions.scores import RECORD_POINTS, SIDE_RECORD
from pitchlake.operators.entities import ENTITY_COLUMNS, Entities, extract_rows
from pitchlake.operators.labels import COMPETITION_SEASON_KEY
from pitchlake.operators.listings import SCORING_PLAYERS, SQUAD_PLAYERS
from pitchlake.operators.sides import played_sides
from pitchlake.operators.skew import build_lookup_table
from pitchlake.relational import aggregate, union_all
from pitchlake.sources.inputs import Staging

# Gap column -> (published standings column, expression computed from match results).
_RECONCILED_METRICS = {
    "games_gap": ("played_games", "played"),
    "points_gap": ("points", RECORD_POINTS),
    "goals_for_gap": ("goals_for", "goals_for"),
    "goals_against_gap": ("goals_against", "goals_against"),
}

_PERSONAL_DATA = {
    "name": "nullif(trim(player_name), '')",
    "birth": "player_dateofbirth",
    "nationality": "player_nationality",
}


def reconcile_standings(entities: Entities) -> DataFrame:
    """Return published metrics minus totals from played matches for each overall standings row."""
    join_keys = [*COMPETITION_SEASON_KEY, "stage", "team_id"]
    team_matches = played_sides(
        entities, *COMPETITION_SEASON_KEY, "match_stage"
    ).selectExpr("*", "match_stage AS stage")
    match_totals = build_lookup_table(team_matches, join_keys, *SIDE_RECORD).selectExpr(
        *join_keys,
        *(
            f"{expr} AS earned_{column}"
            for column, expr in _RECONCILED_METRICS.values()
        ),
    )
    metric_columns = [column for column, _ in _RECONCILED_METRICS.values()]
    standings = entities.rows(
        "int_standings", *join_keys, "type", *metric_columns
    ).filter("type = 'TOTAL'")
    gaps = standings.join(match_totals, join_keys, "left").selectExpr(
        *join_keys,
        *(
            f"{column} - coalesce(earned_{column}, 0) AS {gap}"
            for gap, column in zip(_RECONCILED_METRICS, metric_columns)
        ),
    )
    return gaps.selectExpr(
        "*", " AND ".join(f"{gap} <=> 0" for gap in _RECONCILED_METRICS) + " AS agrees"
    )


def reconcile_players(staging: Staging) -> DataFrame:
    """Compare each scorer's names, birth dates and nationalities with the squad data.

    Set equality is tested by checking that every value appears in both sources, which avoids
    collecting the values into sets.
    """
    player_records = union_all(
        extract_rows(
            staging(spec.resource), spec, ENTITY_COLUMNS["int_players"]
        ).selectExpr(
            "player_id",
            f"{spec is SQUAD_PLAYERS} AS from_squad",
            *(f"{expr} AS {field}" for field, expr in _PERSONAL_DATA.items()),
        )
        for spec in (SQUAD_PLAYERS, SCORING_PLAYERS)
    ).filter("player_id IS NOT NULL")
    value_sources = aggregate(
        player_records.unpivot(["player_id", "from_squad"], None, "field", "value"),
        ["player_id", "field", "value"],
        "max(from_squad) AS in_squad",
        "max(NOT from_squad) AS in_scorers",
    )

    def build_state_expr(field: str) -> str:
        field_filter = f"FILTER (WHERE field = '{field}' AND value IS NOT NULL)"
        return f"""CASE
            WHEN min(in_squad AND in_scorers) {field_filter} THEN 'same'
            WHEN max(in_squad) {field_filter} AND max(in_scorers) {field_filter} THEN 'differs'
            ELSE 'unknown'
        END AS {field}_state"""

    players = aggregate(
        value_sources,
        ["player_id"],
        "max(in_scorers) AS is_scorer",
        "max(in_squad) AS in_squad",
        *map(build_state_expr, _PERSONAL_DATA),
    )
    return players.filter("is_scorer").drop("is_scorer")
