"""Approximate distinct player counts from mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchlake.operators.entities import Entities
from pitchlake.operators.labels import COMPETITION_SEASON_KEY, with_season_year
from pitchlake.relational import aggregate

_GROUP_KEYS = ("competition_id", "season_year")


def player_sketches(entities: Entities, precision: int = 14) -> DataFrame:
    """Count memberships and build a HyperLogLog sketch of player ids per competition and year.

    A sketch has at most ``2 ** precision`` one-byte registers. The default has a standard error
    of 0.8 percent.
    """
    memberships = entities.rows(
        "int_player_team_season", "player_id", *COMPETITION_SEASON_KEY
    ).dropna()
    return aggregate(
        with_season_year(memberships, entities),
        _GROUP_KEYS,
        "count(*) AS memberships",
        f"hll_sketch_agg(player_id, {precision:d}) AS player_sketch",
    )


def estimate_players(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct players by competition, year, both and overall."""
    level_expr = """CASE
        WHEN competition_id IS NULL THEN if(season_year IS NULL, 'total', 'season')
        ELSE if(season_year IS NULL, 'competition', 'competition_season')
    END"""
    estimates = sketches.cube(*_GROUP_KEYS).agg(
        expr("sum(memberships) AS memberships"),
        expr("hll_sketch_estimate(hll_union_agg(player_sketch)) AS approx_players"),
    )
    return estimates.selectExpr(f"{level_expr} AS level", "*")
