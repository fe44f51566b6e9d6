"""A dashboard-style report built only from the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.analytics.standings import OVERALL_TABLE_TYPE
from pitchlake.functions.scores import ratio
from pitchlake.operators.marts import Tables
from pitchlake.operators.skew import build_lookup_table
from pitchlake.relational import aggregate, union_all

# Maps each foreign key in the report to its dimension table and label column.
_DIMENSION_LABELS = {
    "competition_key": ("dim_competitions", "competition_code"),
    "season_key": ("dim_seasons", "season_year"),
    "team_key": ("dim_teams", "team_name"),
}
_GRAIN_KEYS = list(_DIMENSION_LABELS)


def team_season_scorecard(marts: Tables) -> DataFrame:
    """Summarise each team's results, published points, squad and scorers per competition season.

    Each fact table is aggregated to that grain before they are combined, which avoids fan-out, and
    duplicate mart rows are ignored. A team has few rows per season, so a single shuffle on the grain
    keys serves both deduplication and aggregation.
    """

    def aggregate_by_team_season(
        table: str, columns: list[str], *agg_exprs: str
    ) -> DataFrame:
        df = marts(table).dropna(subset=_GRAIN_KEYS).selectExpr(*_GRAIN_KEYS, *columns)
        return aggregate(
            df.repartition(*_GRAIN_KEYS).distinct(), _GRAIN_KEYS, *agg_exprs
        )

    has_result = "result IN ('Win', 'Draw', 'Loss')"
    fact_aggregates = [
        aggregate_by_team_season(
            "fct_team_matches",
            ["match_key", "home_away", "team_score", "opponent_score", "result"],
            f"count_if({has_result}) AS played",
            f"sum(team_score) FILTER (WHERE {has_result}) AS goals_for",
        ),
        aggregate_by_team_season(
            "fct_standings",
            ["type", "points"],
            f"max(points) FILTER (WHERE type = '{OVERALL_TABLE_TYPE}') AS published_points",
        ),
        aggregate_by_team_season(
            "bridge_player_team_season",
            ["player_key"],
            "count(player_key) AS squad_size",
        ),
        aggregate_by_team_season(
            "fct_scorers",
            [f"* EXCEPT ({', '.join(_GRAIN_KEYS)})"],
            "sum(goals) AS scorer_goals",
        ),
    ]
    scorecard = aggregate(
        union_all(fact_aggregates, fill=True),
        _GRAIN_KEYS,
        "coalesce(max(played), 0) AS played",
        "coalesce(max(goals_for), 0) AS goals_for",
        "max(published_points) AS published_points",
        "coalesce(max(squad_size), 0) AS squad_size",
        "double(coalesce(max(scorer_goals), 0)) AS scorer_goals",
    )
    metrics = scorecard.columns[len(_GRAIN_KEYS) :]
    for key, (dimension, label) in _DIMENSION_LABELS.items():
        label_lookup = build_lookup_table(
            marts(dimension), [key], f"min({label}) AS {label}"
        )
        scorecard = scorecard.join(label_lookup, key, "left")
    return scorecard.selectExpr(
        *_GRAIN_KEYS,
        *(label for _, label in _DIMENSION_LABELS.values()),
        *metrics,
        f"{ratio('scorer_goals', 'goals_for')} AS scorer_share",
    )
