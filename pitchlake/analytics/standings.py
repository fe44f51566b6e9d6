"""League standings, both as published by the source and as computed after each matchday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchlake.functions.scores import RECORD_POINTS, SIDE_RECORD
from pitchlake.operators.entities import Entities
from pitchlake.operators.labels import (
    COMPETITION_SEASON_KEY,
    COMPETITION_SEASON_LABELS,
    with_labels,
    with_season_year,
)
from pitchlake.operators.sides import played_sides
from pitchlake.operators.skew import build_lookup_table, with_rank
from pitchlake.relational import aggregate, get_latest_records, top_ranked
from pitchlake.runtime import materialize

# The source also publishes home-only and away-only tables. This type selects the overall table.
OVERALL_TABLE_TYPE = "TOTAL"

_STAT_COLUMNS = (
    "team_position",
    "played_games",
    "won",
    "draw",
    "lost",
    "goals_for",
    "goals_against",
    "goals_difference",
    "points",
    "form",
)


def standings_table(
    entities: Entities, table_type: str = OVERALL_TABLE_TYPE
) -> DataFrame:
    """Return the published standings with each team's name, crest and venue."""
    team_labels = ("team_name", "team_crest", "team_venue")
    entries = _select_standings_entries(entities, table_type, "stage", *_STAT_COLUMNS)
    return with_labels(
        entries, entities, *COMPETITION_SEASON_LABELS, *team_labels
    ).selectExpr(
        *COMPETITION_SEASON_KEY,
        *COMPETITION_SEASON_LABELS,
        "stage",
        "team_id",
        *team_labels,
        *_STAT_COLUMNS,
    )


def competition_leaders(
    entities: Entities, k: int = 3, table_type: str = OVERALL_TABLE_TYPE
) -> DataFrame:
    """Return the top ``k`` teams per competition and season by points, then goal difference.

    A team listed in several stages or groups is ranked by its best entry. Ties are kept.
    """
    ranking_columns = ("points", "goals_difference")
    entries = _select_standings_entries(entities, table_type, *ranking_columns).dropna(
        subset=["team_id", "points"]
    )
    best_entries = get_latest_records(
        entries, [*COMPETITION_SEASON_KEY, "team_id"], ranking_columns
    )
    leaders = top_ranked(
        best_entries,
        COMPETITION_SEASON_KEY,
        "points DESC, goals_difference DESC",
        k,
        "leader_rank",
    )
    return with_labels(
        leaders, entities, *COMPETITION_SEASON_LABELS, "team_name"
    ).selectExpr(
        *COMPETITION_SEASON_KEY,
        *COMPETITION_SEASON_LABELS,
        "team_id",
        "team_name",
        *ranking_columns,
        "leader_rank",
    )


def team_position_trend(
    entities: Entities, table_type: str = OVERALL_TABLE_TYPE
) -> DataFrame:
    """Compare each team's yearly position and points with its previous year in that competition.

    Each year uses the entry with the most games. A negative position change means the team moved up.
    """
    entries = _select_standings_entries(
        entities, table_type, "team_position", "played_games", "points"
    )
    entries = with_season_year(
        entries.dropna(subset=["team_id", "competition_id"]), entities
    )
    yearly_entries = get_latest_records(
        entries,
        by=["team_id", "competition_id", "season_year"],
        order=["played_games", "points", "-bigint(team_position)"],
    )
    year_window = "OVER (PARTITION BY team_id, competition_id ORDER BY season_year)"
    return with_labels(yearly_entries, entities, "team_name").selectExpr(
        "team_id",
        "competition_id",
        "season_year",
        "team_name",
        "team_position",
        "points",
        f"lag(season_year) {year_window} AS previous_season_year",
        f"team_position - lag(team_position) {year_window} AS position_change",
        f"points - lag(points) {year_window} AS points_change",
    )


def table_by_matchday(entities: Entities) -> DataFrame:
    """Compute each team's running totals and rank after every matchday of its stage and group.

    Teams also get rows for matchdays they did not play. These are generated and summed within the
    team's partition, and ranks come from counts per points total, so no task holds a whole table.
    """
    sides = (
        played_sides(
            entities,
            *COMPETITION_SEASON_KEY,
            "match_stage",
            "match_group",
            "match_matchday",
        )
        .dropna(subset=[*COMPETITION_SEASON_KEY, "match_matchday", "opponent_id"])
        .withColumnRenamed("match_matchday", "matchday")
        .selectExpr("*", "struct(match_stage, match_group) AS section")
    )
    group_keys = [*COMPETITION_SEASON_KEY, "section"]
    team_matchdays = materialize(
        aggregate(sides, [*group_keys, "team_id", "matchday"], *SIDE_RECORD)
    )
    metric_exprs = {
        "played": "played",
        "points": RECORD_POINTS,
        "goal_difference": "goals_for - goals_against",
        "goals_for": "goals_for",
    }
    struct_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in metric_exprs.items()
    )
    results_map_expr = f"map_from_entries(collect_list(struct(matchday, struct({struct_fields})))) AS results"
    team_results = aggregate(team_matchdays, [*group_keys, "team_id"], results_map_expr)
    matchdays = build_lookup_table(
        team_matchdays, group_keys, "collect_set(matchday) AS matchdays"
    )

    # Rows are exploded after this shuffle, so AQE must not coalesce partitions by input size. If the
    # key order matched the aggregate's, Spark would drop the shuffle as redundant and coalesce them.
    num_partitions = int(sides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = team_results.join(matchdays, group_keys).repartition(
        num_partitions, "team_id", *group_keys
    )
    explode_expr = "inline(transform(matchdays, day -> struct(day AS matchday, results[day] AS own)))"
    running_window = (
        f"OVER (PARTITION BY {', '.join(group_keys)}, team_id ORDER BY matchday)"
    )
    running_totals = repartitioned.selectExpr(
        *group_keys, "team_id", explode_expr
    ).selectExpr(
        "* EXCEPT (own)",
        *(
            f"coalesce(sum(own.{name}) {running_window}, 0) AS {name}"
            for name in metric_exprs
        ),
    )
    order_by = {"points": "DESC", "goal_difference": "DESC"}
    ranked_teams = with_rank(
        materialize(running_totals), [*group_keys, "matchday"], None, order_by, "place"
    )
    return ranked_teams.selectExpr(
        *COMPETITION_SEASON_KEY,
        "section.*",
        "matchday",
        "team_id",
        *metric_exprs,
        "int(place) AS place",
    )


def _select_standings_entries(
    entities: Entities, table_type: str, *columns: str
) -> DataFrame:
    entries = entities.rows(
        "int_standings", *COMPETITION_SEASON_KEY, "team_id", "type", *columns
    )
    return entries.filter(col("type") == table_type).drop("type")
