"""Player and squad reports on goals, assists and memberships."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.scores import ratio, sum_counts
from pitchlake.operators.entities import MEMBERSHIP_IDS, Entities
from pitchlake.operators.labels import (
    COMPETITION_SEASON_KEY,
    COMPETITION_SEASON_LABELS,
    with_labels,
    with_season_year,
)
from pitchlake.operators.skew import build_lookup_table
from pitchlake.relational import aggregate, top_ranked
from pitchlake.runtime import materialize

_CONTRIBUTION_COLUMNS = ("goals", "assists")
_COUNT_COLUMNS = ("played_matches", *_CONTRIBUTION_COLUMNS)
_CONTRIBUTION_PER_MATCH = (
    f"{ratio('goals + assists', 'played_matches')} AS contribution_per_match"
)


def rank_contributors(scorers: DataFrame, k: int, *count_columns: str) -> DataFrame:
    """Sum ``count_columns`` per competition, season and player, and keep ranks up to ``k``.

    Players are ranked by goals plus assists, then goals. Ties share a rank and are all kept.
    """
    player_totals = aggregate(
        scorers.filter("player_id IS NOT NULL"),
        [*COMPETITION_SEASON_KEY, "player_id"],
        *sum_counts(*count_columns),
    )
    return top_ranked(
        player_totals,
        COMPETITION_SEASON_KEY,
        "goals + assists DESC, goals DESC",
        k,
        "player_rank",
    )


def top_contributors(entities: Entities, k: int = 10) -> DataFrame:
    """Return the top ``k`` players by goals plus assists in each competition and season."""
    scorers = entities.rows(
        "int_scorers", *COMPETITION_SEASON_KEY, "player_id", *_COUNT_COLUMNS
    )
    top_players = rank_contributors(scorers, k, *_COUNT_COLUMNS)
    return with_labels(
        top_players, entities, *COMPETITION_SEASON_LABELS, "player_name"
    ).selectExpr(
        *COMPETITION_SEASON_KEY,
        *COMPETITION_SEASON_LABELS,
        "player_id",
        "player_name",
        *as_doubles(*_COUNT_COLUMNS),
        "double(goals + assists) AS contributions",
        _CONTRIBUTION_PER_MATCH,
        "player_rank",
    )


def player_season_trend(entities: Entities) -> DataFrame:
    """Compare each player's yearly goals and assists across all teams with their previous year."""
    scorers = entities.rows(
        "int_scorers", "player_id", "season_id", *_CONTRIBUTION_COLUMNS
    )
    yearly_totals = aggregate(
        with_season_year(scorers.filter("player_id IS NOT NULL"), entities),
        ["player_id", "season_year"],
        *sum_counts(*_CONTRIBUTION_COLUMNS),
    )
    year_window = "OVER (PARTITION BY player_id ORDER BY season_year)"
    return with_labels(yearly_totals, entities, "player_name").selectExpr(
        "player_id",
        "season_year",
        "player_name",
        *as_doubles(*_CONTRIBUTION_COLUMNS),
        f"lag(season_year) {year_window} AS previous_season_year",
        f"double(goals - lag(goals) {year_window}) AS goals_change",
        f"double(assists - lag(assists) {year_window}) AS assists_change",
    )


def player_competition_history(entities: Entities) -> DataFrame:
    """Return each player's first and last year, season count and career totals per competition."""
    scorers = entities.rows(
        "int_scorers", "player_id", *COMPETITION_SEASON_KEY, *_COUNT_COLUMNS
    )
    season_totals = aggregate(
        scorers.filter("player_id IS NOT NULL"),
        ["player_id", *COMPETITION_SEASON_KEY],
        *sum_counts(*_COUNT_COLUMNS),
    )
    career_totals = aggregate(
        with_labels(season_totals, entities, "season_year"),
        ["player_id", "competition_id"],
        "min(season_year) AS first_season",
        "max(season_year) AS last_season",
        "count(season_id) AS seasons",
        *sum_counts(*_COUNT_COLUMNS),
    )
    return with_labels(
        career_totals, entities, "player_name", "competition_code"
    ).selectExpr(
        "player_id",
        "competition_id",
        "player_name",
        "competition_code",
        "first_season",
        "last_season",
        "seasons",
        *as_doubles(*_COUNT_COLUMNS),
        _CONTRIBUTION_PER_MATCH,
    )


def squad_performance(entities: Entities) -> DataFrame:
    """Return each squad member's goals and assists per competition and season, defaulting to 0.

    Both inputs are aggregated by the join keys, so the join needs no additional shuffle.
    """

    def aggregate_by_member(
        table: str, columns: Sequence[str], agg_exprs: Sequence[str]
    ) -> DataFrame:
        df = entities.rows(table, *MEMBERSHIP_IDS, *columns).dropna(
            subset=MEMBERSHIP_IDS
        )
        return aggregate(df, MEMBERSHIP_IDS, *agg_exprs)

    position_expr = "min(player_position) AS player_position"
    memberships = aggregate_by_member(
        "int_player_team_season", ["player_position"], [position_expr]
    )
    contributions = aggregate_by_member(
        "int_scorers", _CONTRIBUTION_COLUMNS, sum_counts(*_CONTRIBUTION_COLUMNS)
    )
    performance = memberships.join(contributions, list(MEMBERSHIP_IDS), "left").fillna(
        0, _CONTRIBUTION_COLUMNS
    )
    label_columns = ("team_name", "player_name")
    return with_labels(performance, entities, *label_columns).selectExpr(
        *COMPETITION_SEASON_KEY,
        "team_id",
        "player_id",
        *label_columns,
        "player_position",
        *as_doubles(*_CONTRIBUTION_COLUMNS),
    )


def multi_team_players(entities: Entities) -> DataFrame:
    """Return players who have belonged to at least two teams, with the sorted team names."""
    memberships = entities.combinations(
        "int_player_team_season", "player_id", "team_id"
    ).dropna()
    players = aggregate(
        with_labels(memberships.distinct(), entities, "team_name"),
        ["player_id"],
        "count(*) AS team_count",
        "array_join(sort_array(collect_list(team_name)), ', ') AS team_names",
    )
    return with_labels(
        players.filter("team_count > 1"), entities, "player_name"
    ).selectExpr("player_id", "player_name", "team_count", "team_names")


def squad_turnover(entities: Entities) -> DataFrame:
    """Count retained, new and departed players per team and year, relative to its previous year."""
    memberships = entities.combinations(
        "int_player_team_season", "player_id", "team_id", "season_id"
    )
    rosters = materialize(
        with_season_year(memberships.dropna(), entities).drop("season_id").distinct()
    )

    year_window = "OVER (PARTITION BY team_id ORDER BY season_year)"
    squad_sizes = aggregate(
        rosters, ["team_id", "season_year"], "count(*) AS players"
    ).selectExpr(
        "*",
        f"lag(season_year) {year_window} AS previous_season_year",
        f"lag(players) {year_window} AS previous_players",
    )
    previous_rosters = rosters.withColumnRenamed("season_year", "previous_season_year")
    join_keys = ["player_id", "previous_season_year"]
    flagged_rosters = (
        rosters.join(squad_sizes, ["team_id", "season_year"])
        .join(
            previous_rosters.selectExpr("*", "true AS was_here"),
            [*join_keys, "team_id"],
            "left",
        )
        .join(
            build_lookup_table(previous_rosters, join_keys, "max(true) AS was_listed"),
            join_keys,
            "left",
        )
    )
    retention_counts = aggregate(
        flagged_rosters,
        squad_sizes.columns,
        "count(was_here) AS kept",
        "count(was_listed) AS known",
    )
    turnover_exprs = {
        "stayed": "kept",
        "joined": "players - kept",
        "departed": "previous_players - kept",
        "joined_from_other_team": "known - kept",
    }
    return retention_counts.selectExpr(
        "team_id",
        "season_year",
        "players",
        "previous_season_year",
        *(
            f"nvl2(previous_season_year, {expr}, NULL) AS {name}"
            for name, expr in turnover_exprs.items()
        ),
    )


def contribution_quantiles(entities: Entities, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 of goals plus assists per match, by competition and overall.

    The relative rank error is at most ``1 / accuracy``. Only bounded-size sketches are shuffled.
    """
    scorers = entities.rows("int_scorers", "competition_id", *_COUNT_COLUMNS)
    contribution_rate_expr = ratio(
        "coalesce(goals, 0) + coalesce(assists, 0)", "played_matches"
    )
    return (
        scorers.filter("competition_id IS NOT NULL AND played_matches > 0")
        .rollup("competition_id")
        .agg(
            F.expr("count(*) AS scorer_rows"),
            F.expr(
                f"percentile_approx({contribution_rate_expr}, array(0.5, 0.9, 0.99), {accuracy:d}) AS at"
            ),
        )
        .selectExpr(
            "if(competition_id IS NULL, 'total', 'competition') AS level",
            "competition_id",
            "scorer_rows",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def as_doubles(*count_columns: str) -> list[str]:
    """Build expressions that cast counts, summed as exact decimals, to doubles for reporting."""
    return [f"double({column}) AS {column}" for column in count_columns]
