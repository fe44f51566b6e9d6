"""Matches and goals per competition, season, matchday, calendar period and referee."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchlake.functions.scores import (
    MATCH_GOALS,
    IS_PLAYED,
    RECORD_COLUMNS,
    SIDE_RECORD,
    ratio,
)
from pitchlake.operators.calendar import in_calendar
from pitchlake.operators.documents import Field, flatten
from pitchlake.operators.entities import MEMBERSHIP_IDS, Entities
from pitchlake.operators.labels import (
    COMPETITION_SEASON_KEY,
    COMPETITION_SEASON_LABELS,
    with_labels,
)
from pitchlake.operators.listings import MATCHES, REFEREES
from pitchlake.operators.sides import (
    SCORE_COLUMNS,
    TEAM_COLUMNS,
    unpivot_home_away,
    played_matches,
)
from pitchlake.relational import aggregate

_MATCH_GOAL_AGGREGATES = ("count(*) AS played_matches", f"sum({MATCH_GOALS}) AS goals")
_GOALS_PER_MATCH = f"{ratio('goals', 'played_matches')} AS goals_per_match"


def overview_kpis(entities: Entities) -> DataFrame:
    """Return played matches, goals, goals per match, players and teams per competition season."""
    match_totals = aggregate(
        entities.rows("int_matches", *COMPETITION_SEASON_KEY, *SCORE_COLUMNS),
        COMPETITION_SEASON_KEY,
        f"count_if({IS_PLAYED}) AS played_matches",
        f"sum({MATCH_GOALS}) FILTER (WHERE {IS_PLAYED}) AS goals",
    )
    participant_counts = aggregate(
        entities.combinations("int_player_team_season", *MEMBERSHIP_IDS),
        COMPETITION_SEASON_KEY,
        "count(DISTINCT player_id) AS players",
        "count(DISTINCT team_id) AS teams",
    )
    metrics = ("played_matches", "goals", "players", "teams")
    kpis = aggregate(
        match_totals.unionByName(participant_counts, allowMissingColumns=True),
        COMPETITION_SEASON_KEY,
        *(f"coalesce(sum({metric}), 0) AS {metric}" for metric in metrics),
    )
    return with_labels(kpis, entities, *COMPETITION_SEASON_LABELS).selectExpr(
        *COMPETITION_SEASON_KEY,
        *COMPETITION_SEASON_LABELS,
        "played_matches",
        "goals",
        _GOALS_PER_MATCH,
        "players",
        "teams",
    )


def goals_by_matchday(entities: Entities) -> DataFrame:
    """Return played matches and goals per matchday. Knockouts with no matchday share one row."""
    matchday_totals = aggregate(
        played_matches(entities, *COMPETITION_SEASON_KEY, "match_matchday"),
        [*COMPETITION_SEASON_KEY, "match_matchday AS matchday"],
        *_MATCH_GOAL_AGGREGATES,
    )
    return with_labels(
        matchday_totals, entities, *COMPETITION_SEASON_LABELS
    ).selectExpr(
        *COMPETITION_SEASON_KEY,
        *COMPETITION_SEASON_LABELS,
        "matchday",
        "played_matches",
        "goals",
    )


def home_away_split(entities: Entities) -> DataFrame:
    """Return home and away records and win rates per competition and season."""
    sides = unpivot_home_away(
        played_matches(entities, *COMPETITION_SEASON_KEY),
        team_score=("team_score", "opponent_score"),
    )
    records = aggregate(sides, [*COMPETITION_SEASON_KEY, "home_away"], *SIDE_RECORD)
    return with_labels(records, entities, *COMPETITION_SEASON_LABELS).selectExpr(
        *COMPETITION_SEASON_KEY,
        *COMPETITION_SEASON_LABELS,
        "home_away",
        *RECORD_COLUMNS,
        f"{ratio('wins', 'played')} AS win_rate",
    )


def goals_calendar_rollup(entities: Entities) -> DataFrame:
    """Roll up played matches, goals and teams by calendar month, quarter, year and grand total.

    Matches are pre-aggregated by month and team before the rollup expands each row to four levels.
    Match metrics are attributed to the home team; the away team only adds to the team count.
    """
    matches = played_matches(entities, "match_date", *TEAM_COLUMNS).filter(
        in_calendar("match_date")
    )
    sides = unpivot_home_away(matches, team_id=("team_id", "opponent_id"))
    is_home = "home_away = 'Home'"
    period_columns = ("year_number", "quarter_of_year", "month_of_year")
    team_months = aggregate(
        sides,
        [
            "year(match_date) AS year_number",
            "quarter(match_date) AS quarter_of_year",
            "month(match_date) AS month_of_year",
            "team_id",
        ],
        f"count_if({is_home}) AS played_matches",
        f"sum(if({is_home}, {MATCH_GOALS}, 0)) AS goals",
        f"count_if({is_home} AND weekday(match_date) >= 5) AS weekend_matches",
    )
    additive_metrics = ("played_matches", "goals", "weekend_matches")
    sum_exprs = (expr(f"sum({name}) AS {name}") for name in additive_metrics)
    period_totals = team_months.rollup(*period_columns).agg(
        *sum_exprs, expr("count(DISTINCT team_id) AS teams")
    )
    level_expr = """CASE
        WHEN month_of_year IS NOT NULL THEN 'month'
        WHEN quarter_of_year IS NOT NULL THEN 'quarter'
        WHEN year_number IS NOT NULL THEN 'year'
        ELSE 'total'
    END"""
    return period_totals.selectExpr(
        f"{level_expr} AS level",
        *period_columns,
        "played_matches",
        "goals",
        _GOALS_PER_MATCH,
        "weekend_matches",
        "teams",
    )


def fixture_calendar(entities: Entities, calendar: DataFrame) -> DataFrame:
    """Return fixtures, played matches and goals for every day in ``calendar``, defaulting to 0."""
    daily_totals = aggregate(
        entities.rows("int_matches", "match_date", *SCORE_COLUMNS),
        ["match_date AS date_day"],
        "count(*) AS fixtures",
        f"count_if({IS_PLAYED}) AS played_matches",
        f"sum({MATCH_GOALS}) FILTER (WHERE {IS_PLAYED}) AS goals",
    )
    metric_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("fixtures", "played_matches", "goals")
    )
    return calendar.join(daily_totals, "date_day", "left").selectExpr(
        *calendar.columns, *metric_exprs
    )


def referee_record(match_documents: DataFrame) -> DataFrame:
    """Aggregate played matches, results and goals per referee.

    Referees are read from the match document rather than joined on match id, which may be null or
    duplicated. If a referee is listed twice for a match, only the first occurrence is counted.
    """
    id_field = REFEREES.fields["refree_id"]
    name_field = REFEREES.fields["refree_name"]
    match_referee_spec = replace(
        MATCHES,
        fields={
            **MATCHES.only("competition_id", *SCORE_COLUMNS).fields,
            "ids": Field(id_field.path, f"array<{id_field.type}>"),
            "names": Field(name_field.path, f"array<{name_field.type}>"),
        },
    )
    match_referees = (
        flatten(match_documents, match_referee_spec)
        .filter(IS_PLAYED)
        .selectExpr("*", "posexplode_outer(ids) AS (index, referee_id)")
        .filter("referee_id IS NOT NULL")
        .selectExpr("*", "array_position(ids, referee_id) = index + 1 AS counts")
    )
    competition_totals = aggregate(
        match_referees,
        ["referee_id", "competition_id", "names[index] AS referee_name"],
        "count_if(counts AND home_team_score > away_team_score) AS home_wins",
        "count_if(counts AND home_team_score = away_team_score) AS draws",
        "count_if(counts AND home_team_score < away_team_score) AS away_wins",
        f"sum({MATCH_GOALS}) FILTER (WHERE counts) AS goals",
    )
    match_count_expr = "sum(home_wins + draws + away_wins)"
    return aggregate(
        competition_totals,
        ["referee_id"],
        "min(referee_name) AS referee_name",
        f"{match_count_expr} AS matches",
        "count(DISTINCT competition_id) AS competitions",
        *(
            f"sum({result}) AS {result}"
            for result in ("home_wins", "draws", "away_wins")
        ),
        f"{ratio('sum(goals)', match_count_expr)} AS goals_per_match",
        f"{ratio('sum(home_wins)', match_count_expr)} AS home_win_rate",
    )
