"""Team-level reports on match results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.functions.scores import RECORD_COLUMNS, SIDE_RECORD, SIDE_RESULT, ratio
from pitchlake.operators.entities import Entities
from pitchlake.operators.labels import (
    COMPETITION_SEASON_KEY,
    COMPETITION_SEASON_LABELS,
    with_labels,
)
from pitchlake.operators.sides import (
    SCORE_COLUMNS,
    TEAM_COLUMNS,
    played_sides,
    team_sides,
)
from pitchlake.operators.skew import with_rank
from pitchlake.relational import aggregate, join_nulls_equal

# Buckets a team's matches by day. Undated matches follow, bucketed by id range, with null ids last.
_DAY_OR_ID_RANGE = f"coalesce(unix_date(date(match_datetime)), {2**60} + shiftright(match_id, 16), {2**61})"


def team_results_by_season(entities: Entities) -> DataFrame:
    """Return each team's wins, draws, losses and goals per competition and season."""
    records = aggregate(
        played_sides(entities, *COMPETITION_SEASON_KEY),
        [*COMPETITION_SEASON_KEY, "team_id"],
        *SIDE_RECORD,
    )
    return with_labels(
        records, entities, *COMPETITION_SEASON_LABELS, "team_name"
    ).selectExpr(
        *COMPETITION_SEASON_KEY,
        *COMPETITION_SEASON_LABELS,
        "team_id",
        "team_name",
        *RECORD_COLUMNS,
    )


def goals_by_team(entities: Entities) -> DataFrame:
    """Return each team's goals and share of total goals per competition and season."""
    team_goals = aggregate(
        played_sides(entities, *COMPETITION_SEASON_KEY),
        [*COMPETITION_SEASON_KEY, "team_id"],
        "sum(team_score) AS goals",
    )
    season_totals = aggregate(
        team_goals, COMPETITION_SEASON_KEY, "sum(goals) AS all_goals"
    )
    goals_with_totals = join_nulls_equal(
        team_goals, season_totals, COMPETITION_SEASON_KEY, "left"
    )
    return with_labels(
        goals_with_totals, entities, *COMPETITION_SEASON_LABELS, "team_name"
    ).selectExpr(
        *COMPETITION_SEASON_KEY,
        *COMPETITION_SEASON_LABELS,
        "team_id",
        "team_name",
        "goals",
        f"{ratio('goals', 'all_goals')} AS goal_share",
    )


def team_match_history(entities: Entities) -> DataFrame:
    """Return each team's matches, played or not, numbered by kick-off then match id, nulls last."""
    matches = entities.reusable(
        "int_matches",
        "match_id",
        "competition_id",
        "match_date",
        "match_datetime",
        *TEAM_COLUMNS,
        *SCORE_COLUMNS,
    )
    numbered_matches = with_rank(
        team_sides(matches),
        by=["team_id"],
        slice_by=_DAY_OR_ID_RANGE,
        order={"match_datetime": "NULLS LAST", "match_id": "NULLS LAST"},
        name="match_number",
    )
    opponent_names = entities.labels("int_teams", "team_name").toDF(
        "opponent_id", "opponent_name"
    )
    return numbered_matches.join(opponent_names, "opponent_id", "left").selectExpr(
        "team_id",
        "int(match_number) AS match_number",
        "match_id",
        "competition_id",
        "match_date",
        "home_away",
        "opponent_id",
        "opponent_name",
        "team_score",
        "opponent_score",
        f"{SIDE_RESULT} AS result",
    )


def head_to_head(entities: Entities) -> DataFrame:
    """Return the all-time record for each pair of teams that have met; team A has the lower id."""
    meetings = played_sides(entities, "competition_id", "match_datetime")
    records = aggregate(
        meetings.filter("team_id < opponent_id"),
        ["team_id", "opponent_id"],
        *SIDE_RECORD,
        "count(DISTINCT competition_id) AS competitions",
        "max(match_datetime) AS last_meeting",
    )
    return records.withColumnsRenamed(
        {
            "team_id": "team_a_id",
            "opponent_id": "team_b_id",
            "played": "meetings",
            "wins": "team_a_wins",
            "losses": "team_b_wins",
            "goals_for": "team_a_goals",
            "goals_against": "team_b_goals",
        }
    )
