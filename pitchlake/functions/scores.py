"""Match scoring rules shared by the marts and analyses.

A *side* is a match from one team's perspective, with ``team_score`` and ``opponent_score``.
"""

# Accepted values for a match's winner in the source data.
MATCH_RESULTS = ("HOME_TEAM", "AWAY_TEAM", "DRAW")

POINTS_PER_WIN = 3
POINTS_PER_DRAW = 1

IS_PLAYED = "(match_status = 'FINISHED' AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL)"

MATCH_GOALS = "(bigint(home_team_score) + away_team_score)"

# Derived from the scores rather than the declared winner, so a match decided on penalties is a
# draw. Matches with a null status are also classified by their scores.
SIDE_RESULT = """CASE
    WHEN match_status != 'FINISHED' THEN 'Not Played'
    WHEN team_score > opponent_score THEN 'Win'
    WHEN team_score < opponent_score THEN 'Loss'
    WHEN team_score = opponent_score THEN 'Draw'
    ELSE 'Unknown'
END"""

SIDE_POINTS = f"""CASE
    WHEN team_score > opponent_score THEN {POINTS_PER_WIN}
    WHEN team_score = opponent_score THEN {POINTS_PER_DRAW}
    WHEN team_score < opponent_score THEN 0
END"""

# Aggregates that summarize a group of sides from played matches.
SIDE_RECORD = (
    "count(*) AS played",
    "count_if(team_score > opponent_score) AS wins",
    "count_if(team_score = opponent_score) AS draws",
    "count_if(team_score < opponent_score) AS losses",
    "sum(team_score) AS goals_for",
    "sum(opponent_score) AS goals_against",
)
RECORD_COLUMNS = ("played", "wins", "draws", "losses", "goals_for", "goals_against")
RECORD_POINTS = f"({POINTS_PER_WIN} * wins + {POINTS_PER_DRAW} * draws)"


def declared_winner_value(column: str) -> str:
    """Select ``home_<column>`` or ``away_<column>`` by ``match_result``, ignoring the scores."""
    return (
        f"decode(match_result, 'HOME_TEAM', home_{column}, 'AWAY_TEAM', away_{column})"
    )


def ratio(numerator: str, denominator: str) -> str:
    """Divide without rounding, returning null if the denominator is zero or null."""
    return f"try_divide(double({numerator}), double({denominator}))"


def sum_counts(*columns: str) -> list[str]:
    """Sum each scorer count column, keeping its name and treating nulls as zero."""
    return [f"sum(coalesce({column}, 0)) AS {column}" for column in columns]
