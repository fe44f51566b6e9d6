"""Each team's recent results and longest streaks.

Streaks depend on a team's full ordered match history, so they are computed in two stages to avoid
loading it into one task. Matches are first aggregated per team and day into a match count and the
positions of the first and last streak-breaking results. These few daily rows are then merged.

Matches are ordered newest first, so position 1 is the latest. Results are encoded as points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.functions.scores import POINTS_PER_DRAW, POINTS_PER_WIN, SIDE_POINTS
from pitchlake.operators.entities import Entities
from pitchlake.operators.sides import played_sides
from pitchlake.operators.skew import PRECEDING_ROWS_FRAME
from pitchlake.relational import aggregate

# Maps each streak type to the SQL condition that ends it.
_STREAK_BREAK_CONDITIONS = {
    "win": f"points != {POINTS_PER_WIN}",
    "draw": f"points != {POINTS_PER_DRAW}",
    "loss": "points != 0",
    "unbeaten": "points = 0",
}
_LONGEST_STREAK_TYPES = ("win", "unbeaten")
_MATCH_ORDER_COLUMNS = ("match_datetime", "match_id", "team_score", "opponent_score")


def team_form(entities: Entities, recent: int = 5) -> DataFrame:
    """Return each team's last ``recent`` results, newest first, and current and longest streaks."""
    sides = played_sides(entities, "match_id", "match_datetime").filter(
        "match_datetime IS NOT NULL"
    )
    results = aggregate(sides, ["team_id", *_MATCH_ORDER_COLUMNS], "count(*) AS copies")
    teams = _merge_daily_form(_aggregate_daily_form(results, recent), recent)
    result_code_expr = f"CASE p WHEN {POINTS_PER_WIN} THEN 'W' WHEN {POINTS_PER_DRAW} THEN 'D' ELSE 'L' END"
    return teams.selectExpr(
        "team_id",
        "played",
        f"array_join(transform(recent, p -> {result_code_expr}), ',') AS form",
        "reduce(recent, 0, (total, p) -> total + p) AS form_points",
        *(f"longest_{streak}_run" for streak in _LONGEST_STREAK_TYPES),
        "greatest(leading_win_run, leading_draw_run, leading_loss_run) AS current_run",
        "last_played_at",
    )


def _aggregate_daily_form(results: DataFrame, recent: int) -> DataFrame:
    """Aggregate results per team and day. Duplicates span positions ``first`` to ``last``."""
    order_by = ", ".join(f"{column} DESC" for column in _MATCH_ORDER_COLUMNS)
    running_window = (
        f"OVER (PARTITION BY team_id, day ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    )
    ranked_results = (
        results.selectExpr(
            "*", "date(match_datetime) AS day", f"{SIDE_POINTS} AS points"
        )
        .selectExpr("*", f"sum(copies) {running_window} AS last")
        .selectExpr(
            "*",
            "last - copies + 1 AS first",
            *(
                f"last - max(if({_STREAK_BREAK_CONDITIONS[streak]}, last, 0)) {running_window} AS {streak}_run"
                for streak in _LONGEST_STREAK_TYPES
            ),
        )
    )
    recent_points_exprs = (
        f"max(if({n + 1} BETWEEN first AND last, points, NULL))" for n in range(recent)
    )
    return aggregate(
        ranked_results,
        ["team_id", "day"],
        "sum(copies) AS played",
        "max(match_datetime) AS last_played_at",
        f"array({', '.join(recent_points_exprs)}) AS recent",
        *(f"max({streak}_run) AS {streak}_run" for streak in _LONGEST_STREAK_TYPES),
        *(
            f"min(first) FILTER (WHERE {_STREAK_BREAK_CONDITIONS[streak]}) AS first_{streak}_break"
            for streak in _STREAK_BREAK_CONDITIONS
        ),
        *(
            f"max(last) FILTER (WHERE {_STREAK_BREAK_CONDITIONS[streak]}) AS last_{streak}_break"
            for streak in _LONGEST_STREAK_TYPES
        ),
    )


def _merge_daily_form(daily_form: DataFrame, recent: int) -> DataFrame:
    """Merge daily rows per team, offsetting positions by the newer match count (``before``)."""
    preceding_window = (
        f"OVER (PARTITION BY team_id ORDER BY day DESC {PRECEDING_ROWS_FRAME})"
    )

    def build_cross_day_streak_expr(streak: str) -> str:
        start_expr = (
            f"coalesce(max(before + last_{streak}_break) {preceding_window}, 0)"
        )
        return f"before + coalesce(first_{streak}_break - 1, played) - {start_expr} AS carried_{streak}_run"

    def build_current_streak_expr(streak: str) -> str:
        return f"coalesce(min(before + first_{streak}_break - 1), sum(played)) AS leading_{streak}_run"

    days_with_offsets = daily_form.selectExpr(
        "*", f"coalesce(sum(played) {preceding_window}, 0) AS before"
    )
    recent_points_exprs = (
        f"max(get(recent, int(greatest({n} - before, -1))))" for n in range(recent)
    )
    return aggregate(
        days_with_offsets.selectExpr(
            "*", *map(build_cross_day_streak_expr, _LONGEST_STREAK_TYPES)
        ),
        ["team_id"],
        "sum(played) AS played",
        "max(last_played_at) AS last_played_at",
        f"array_compact(array({', '.join(recent_points_exprs)})) AS recent",
        *(
            f"max(greatest({streak}_run, carried_{streak}_run)) AS longest_{streak}_run"
            for streak in _LONGEST_STREAK_TYPES
        ),
        *map(build_current_streak_expr, _STREAK_BREAK_CONDITIONS),
    )
