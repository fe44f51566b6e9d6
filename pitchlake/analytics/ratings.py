"""Team strength ratings across all competitions.

Both algorithms are iterative. After each month or batch of iterations, ratings are written to the
shared checkpoint directory to limit plan size and recomputation after an executor is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from pitchlake.operators.entities import Entities
from pitchlake.operators.graph import Graph
from pitchlake.operators.sides import played_sides
from pitchlake.operators.skew import build_lookup_table
from pitchlake.relational import aggregate
from pitchlake.runtime import materialize, write_scratch

_EDGE_COLUMNS = ("team_id AS node", "opponent_id AS neighbour")
_RATINGS_SCHEMA = "node bigint, month string, due string, matches bigint, rating double"
_POWER_STEPS_PER_CHAIN = 12


def elo_ratings(
    entities: Entities, start: float = 1500, k_factor: float = 20
) -> DataFrame:
    """Compute each team's Elo rating after every month in which it played.

    All matches in a calendar month use the ratings from the start of that month, so each month is
    one parallel step. There is no home advantage, rounding or reset between seasons.

    Each rating is stored with the team's next active month (``due``), so a step reads, shuffles and
    writes only the teams that play in that month.
    """
    sides = played_sides(entities, "match_date")
    pairings = aggregate(
        sides.filter("team_id != opponent_id AND match_date IS NOT NULL"),
        [*_EDGE_COLUMNS, "string(trunc(match_date, 'month')) AS month"],
        "count(*) AS matches",
        "sum(sign(bigint(team_score) - opponent_score) + 1) / 2 AS earned",
    )
    pairings = materialize(pairings)
    month_window = "OVER (PARTITION BY node ORDER BY month)"
    adjacent_month_exprs = (
        f"lag(month) {month_window} AS previous",
        f"lead(month) {month_window} AS due",
    )
    schedule = materialize(
        pairings.select("node", "month")
        .distinct()
        .selectExpr("*", *adjacent_month_exprs)
    )
    # For each month, collect the months whose ratings it reads; None denotes the initial ratings.
    month_dependencies = aggregate(
        schedule, ["month"], "collect_set(struct(previous))"
    ).collect()

    first_months = schedule.filter("previous IS NULL").sortWithinPartitions("month")
    checkpoint_paths = {
        None: write_scratch(
            first_months.selectExpr("node", "month due", f"{start!r}D AS rating")
        )
    }
    edges = pairings.join(schedule.drop("previous"), ["node", "month"])
    with Graph(edges, sort_by="month") as graph:
        reader = graph.nodes().sparkSession.read.schema(_RATINGS_SCHEMA)
        for month, dependencies in sorted(month_dependencies):
            stored_ratings = reader.parquet(
                *(checkpoint_paths[row.previous] for row in dependencies)
            )
            previous_ratings = stored_ratings.filter(f"due = '{month}'").select(
                "node", "rating"
            )
            ratings = _rate_month(
                graph.attach(previous_ratings, f"month = '{month}'"), k_factor
            )
            checkpoint_paths[month] = write_scratch(ratings.sortWithinPartitions("due"))
    ratings = pairings.sparkSession.read.schema(_RATINGS_SCHEMA).parquet(
        *checkpoint_paths.values()
    )
    return ratings.filter("month IS NOT NULL").selectExpr(
        "node AS team_id", "date(month) AS month_start", "matches", "rating"
    )


def _rate_month(pairings: DataFrame, k_factor: float) -> DataFrame:
    """Apply one month's Elo update, using a window over each pairing to get the opponent rating."""
    rating_sum_expr = "sum(rating) OVER (PARTITION BY least(node, neighbour), greatest(node, neighbour))"
    residual_expr = f"earned - matches / (1 + pow(10, ({rating_sum_expr} - 2 * rating) / 400)) AS surprise"
    return aggregate(
        pairings.selectExpr("*", residual_expr),
        ["node", "month", "due"],
        "sum(matches) AS matches",
        f"first(rating) + {k_factor!r}D * sum(surprise) AS rating",
    )


def power_scores(
    entities: Entities, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Run PageRank over loser-to-winner edges, so that beating a strong team counts for more.

    A team's score is ``1 - damping`` plus, for each win, ``damping`` times the loser's score divided
    by its loss count. Every score is within the relative ``tolerance`` of the exact value. This is
    guaranteed once no score changes by more than ``tolerance * (1 - damping)`` in an iteration,
    because all later changes propagate along the same edges as the base score.
    """
    sides = played_sides(entities).filter("team_id != opponent_id")
    pairings = materialize(
        aggregate(
            sides,
            _EDGE_COLUMNS,
            "count_if(team_score > opponent_score) AS won",
            "count_if(team_score < opponent_score) AS lost",
        )
    )
    records = build_lookup_table(
        pairings, ["node"], "sum(won) AS wins", "sum(lost) AS losses"
    )
    loss_edges = pairings.filter("lost > 0").join(records, "node")
    # Zero-weight self-loops keep winless teams in the result and carry each team's previous score.
    edges = loss_edges.selectExpr(
        "node", "neighbour", "lost / losses AS share"
    ).unionByName(records.selectExpr("node", "node AS neighbour", "0D AS share"))
    with Graph(edges) as graph:
        scores = _iterate_until_converged(graph, damping, tolerance * (1 - damping))
    return records.join(scores, "node").selectExpr(
        "node AS team_id", "wins", "losses", "score AS power_score"
    )


def _iterate_until_converged(
    graph: Graph, damping: float, max_delta: float
) -> DataFrame:
    scores = graph.nodes().selectExpr("node", "1D AS score")
    # The L1 error starts below 2 per team and shrinks by a factor of ``damping`` each iteration.
    max_iterations = math.ceil(math.log(max_delta / (2 * graph.size + 1), damping))
    for _ in range(0, max_iterations, _POWER_STEPS_PER_CHAIN):
        for _ in range(_POWER_STEPS_PER_CHAIN):
            scores = aggregate(
                graph.attach(scores),
                ["neighbour AS node"],
                f"double(1 - {damping!r}) + {damping!r}D * sum(score * share) AS score",
                "max(score) FILTER (WHERE node = neighbour) AS last_score",
            )
        scores = materialize(scores)
        if scores.filter(f"abs(score - last_score) > {max_delta!r}D").isEmpty():
            break
    return scores
