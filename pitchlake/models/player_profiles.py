"""Cluster players into attacking profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from pitchlake.functions.scores import ratio, sum_counts
from pitchlake.operators.entities import Entities
from pitchlake.relational import aggregate
from pitchlake.runtime import cached, run_concurrently
from pitchlake.sources.store import TableStore

PLAYER_CLUSTERS_TABLE = "player_clusters"
CENTRES_TABLE = "cluster_centres"

_RATES = {"goal_rate": "goals", "assist_rate": "assists", "penalty_rate": "penalties"}


def cluster_players(
    entities: Entities,
    output_dir: str,
    num_clusters: int = 4,
    min_matches: int = 10,
    seed: int = 1,
) -> TableStore:
    """Cluster players by goals, assists and penalties per match with k-means.

    Clusters are numbered by ascending goal rate, so the numbers are comparable across runs.
    Publishes ``player_clusters`` and ``cluster_centres``, which has each cluster's mean and size.
    """
    count_columns = ("played_matches", *_RATES.values())
    scorers = entities.rows("int_scorers", "player_id", *count_columns).filter(
        "player_id IS NOT NULL"
    )
    career_totals = aggregate(scorers, ["player_id"], *sum_counts(*count_columns))
    rate_exprs = (
        f"{ratio(column, 'played_matches')} AS {rate}"
        for rate, column in _RATES.items()
    )
    eligible_players = career_totals.filter(
        f"played_matches >= {min_matches:d}"
    ).selectExpr("player_id", *rate_exprs)

    store = TableStore(eligible_players.sparkSession, output_dir)
    with cached(eligible_players) as player_rates:
        cluster_expr = _nearest_centre_expr(
            _fit_centres(player_rates, num_clusters, seed)
        )
        assignments = player_rates.selectExpr("*", f"{cluster_expr} AS cluster_number")
        mean_exprs = (f"avg({rate}) AS {rate}" for rate in _RATES)
        centres = aggregate(
            assignments, ["cluster_number"], "count(*) AS players", *mean_exprs
        )
        run_concurrently(
            store.spark,
            lambda: store.replace(PLAYER_CLUSTERS_TABLE, assignments),
            lambda: store.replace(CENTRES_TABLE, centres),
        )
    store.commit()
    return store


def _fit_centres(
    player_rates: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    if player_rates.isEmpty():
        return [[0.0] * len(_RATES)]
    features_df = VectorAssembler(
        inputCols=list(_RATES), outputCol="features"
    ).transform(player_rates)
    model = KMeans(k=num_clusters, seed=seed, maxIter=100).fit(features_df)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _nearest_centre_expr(centres: list[list[float]]) -> str:
    """Build a SQL expression for the index of the centre closest to a row's rates."""
    distances = ", ".join(
        " + ".join(
            f"pow({rate} - ({value!r}D), 2)" for rate, value in zip(_RATES, centre)
        )
        for centre in centres
    )
    return f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
