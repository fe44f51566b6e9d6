"""Forecast a player's goals in the next season from the previous season's statistics."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from pitchlake.operators.entities import Entities
from pitchlake.operators.labels import with_season_year
from pitchlake.relational import aggregate, literal_rows
from pitchlake.runtime import materialize, run_concurrently
from pitchlake.sources.store import TableStore

COEFFICIENTS = "model/coefficients"
FORECASTS = "forecasts"
METRICS = "metrics"

DEFAULT_TARGET_YEAR = 2025

_FEATURES = ("goals", "assists", "penalties", "played_matches")


def forecast_goals(
    entities: Entities, output_dir: str, target_year: int = DEFAULT_TARGET_YEAR
) -> TableStore:
    """Forecast goals in ``target_year`` for the previous year's scorers.

    A ridge regression is fitted to predict ``target_year - 1`` from ``target_year - 2``, then
    applied one year later. Publishes the coefficients, the ``forecasts`` and ``metrics``: the RMSE
    of the model and of two baselines, predicting the mean and repeating the previous year.
    """
    players = materialize(_build_player_history(entities, target_year))
    spark = players.sparkSession
    weights = _fit_ridge(players.filter("in_first"))
    weighted_sum_expr = " + ".join(
        f"{weights[name]!r}D * last_{name}" for name in _FEATURES
    )
    forecasts = players.filter("in_last").selectExpr(
        "player_id",
        "last_goals",
        "actual_goals",
        f"greatest({weights['intercept']!r}D + {weighted_sum_expr}, 0D) AS predicted_goals",
    )
    metrics = forecasts.selectExpr(
        "count(*) AS players",
        "sqrt(avg(pow(predicted_goals - actual_goals, 2))) AS rmse",
        "stddev_pop(actual_goals) AS baseline_rmse",
        "sqrt(avg(pow(last_goals - actual_goals, 2))) AS repeat_last_year_rmse",
    )
    coefficients = literal_rows(spark, weights.items(), "term string, weight double")

    store = TableStore(spark, output_dir)
    run_concurrently(
        spark,
        lambda: store.replace(COEFFICIENTS, coefficients),
        lambda: store.replace(FORECASTS, forecasts),
        lambda: store.replace(METRICS, metrics),
    )
    store.commit()
    return store


def _build_player_history(entities: Entities, target_year: int) -> DataFrame:
    """Sum player stats for the two prior years (``first``, ``last``) and the target (``actual``)."""
    years = {"first": target_year - 2, "last": target_year - 1, "actual": target_year}
    year_filters = {
        period: f"season_year = '{year:d}'" for period, year in years.items()
    }
    scorers = entities.rows("int_scorers", "player_id", "season_id", *_FEATURES)
    scorers = with_season_year(scorers, entities)
    return aggregate(
        scorers.filter(
            f"player_id IS NOT NULL AND ({' OR '.join(year_filters.values())})"
        ),
        ["player_id"],
        *(
            f"max({condition}) AS in_{period}"
            for period, condition in year_filters.items()
        ),
        *(
            f"double(coalesce(sum({feature}) FILTER (WHERE {condition}), 0)) AS {period}_{feature}"
            for period, condition in year_filters.items()
            for feature in _FEATURES
        ),
    )


def _fit_ridge(players: DataFrame) -> dict[str, float]:
    """Fit weights that predict the last year's goals from the first year's statistics.

    With no training data, return weights that carry the goal count forward unchanged.
    """
    if players.isEmpty():
        return {"intercept": 0.0, **dict.fromkeys(_FEATURES, 0.0), "goals": 1.0}
    feature_columns = [f"first_{name}" for name in _FEATURES]
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    regression = LinearRegression(labelCol="last_goals", regParam=0.01, solver="normal")
    model = regression.fit(assembler.transform(players))
    return {
        "intercept": model.intercept,
        **dict(zip(_FEATURES, map(float, model.coefficients))),
    }
