"""Predict the probabilities of a home win, a draw and an away win.

A team's strength is its time-decayed average goal margin, shrunk towards zero by a prior of a few
draws. A multinomial logistic regression maps the difference between two teams' strengths to
probabilities, and its intercepts capture the home advantage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row

from pitchlake.functions.scores import IS_PLAYED
from pitchlake.operators.entities import Entities
from pitchlake.operators.sides import SCORE_COLUMNS, TEAM_COLUMNS
from pitchlake.relational import aggregate, literal_rows
from pitchlake.runtime import cached
from pitchlake.sources.store import TableStore

TEAM_RECORDS = "model/team_records"
COEFFICIENTS = "model/coefficients"
PREDICTIONS = "predictions"
METRICS = "metrics"

DEFAULT_CUTOFF = date(2026, 1, 1)

# Maps each outcome to its probability column, in class label order.
OUTCOMES = {"HOME_TEAM": "p_home", "DRAW": "p_draw", "AWAY_TEAM": "p_away"}

_HALF_LIFE_DAYS = 730
_PRIOR_DRAWS = 6
_MAX_MARGIN = 4
_MIN_PROBABILITY = 1e-6

_OUTCOME_EXPR = f"""CASE
    WHEN {IS_PLAYED} IS NOT TRUE THEN NULL
    WHEN home_team_score > away_team_score THEN 'HOME_TEAM'
    WHEN home_team_score < away_team_score THEN 'AWAY_TEAM'
    ELSE 'DRAW'
END"""


@dataclass(frozen=True)
class OutcomeModel:
    """A saved model: every team's weighted record, and one row of coefficients per outcome."""

    team_records: DataFrame
    coefficients: Mapping[str, Row]

    @classmethod
    def load(cls, store: TableStore) -> OutcomeModel:
        """Load the model that :func:`train` wrote to ``store``."""
        rows = store.read(COEFFICIENTS).collect()
        return cls(store.read(TEAM_RECORDS), {row.outcome: row for row in rows})

    def score(self, fixtures: DataFrame) -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away``. Unseen teams get average strength."""
        home_strength, away_strength = (
            _strength_expr(f"{side}_margin", f"{side}_weight")
            for side in ("home", "away")
        )
        odds = {
            outcome: f"exp({row.intercept!r}D + {row.slope!r}D * ({home_strength} - {away_strength}))"
            for outcome, row in self.coefficients.items()
        }
        scale_expr = (
            f"{1 - len(odds) * _MIN_PROBABILITY!r}D / ({' + '.join(odds.values())})"
        )
        probability_exprs = (
            f"{_MIN_PROBABILITY!r}D + {odds[outcome]} * {scale_expr} AS {column}"
            for outcome, column in OUTCOMES.items()
        )
        enriched_fixtures = _with_team_records(fixtures, self.team_records)
        return enriched_fixtures.selectExpr(*fixtures.columns, *probability_exprs)

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Compute log loss on played matches, with the training class frequencies as a baseline."""
        class_counts = {
            outcome: row.training_matches for outcome, row in self.coefficients.items()
        }
        total = sum(class_counts.values())
        class_priors = {
            outcome: f"try_divide({count}, {total})"
            for outcome, count in class_counts.items()
        }
        return predictions.selectExpr(
            f"{total}L AS training_matches",
            "count(outcome) AS held_out_matches",
            f"{_log_loss_expr(OUTCOMES)} AS log_loss",
            f"{_log_loss_expr(class_priors)} AS baseline_log_loss",
        )


def predict_outcomes(
    entities: Entities, output_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> TableStore:
    """Train on the matches played before ``cutoff`` and predict all matches on or after it.

    Publishes the model, the ``predictions`` from the saved model, and their ``metrics``.
    """
    fixtures = (
        entities.reusable(
            "int_matches", "match_id", "match_date", *TEAM_COLUMNS, *SCORE_COLUMNS
        )
        .dropna(subset=["match_date", *TEAM_COLUMNS])
        .selectExpr("*", f"{_OUTCOME_EXPR} AS outcome")
    )
    training_df = fixtures.filter(
        f"match_date < DATE '{cutoff}' AND outcome IS NOT NULL"
    )
    holdout_df = fixtures.filter(f"match_date >= DATE '{cutoff}'")

    store = TableStore(fixtures.sparkSession, output_dir)
    train(training_df, cutoff, store)
    model = OutcomeModel.load(store)
    predictions = model.score(
        holdout_df.selectExpr("match_id", *TEAM_COLUMNS, "outcome")
    )
    store.replace(METRICS, model.evaluate(store.replace(PREDICTIONS, predictions)))
    store.commit()
    return store


def train(played_matches: DataFrame, as_of: date, store: TableStore) -> None:
    """Fit the model to ``played_matches`` and write it to ``store``."""
    goal_diff_expr = "bigint(home_team_score) - away_team_score"
    margin_expr = f"greatest(least({goal_diff_expr}, {_MAX_MARGIN}), -{_MAX_MARGIN})"
    weight_expr = f"pow(0.5, datediff(DATE '{as_of}', match_date) / {_HALF_LIFE_DAYS})"
    weighted_matches = played_matches.selectExpr(
        "*", f"{weight_expr} AS weight", f"{weight_expr} * {margin_expr} AS margin"
    )
    sides = weighted_matches.selectExpr(
        "weight",
        "stack(2, home_team_id, margin, away_team_id, -margin) AS (team_id, margin)",
    )
    team_totals = aggregate(
        sides, ["team_id"], "sum(margin) AS margin", "sum(weight) AS weight"
    )
    team_records = store.replace(TEAM_RECORDS, team_totals)

    # Exclude each match from its own teams' records (leave-one-out) to avoid target leakage.
    home_strength = _strength_expr("home_margin - margin", "home_weight - weight")
    away_strength = _strength_expr("away_margin + margin", "away_weight - weight")
    label_expr = f"double(array_position(array{tuple(OUTCOMES)}, outcome) - 1) AS label"
    examples = _with_team_records(weighted_matches, team_records).selectExpr(
        label_expr, f"{home_strength} - {away_strength} AS gap"
    )
    store.replace(COEFFICIENTS, _fit_coefficients(examples))


def _fit_coefficients(examples: DataFrame) -> DataFrame:
    spark = examples.sparkSession
    # Add one neutral example per outcome so all three classes are present even with little data.
    neutral_examples = [(label, 0) for label in range(len(OUTCOMES))]
    examples = examples.unionByName(
        literal_rows(spark, neutral_examples, "label double, gap double")
    )
    assembler = VectorAssembler(inputCols=["gap"], outputCol="features")
    with cached(assembler.transform(examples)) as training_df:
        model = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-5).fit(
            training_df
        )
        class_counts = dict(aggregate(training_df, ["label"], "count(*) - 1").collect())

    slopes = model.coefficientMatrix.toArray()[:, 0]
    intercepts = model.interceptVector
    return literal_rows(
        spark,
        [
            (outcome, intercepts[i], slopes[i], class_counts[i])
            for i, outcome in enumerate(OUTCOMES)
        ],
        "outcome string, intercept double, slope double, training_matches bigint",
    )


def _with_team_records(matches: DataFrame, team_records: DataFrame) -> DataFrame:
    for side in ("home", "away"):
        side_records = team_records.toDF(
            *(f"{side}_{column}" for column in team_records.columns)
        )
        matches = matches.join(side_records, f"{side}_team_id", "left")
    return matches


def _strength_expr(margin_expr: str, weight_expr: str) -> str:
    return f"coalesce(({margin_expr}) / ({weight_expr} + {_PRIOR_DRAWS}), 0)"


def _log_loss_expr(probabilities: Mapping[str, str]) -> str:
    cases = " ".join(
        f"WHEN '{outcome}' THEN {value}" for outcome, value in probabilities.items()
    )
    return f"avg(-ln(CASE outcome {cases} END))"
