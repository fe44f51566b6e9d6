"""Test that range-bucketed windows match native windows and that skewed keys are split."""

import random

import pytest

from pitchlake.operators.skew import build_lookup_table, with_lag_lead, with_rank
from pitchlake.relational import get_latest_records, literal_rows, top_ranked
from tests.support import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    random_rows = [
        (rng.choice("aaab"), rng.choice([None, *range(-20, 20)]), n) for n in range(400)
    ]
    return literal_rows(
        spark, [*random_rows, ("alone", 1, 400)], "g string, x int, id int"
    )


@pytest.mark.parametrize("width", [None, 1, 7, 1000])
def test_bucketed_rank_matches_native_window(rows, width):
    bucket_expr = width and f"coalesce(floor(x / {width}), 99)"
    actual_df = with_rank(rows, ["g"], bucket_expr, {"x": "NULLS LAST"}, "r")
    expected_df = rows.selectExpr(
        "*", "rank() OVER (PARTITION BY g ORDER BY x NULLS LAST)"
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_bucketed_lag_lead_matches_native_window(rows, width):
    actual_df = with_lag_lead(
        rows, ["g"], f"coalesce(floor(x / {width}), -99)", ["x", "id"]
    )
    window = "OVER (PARTITION BY g ORDER BY x, id)"
    assert_same_rows(
        collect_rows(actual_df, "id", "position", "previous.id", "next.id"),
        collect_rows(
            rows,
            "id",
            f"row_number() {window}",
            f"lag(id) {window}",
            f"lead(id) {window}",
        ),
    )


def test_skewed_key_is_split_when_lookup_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    fact_df = session.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 = 0, id, 1) AS k"
    )
    dimension_df = session.range(30_000).selectExpr("id AS k", "id")
    lookup_df = build_lookup_table(dimension_df, ["k"], "min(id) AS name")
    assert "skew=true" in get_executed_plan(fact_df.join(lookup_df, "k", "left"))


def test_top_ranked_and_latest_records_are_reduced_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr("id % 2 AS g", "id")
    top_df = top_ranked(df, ["g"], "id DESC", 3, "r")
    assert "Partial" in get_executed_plan(top_df).split("Exchange")[-1]
    assert (
        "partial_max_by"
        in get_executed_plan(get_latest_records(df, ["g"], ["id"])).split("Exchange")[
            -1
        ]
    )
