"""Test the physical plan properties that determine performance on large inputs."""

import re

import pytest

from pitchlake.queries import named_queries
from tests.support import capture_plans

# Queries that compile to a single lazy plan, with the maximum number of from_json calls allowed.
EXPECTED_PARSE_COUNTS = {
    "int_competitions": 1,
    "int_teams": 1,
    "int_players": 2,
    "int_player_team_season": 2,
    "int_matches": 1,
    "int_referees": 1,
    "int_scorers": 1,
    "int_standings": 1,
    "fct_matches": 3,
    "fct_standings": 3,
    "goals_by_team": 3,
    "head_to_head": 1,
    "referee_record": 1,
    "team_form": 1,
    "contribution_quantiles_approx": 1,
    "source_freshness": 0,
    "retry_policy_audit": 0,
}

# Queries that use the same resource's documents more than once.
SHARED_DOCUMENT_QUERIES = """
    bridge_player_team_season fct_scorers dq_unique_combination dq_expression dq_relationships
    squad_performance multi_team_players top_contributors player_season_trend
    player_competition_history match_change_feed
""".split()


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that plans queries as if all tables were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture(scope="module")
def plan_of(session, sample_dir):
    def get_plan(name, where="true"):
        df = named_queries()[name](session, sample_dir).filter(where)
        return df._jdf.queryExecution().executedPlan().toString()

    return get_plan


@pytest.mark.parametrize("name", EXPECTED_PARSE_COUNTS)
def test_plan_avoids_python_udfs_redundant_parsing_and_forced_broadcasts(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert plan.count("from_json(") <= EXPECTED_PARSE_COUNTS[name]
    assert plan.count("BroadcastExchange") == (name == "fct_matches")


def test_header_filter_does_not_reparse_json(plan_of):
    assert plan_of("int_scorers", where="competition_id = 9").count("from_json(") == 1


def test_unused_json_fields_are_pruned(plan_of):
    plan = plan_of("home_away_split")
    assert "fullTime" in plan
    assert not re.search("homeTeam|referees|utcDate|playedMatches", plan)


@pytest.mark.parametrize(
    "name", ["source_freshness", "retry_policy_audit", "bronze_metadata"]
)
def test_unused_payload_columns_are_pruned(plan_of, name):
    assert not re.search(r"ReadSchema: .*(raw_data|body)", plan_of(name))


@pytest.mark.parametrize("name", SHARED_DOCUMENT_QUERIES)
def test_each_payload_table_is_scanned_once(session, sample_dir, name):
    plans = capture_plans(
        session, lambda: named_queries()[name](session, sample_dir).collect()
    )
    scanned_tables = re.findall(
        r"FileScan .*/(\w+)\.parquet.* ReadSchema: .*raw_data", plans
    )
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))
    assert name != "match_change_feed" or "EqualTo(resource,matches)" in plans
