"""Test reports on a small synthetic league against manually calculated results.

Competition 9 has two non-consecutive seasons, 70 (2022) and 72 (2024). The teams are 1 (Alder),
2 (Birch, also spelled birch), 3 (Cedar) and 4 (null name).
"""

from datetime import date, datetime, timedelta, timezone

import pytest

from pitchlake.analytics import competitions, form, players, standings, teams
from pitchlake.operators.entities import ENTITY_COLUMNS, materialize_entities
from pitchlake.operators.history import build_match_changelog, build_team_history
from pitchlake.operators.responses import retry_violations
from tests.datasets import NOON, delivery, match, response, staged
from tests.support import (
    assert_same_rows,
    create_delivery_df,
    create_response_df,
    collect_rows,
    create_staging_df,
)

OLD = (9, 70, "PL", "2022")
NEW = (9, 72, "PL", "2024")


def make_kickoff_time(day: int) -> datetime:
    return datetime(2022, 8, day, 15, tzinfo=timezone.utc)


def make_played_match(match_id, day, matchday, home, away, score, **overrides) -> dict:
    kickoff_time = make_kickoff_time(day).isoformat()
    return match(
        match_id, home, away, score, kickoff_time, matchday=matchday, **overrides
    )


def team(team_id, name, *player_ids) -> dict:
    squad = [
        {"id": n, "name": f"P{n}", "position": f"Role {team_id}"} for n in player_ids
    ]
    return {"id": team_id, "name": name, "squad": squad}


def scorer(player_id, team_id, played_matches, goals, assists) -> dict:
    stats = {"playedMatches": played_matches, "goals": goals, "assists": assists}
    return {
        "player": {"id": player_id, "lastName": "Guest"},
        "team": {"id": team_id},
        **stats,
    }


def table(standings_type, *entries) -> dict:
    field_names = ("position", "playedGames", "points", "goalDifference")
    rows = [
        {"team": {"id": team_id}, **dict(zip(field_names, stats))}
        for team_id, *stats in entries
    ]
    return {"type": standings_type, "table": rows}


@pytest.fixture(scope="module")
def league(spark):
    records_2022 = {
        "matches": [
            make_played_match(11, 1, 1, 1, 2, (2, 0)),
            make_played_match(12, 8, 2, 3, 1, (1, 1)),
            make_played_match(13, 8, 4, 2, 3, (3, 1)),
            make_played_match(14, 20, None, 1, None, (0, 1)),
            make_played_match(15, 25, 5, 2, 1, (None, None)),
            make_played_match(16, 26, 5, 3, 2, (1, None), status="FINISHED"),
        ],
        "teams": [team(1, "Alder", 21, 22), team(2, "Birch", 23), team(3, "Cedar")],
        "scorers": [
            scorer(21, 1, 2, 2, 1),
            scorer(23, 2, 2, 3, None),
            scorer(24, 3, 0, 2, 1),
        ],
        "standings": [
            table(
                "TOTAL",
                (1, 1, 2, 4, 2),
                (2, 2, 2, 3, 0),
                (3, 3, 2, 1, -2),
                (4, 4, 2, 1, -2),
            ),
            table("TOTAL", (1, 2, 1, 3, 9), (5, 5, 2, 1, None)),
            table("HOME", (3, 1, 1, 9, 9)),
        ],
    }
    records_2024 = {
        "matches": [],
        "teams": [team(1, "Alder", 21, 23, 25), team(2, "birch"), team(4, None, 23)],
        "scorers": [
            scorer(23, 1, 1, 1, 1),
            scorer(23, 4, 1, 0, 2),
            scorer(None, 1, 1, 9, 9),
        ],
        "standings": [table("TOTAL", (1, 2, 3, None, 0), (2, 1, 3, 7, 4))],
    }

    def build_staging_df(resource):
        documents = []
        for season_id, year, records in (
            (70, 2022, records_2022),
            (72, 2024, records_2024),
        ):
            header = {"filters": {"season": year}, "season": {"id": season_id}}
            header["competition"] = {"id": 9, "code": "PL"}
            documents.append(
                staged(resource, {**header, resource: records[resource]}, season=year)
            )
        return create_staging_df(spark, documents)

    return materialize_entities(spark, build_staging_df, ENTITY_COLUMNS)


EXPECTED = {
    competitions.overview_kpis: [(*OLD, 4, 9, 2.25, 4, 3), (*NEW, 0, 0, None, 3, 2)],
    competitions.goals_by_matchday: [
        (*OLD, 1, 1, 2),
        (*OLD, 2, 1, 2),
        (*OLD, 4, 1, 4),
        (*OLD, None, 1, 1),
    ],
    competitions.home_away_split: [
        (*OLD, "Home", 4, 2, 1, 1, 6, 3, 0.5),
        (*OLD, "Away", 4, 1, 1, 2, 3, 6, 0.25),
    ],
    teams.goals_by_team: [
        (*OLD, 1, "Alder", 3, 0.375),
        (*OLD, 2, "Birch", 3, 0.375),
        (*OLD, 3, "Cedar", 2, 0.25),
    ],
    teams.team_results_by_season: [
        (*OLD, 1, "Alder", 3, 1, 1, 1, 3, 2),
        (*OLD, 2, "Birch", 2, 1, 0, 1, 3, 3),
        (*OLD, 3, "Cedar", 2, 0, 1, 1, 2, 4),
    ],
    teams.team_match_history: [
        (1, 1, 11, 9, date(2022, 8, 1), "Home", 2, "Birch", 2, 0, "Win"),
        (1, 2, 12, 9, date(2022, 8, 8), "Away", 3, "Cedar", 1, 1, "Draw"),
        (1, 3, 14, 9, date(2022, 8, 20), "Home", None, None, 0, 1, "Loss"),
        (1, 4, 15, 9, date(2022, 8, 25), "Away", 2, "Birch", None, None, "Not Played"),
        (2, 1, 11, 9, date(2022, 8, 1), "Away", 1, "Alder", 0, 2, "Loss"),
        (2, 2, 13, 9, date(2022, 8, 8), "Home", 3, "Cedar", 3, 1, "Win"),
        (2, 3, 15, 9, date(2022, 8, 25), "Home", 1, "Alder", None, None, "Not Played"),
        (2, 4, 16, 9, date(2022, 8, 26), "Away", 3, "Cedar", None, 1, "Unknown"),
        (3, 1, 12, 9, date(2022, 8, 8), "Home", 1, "Alder", 1, 1, "Draw"),
        (3, 2, 13, 9, date(2022, 8, 8), "Away", 2, "Birch", 1, 3, "Loss"),
        (3, 3, 16, 9, date(2022, 8, 26), "Home", 2, "Birch", 1, None, "Unknown"),
    ],
    standings.competition_leaders: [
        (*OLD, 1, "Alder", 4, 2, 1),
        (*OLD, 2, "Birch", 3, 0, 2),
        (*OLD, 3, "Cedar", 1, -2, 3),
        (*OLD, 4, None, 1, -2, 3),
        (*NEW, 2, "Birch", 7, 4, 1),
    ],
    standings.team_position_trend: [
        (1, 9, "2022", "Alder", 1, 4, None, None, None),
        (1, 9, "2024", "Alder", 2, None, "2022", 1, None),
        (2, 9, "2022", "Birch", 2, 3, None, None, None),
        (2, 9, "2024", "Birch", 1, 7, "2022", -1, 4),
        (3, 9, "2022", "Cedar", 3, 1, None, None, None),
        (4, 9, "2022", None, 4, 1, None, None, None),
        (5, 9, "2022", None, 5, 1, None, None, None),
    ],
    standings.table_by_matchday: [
        (9, 70, "REGULAR_SEASON", None, *values)
        for values in [
            (1, 1, 1, 3, 2, 2, 1),
            (1, 3, 0, 0, 0, 0, 2),
            (1, 2, 1, 0, -2, 0, 3),
            (2, 1, 2, 4, 2, 3, 1),
            (2, 3, 1, 1, 0, 1, 2),
            (2, 2, 1, 0, -2, 0, 3),
            (4, 1, 2, 4, 2, 3, 1),
            (4, 2, 2, 3, 0, 3, 2),
            (4, 3, 2, 1, -2, 2, 3),
        ]
    ],
    form.team_form: [
        (1, 3, "L,D,W", 4, 1, 2, 1, make_kickoff_time(20)),
        (2, 2, "W,L", 3, 1, 1, 1, make_kickoff_time(8)),
        (3, 2, "L,D", 1, 0, 1, 1, make_kickoff_time(8)),
    ],
    players.top_contributors: [
        (*OLD, 23, "P23", 2, 3, 0, 3, 1.5, 1),
        (*OLD, 21, "P21", 2, 2, 1, 3, 1.5, 2),
        (*OLD, 24, " Guest", 0, 2, 1, 3, None, 2),
        (*NEW, 23, "P23", 2, 1, 3, 4, 2, 1),
    ],
    players.player_season_trend: [
        (21, "2022", "P21", 2, 1, None, None, None),
        (23, "2022", "P23", 3, 0, None, None, None),
        (23, "2024", "P23", 1, 3, "2022", -2, 3),
        (24, "2022", " Guest", 2, 1, None, None, None),
    ],
    players.player_competition_history: [
        (21, 9, "P21", "PL", "2022", "2022", 1, 2, 2, 1, 1.5),
        (23, 9, "P23", "PL", "2022", "2024", 2, 4, 4, 3, 1.75),
        (24, 9, " Guest", "PL", "2022", "2022", 1, 0, 2, 1, None),
    ],
    players.squad_performance: [
        (9, 70, 1, 21, "Alder", "P21", "Role 1", 2, 1),
        (9, 70, 1, 22, "Alder", "P22", "Role 1", 0, 0),
        (9, 70, 2, 23, "Birch", "P23", "Role 2", 3, 0),
        (9, 70, 3, 24, "Cedar", " Guest", None, 2, 1),
        (9, 72, 1, 21, "Alder", "P21", "Role 1", 0, 0),
        (9, 72, 1, 23, "Alder", "P23", "Role 1", 1, 1),
        (9, 72, 1, 25, "Alder", "P25", "Role 1", 0, 0),
        (9, 72, 4, 23, None, "P23", "Role 4", 0, 2),
    ],
    players.multi_team_players: [(23, "P23", 3, "Alder, Birch")],
    players.squad_turnover: [
        (1, "2022", 2, None, None, None, None, None),
        (1, "2024", 3, "2022", 1, 2, 1, 1),
        (2, "2022", 1, None, None, None, None, None),
        (3, "2022", 1, None, None, None, None, None),
        (4, "2024", 1, None, None, None, None, None),
    ],
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows(league, report):
    assert_same_rows(collect_rows(report(league)), EXPECTED[report])


def test_standings_table_returns_all_total_entries_unchanged(league):
    standings_df = standings.standings_table(league).filter("team_id IN (1, 3, 5)")
    assert_same_rows(
        collect_rows(
            standings_df,
            "season_year",
            "team_name",
            "team_position",
            "points",
            "goals_difference",
        ),
        [
            ("2022", "Alder", 1, 4, 2),
            ("2022", "Alder", 2, 3, 9),
            ("2022", "Cedar", 3, 1, -2),
            ("2022", None, 5, 1, None),
            ("2024", "Alder", 2, None, 0),
        ],
    )


def test_detects_retry_violations(spark):
    attempts = [(1, "a", 0, 500), (2, "a", 29.999999, None), (3, "a", 59.999999, 200)]
    attempts += [
        (4, "a", 90, 404),
        (5, "a", 90, 429),
        (5, "a", 90, 429),
        (6, "b", 0, 429),
    ]
    responses = [
        response(response_id, topic, "{}", status, NOON + timedelta(seconds=seconds))
        for response_id, topic, seconds, status in attempts
    ]
    violations_df = retry_violations(create_response_df(spark, responses))
    assert sorted(
        collect_rows(violations_df, "response_id", "violation", "try_number")
    ) == [
        (2, "too_soon", 2),
        (4, "after_final", 4),
        (5, "after_final", 5),
        (5, "too_many", 5),
        (6, "gave_up", 1),
    ]


def test_match_changelog_reports_added_modified_and_removed_matches(spark):
    initial_matches = [match(1, 7, 8), match(2, 8, 7, (0, 0))]
    equivalent_match = match(2, 8, 7, (0, 0), "2024-08-18T01:30:00+02:00")
    updated_matches = [
        match(1, 7, 8, (9, 9)),
        match(1, 7, 8, (1, 0)),
        equivalent_match,
        match(None, 7, 8),
    ]
    deliveries = [delivery(5, "matches", {"matches": updated_matches})] * 2 + [
        delivery(6, "matches", "{"),
        delivery(7, "matches", "{}"),
        delivery(9, "matches", {"matches": initial_matches[:1]}),
    ]
    staging_df = create_staging_df(
        spark, [staged("matches", {"matches": initial_matches})]
    )
    changelog_df = build_match_changelog(
        staging_df, create_delivery_df(spark, deliveries)
    )
    columns = (
        "object_id",
        "match_id",
        "change_type",
        "old_home_score",
        "new_home_score",
    )
    assert sorted(collect_rows(changelog_df, *columns)) == [
        (5, 1, "modified", None, 1),
        (7, 1, "removed", 1, None),
        (7, 2, "removed", 0, None),
        (9, 1, "added", None, None),
    ]


def test_team_history_builds_scd2_validity_intervals(spark):
    def make_teams_payload(*names):
        return {"teams": [{"id": 1, "name": name} for name in names]}

    days = [NOON + timedelta(days=n) for n in range(5)]
    snapshots = [(4, ["A"]), (2, ["A", "B", None]), (1, ["A"]), (3, [None])]
    deliveries = [
        delivery(n, "teams", make_teams_payload(*names), at=days[n])
        for n, names in snapshots
    ]
    staging_df = create_staging_df(spark, [staged("teams", make_teams_payload("A"))])
    assert sorted(
        collect_rows(
            build_team_history(staging_df, create_delivery_df(spark, deliveries))
        )
    ) == [
        (1, 1, "A", None, days[0], days[2], False),
        (1, 2, "B", None, days[2], days[3], False),
        (1, 3, None, None, days[3], days[4], False),
        (1, 4, "A", None, days[4], None, True),
    ]
