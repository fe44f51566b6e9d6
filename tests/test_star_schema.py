"""Test entities and marts on a league small enough to verify manually."""

from collections import Counter
from datetime import date, timedelta

import pytest

from pitchlake.operators.calendar import dim_date
from pitchlake.operators.marts import star_schema
from pitchlake.quality.checks import run_checks
from pitchlake.quality.declared import WAREHOUSE_CHECKS
from pitchlake.queries.analysis import fixture_calendar
from tests.datasets import make_valid_documents, match
from tests.support import (
    assert_same_rows,
    build_entities,
    expected_records,
    collect_rows,
)

ALDER_SURROGATE_KEY = "72b32a1f754ba1c09b3695e0cb6cde7f"


@pytest.fixture
def documents():
    return make_valid_documents()


def read(spark, documents, table, *columns):
    return collect_rows(
        star_schema(spark, build_entities(spark, **documents))(table), *columns
    )


def test_player_names_come_from_squads_with_fallback_to_scorers(spark, documents):
    names = read(spark, documents, "int_players", "player_id", "player_name")
    assert_same_rows(names, [(1, "Ari Stone"), (2, "Kit Marsh"), (3, " Nilo")])


def test_memberships_merge_squads_and_scorers(spark, documents):
    documents["scorers"]["scorers"] += [
        {"player": {"id": 4, "position": position}} for position in "AB"
    ]
    assert_same_rows(
        read(spark, documents, "int_player_team_season"),
        [
            (1, 57, 70, 9, "Offence", "Offence", 9, "both"),
            (2, 57, 70, 9, None, "Goalkeeper", None, "squad"),
            (3, 58, 70, 9, None, "Midfield", None, "scorers"),
            (4, None, 70, 9, None, None, None, None),
        ],
    )


def test_surrogate_keys_are_stable_hashes(spark, documents):
    team_matches = read(
        spark, documents, "fct_team_matches", "team_match_key", "team_key", "date_key"
    )
    assert (
        "1f488936e8f0924e1cccfa60f8e07a35",
        ALDER_SURROGATE_KEY,
        20240817,
    ) in team_matches


def test_scorer_ratio_treats_null_stats_as_zero_and_is_null_without_matches(
    spark, documents
):
    documents["scorers"]["scorers"].append(
        {"player": {"id": 2}, "playedMatches": 0, "goals": 5}
    )
    ratios = read(
        spark, documents, "fct_scorers", "goals", "assists", "goals_and_assits_ratio"
    )
    assert_same_rows(ratios, [(2, 0, 2.0), (1, None, 1.0), (5, None, None)])


def test_match_result_uses_status_and_scores_and_ignores_winner_field(spark, documents):
    shootout_match = match(4, 57, 58, (1, 1))
    shootout_match["score"]["winner"] = "HOME_TEAM"
    documents["matches"]["matches"] = [
        match(1, 57, 58, (2, 1), status=None),
        match(2, 57, 58, (2, 1), status="finished"),
        match(3, 57, 58, (2, None), status="FINISHED"),
        shootout_match,
    ]
    results = read(spark, documents, "fct_team_matches", "match_id", "result")
    expected = [(1, "Win"), (1, "Loss")] + [
        (2, "Not Played"),
        (3, "Unknown"),
        (4, "Draw"),
    ] * 2
    assert_same_rows(results, expected)


def test_fact_row_with_unmatched_dimensions_is_kept_with_null_keys(spark, documents):
    documents["matches"]["matches"] = [match(1, 57, 99, when="2030-12-31T10:00:00Z")]
    del documents["scorers"]
    keys = (
        "home_team_key",
        "away_team_key",
        "competition_key",
        "season_key",
        "date_key",
    )
    assert read(spark, documents, "fct_matches", *keys) == [
        (ALDER_SURROGATE_KEY, None, None, None, None)
    ]


def test_winner_with_two_dimension_rows_fans_out_to_four_fact_rows(spark, documents):
    documents["teams"]["teams"].append(
        {"id": 57, "name": "Alder FC", "venue": "New Ground"}
    )
    assert Counter(read(spark, documents, "fct_matches", "match_id")) == {
        (1001,): 4,
        (1002,): 2,
    }


def test_valid_data_passes_all_88_quality_checks(spark, documents):
    results_df = run_checks(
        star_schema(spark, build_entities(spark, **documents)), WAREHOUSE_CHECKS
    )
    assert Counter(collect_rows(results_df, "check_name", "passed")) == {
        ("not_null", True): 62,
        ("unique", True): 17,
        ("accepted_values", True): 2,
        ("unique_combination", True): 2,
        ("expression", True): 5,
    }


def test_dim_date_matches_python_reference(spark):
    date_rows = dim_date(spark).toArrow().to_pylist()
    assert date_rows == [
        _make_calendar_row(date(2020, 1, 1) + timedelta(n)) for n in range(4017)
    ]
    assert date_rows[-1]["date_key"] == 20301230


def test_fixture_calendar_counts_matches_per_day(spark, awkward_dir):
    expected = {date(2020, 1, 1) + timedelta(n): [0, 0, 0] for n in range(4017)}
    for row in expected_records("int_matches", awkward_dir):
        scores = [row["home_team_score"], row["away_team_score"]]
        totals = expected.get(row["match_date"], [0, 0, 0])
        totals[0] += 1
        if row["match_status"] == "FINISHED" and None not in scores:
            totals[1] += 1
            totals[2] += sum(scores)
    calendar_df = fixture_calendar(spark, awkward_dir)
    actual = collect_rows(
        calendar_df, "date_day", "fixtures", "played_matches", "goals"
    )
    assert_same_rows(actual, [(day, *totals) for day, totals in expected.items()])


def _make_calendar_row(day):
    is_leap_day = (day.month, day.day) == (2, 29)
    prior_year_date = day.replace(year=day.year - 1, day=day.day - is_leap_day)
    row = {
        "date_key": int(f"{day:%Y%m%d}"),
        "date_day": day,
        "prior_date_day": day - timedelta(1),
        "next_date_day": day + timedelta(1),
        "prior_year_date_day": prior_year_date,
        "prior_year_over_year_date_day": day - timedelta(364),
        "day_of_week": day.isoweekday(),
        "day_of_week_name": f"{day:%A}",
        "day_of_week_name_short": f"{day:%a}",
        "day_of_month": day.day,
        "day_of_year": int(f"{day:%j}"),
        "month_of_year": day.month,
        "month_name": f"{day:%B}",
        "month_name_short": f"{day:%b}",
        "quarter_of_year": (day.month + 2) // 3,
        "year_number": day.year,
    }
    for prefix, base_date in (("", day), ("prior_year_", day - timedelta(364))):
        for week_type, offset in (
            ("week", base_date.isoweekday() % 7),
            ("iso_week", base_date.weekday()),
        ):
            row[f"{prefix}{week_type}_start_date"] = base_date - timedelta(offset)
            row[f"{prefix}{week_type}_end_date"] = base_date + timedelta(6 - offset)
        row[f"{prefix}week_of_year"] = (int(f"{base_date:%j}") + 6) // 7
        row[f"{prefix}iso_week_of_year"] = base_date.isocalendar().week
    periods = [
        ("month", day, 1),
        ("prior_year_month", prior_year_date, 1),
        ("quarter", day, 3),
        ("year", day, 12),
    ]
    for period, base_date, months in periods:
        start_month_index = (base_date.month - 1) // months * months
        year_offset, next_month_index = divmod(start_month_index + months, 12)
        row[f"{period}_start_date"] = date(base_date.year, start_month_index + 1, 1)
        row[f"{period}_end_date"] = date(
            base_date.year + year_offset, next_month_index + 1, 1
        ) - timedelta(1)
    return row
