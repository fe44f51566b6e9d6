"""Referential integrity, grain and consistency checks for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.functions.keys import date_key
from pitchlake.functions.scores import MATCH_RESULTS, declared_winner_value
from pitchlake.operators.calendar import in_calendar
from pitchlake.operators.entities import ENTITY_COLUMNS, ENTITY_IDS, Entities
from pitchlake.operators.marts import MATCH_FACT_COLUMNS, Tables
from pitchlake.operators.skew import build_lookup_table
from pitchlake.relational import aggregate, union_all

# Foreign key columns by entity table. Each name ends with the name of its parent's id column.
FOREIGN_IDS = {
    "int_matches": ("competition_id", "season_id", "home_team_id", "away_team_id"),
    "int_scorers": ("competition_id", "season_id", "team_id"),
    "int_standings": ("competition_id", "season_id", "team_id"),
    "int_player_team_season": ("competition_id", "season_id", "team_id"),
}
_PARENT_TABLES = ("int_competitions", "int_seasons", "int_teams")

# Fact table -> (intended grain, source entity table, expected fact rows per entity row).
FACT_GRAINS = {
    "fct_matches": (("match_key",), "int_matches", 1),
    "fct_team_matches": (("team_match_key",), "int_matches", 2),
    "fct_scorers": (
        ("player_key", "team_key", "season_key", "competition_key"),
        "int_scorers",
        1,
    ),
    "fct_standings": (
        ("team_key", "competition_key", "season_key", "stage", "type"),
        "int_standings",
        1,
    ),
}

_MATCH_ROLES = {
    "competition": "dim_competitions",
    "season": "dim_seasons",
    "home_team": "dim_teams",
    "away_team": "dim_teams",
}


def find_orphan_ids(entities: Entities) -> DataFrame:
    """Return non-null foreign keys that match no competition, season or team, with row counts."""
    references = union_all(
        entities.rows(table, *columns)
        .unpivot([], None, "column_name", "id")
        .selectExpr(f"'{table}' AS table_name", "*")
        for table, columns in FOREIGN_IDS.items()
    )
    reference_counts = aggregate(
        references.filter("id IS NOT NULL"),
        ["table_name", "column_name", "id"],
        "count(*) AS orphan_rows",
    ).selectExpr("*", "substring_index(column_name, '_', -2) AS parent")
    parent_ids = union_all(
        entities.combinations(table, ENTITY_IDS[table]).unpivot(
            [], None, "parent", "id"
        )
        for table in _PARENT_TABLES
    )
    return reference_counts.join(
        parent_ids.distinct(), ["parent", "id"], "left_anti"
    ).selectExpr("table_name", "column_name", "id AS missing_id", "orphan_rows")


def check_fact_grains(tables: Tables) -> DataFrame:
    """Report each fact table's duplicate grain keys and rows added by dimension join fan-out."""
    metrics = []
    for fact, (grain, entity, rows_per_entity) in FACT_GRAINS.items():
        table_name_expr = f"'{fact}' AS table_name"
        grain_counts = aggregate(tables(fact), grain, "count(*) AS held")
        # A global count returns one row even for an empty table, so every fact table is reported.
        expected_count = tables(entity).selectExpr(
            f"{rows_per_entity} * count(*) AS expected"
        )
        metrics += [
            grain_counts.selectExpr(table_name_expr, "held", "0L AS expected"),
            expected_count.selectExpr(table_name_expr, "0L AS held", "expected"),
        ]
    return aggregate(
        union_all(metrics),
        ["table_name"],
        "sum(held) AS row_count",
        "count_if(held > 0) AS grain_values",
        "count_if(held > 1) AS repeated_values",
        "max(held) AS max_rows",
        "sum(held) - sum(expected) AS added_by_lookups",
        "max(held) <= 1 AS passed",
    )


def find_attribute_conflicts(entities: Entities) -> DataFrame:
    """Find attributes with conflicting values for the same competition, season, team or player."""
    attribute_values = union_all(
        entities.rows(table)
        .filter(f"{id_column} IS NOT NULL")
        .selectExpr(
            f"'{table}' AS table_name",
            f"{id_column} AS entity_id",
            *(
                f"string({name}) AS {name}"
                for name in ENTITY_COLUMNS[table]
                if name != id_column
            ),
        )
        .unpivot(["table_name", "entity_id"], None, "column_name", "value")
        for table, id_column in ENTITY_IDS.items()
    )
    return aggregate(
        attribute_values.distinct(),
        ["table_name", "entity_id", "column_name"],
        "count(*) AS variants",
        "max(value IS NULL) AS has_null",
        "min(value) AS lowest_value",
        "max(value) AS highest_value",
    ).filter("variants > 1")


def validate_matches(matches: DataFrame, tables: Tables) -> DataFrame:
    """Add dimension keys and a ``verdict`` to each match: 'published' or its first failed check.

    Dimensions are deduplicated by id first, so the joins neither drop nor duplicate matches.
    """
    duplicate_ids = build_lookup_table(
        matches, ["match_id"], "count(*) AS copies"
    ).filter("copies > 1")
    enriched = matches.join(duplicate_ids, "match_id", "left")
    for role, dimension in _MATCH_ROLES.items():
        entity = role.rpartition("_")[2]
        lookup = build_lookup_table(
            tables(dimension), [f"{entity}_id"], f"min({entity}_key)", "count(*)"
        )
        lookup = lookup.toDF(f"{role}_id", f"{role}_key", f"{role}_rows")
        enriched = enriched.join(lookup, f"{role}_id", "left")

    def any_role_count(condition: str) -> str:
        return " OR ".join(f"{role}_rows {condition}" for role in _MATCH_ROLES)

    verdict_expr = f"""CASE
        WHEN match_id IS NULL THEN 'null_id'
        WHEN copies > 1 THEN 'repeated_id'
        WHEN {any_role_count("IS NULL")} THEN 'unknown_reference'
        WHEN {any_role_count("> 1")} THEN 'ambiguous_reference'
        WHEN {in_calendar("match_date")} IS NOT TRUE THEN 'bad_date'
        WHEN match_result NOT IN {MATCH_RESULTS} THEN 'bad_result'
        WHEN home_team_score < 0 OR away_team_score < 0 THEN 'negative_score'
        ELSE 'published'
    END"""
    key_columns = [f"{role}_key" for role in _MATCH_ROLES]
    return enriched.selectExpr(
        *matches.columns, *key_columns, f"{verdict_expr} AS verdict"
    )


def clean_match_fact(validated: DataFrame) -> DataFrame:
    """Return the 'published' rows from :func:`validate_matches` in the ``fct_matches`` schema."""
    winner_expr = declared_winner_value("team_key")
    return (
        validated.filter("verdict = 'published'")
        .selectExpr(
            "*",
            f"{date_key('match_date')} AS date_key",
            f"{winner_expr} AS winner_team_key",
        )
        .selectExpr(*MATCH_FACT_COLUMNS)
    )
