"""Entry points for the entity tables, the star schema and the jobs that publish them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchlake.plans import daily, incremental, matches, staging, warehouse
from pitchlake.queries.context import (
    resolve_output_dir,
    find_warehouse,
    read_entities,
    read_star_schema,
)
from pitchlake.runtime import run_concurrently
from pitchlake.sources.inputs import InputFolder, Staging
from pitchlake.sources.store import publish

# The player marts reuse the same documents for headers, teams, players and their own rows.
_PARSE_ONCE = dict.fromkeys(
    ["bridge_player_team_season", "fct_scorers"], ("scorers", "teams")
)


def int_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct competitions from the scorers document headers."""
    return read_entities(spark, data_dir).rows("int_competitions")


def int_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct seasons from the scorers document headers."""
    return read_entities(spark, data_dir).rows("int_seasons")


def int_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct teams with their area. A team with two venues or names has two rows."""
    return read_entities(spark, data_dir).rows("int_teams")


def int_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct squad players, plus scorers who are not in any squad."""
    return read_entities(spark, data_dir).rows("int_players")


def int_player_team_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player-team memberships by season and competition, from squads and scorer lists."""
    return read_entities(spark, data_dir).rows("int_player_team_season")


def int_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches, played or not, with their UTC date and reported winner ID."""
    return read_entities(spark, data_dir).rows("int_matches")


def int_referees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referees of each match."""
    return read_entities(spark, data_dir).rows("int_referees")


def int_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches, goals, assists and penalties for each listed scorer."""
    return read_entities(spark, data_dir).rows("int_scorers")


def int_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all published standings entries with their stage and type."""
    return read_entities(spark, data_dir).rows("int_standings")


def dim_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competition dimension with surrogate keys."""
    return _table(spark, data_dir, "dim_competitions")


def dim_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season dimension with surrogate keys."""
    return _table(spark, data_dir, "dim_seasons")


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team dimension with surrogate keys."""
    return _table(spark, data_dir, "dim_teams")


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player dimension with surrogate keys."""
    return _table(spark, data_dir, "dim_players")


def bridge_player_team_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the many-to-many bridge table between players, teams, seasons and competitions."""
    return _table(spark, data_dir, "bridge_player_team_season")


def fct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match fact table, with home, away and winner as role-playing team dimensions."""
    return _table(spark, data_dir, "fct_matches")


def fct_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorer fact table, including goals plus assists per match."""
    return _table(spark, data_dir, "fct_scorers")


def fct_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings fact table, with measures as published by the source."""
    return _table(spark, data_dir, "fct_standings")


def fct_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match from both teams' perspectives, with each team's result."""
    return _table(spark, data_dir, "fct_team_matches")


def table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "fct_standings",
) -> DataFrame:
    """Fully refresh one table directly from staging, leaving the other tables unchanged."""
    warehouse.validate_table_names([table])
    df = _table(spark, data_dir, table)
    return publish(
        resolve_output_dir(spark, output_dir), warehouse.stored_name(table), df
    )


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully refresh all 19 tables without data quality checks and report their sizes."""
    read_staging = InputFolder(spark, data_dir).staged
    store = warehouse.refresh_warehouse(
        spark, read_staging, resolve_output_dir(spark, output_dir)
    )
    return warehouse.table_sizes(store)


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all 19 tables with data quality checks and report each as passed, failed or skipped."""
    read_staging = InputFolder(spark, data_dir).staged
    return warehouse.build_warehouse(
        spark, read_staging, resolve_output_dir(spark, output_dir)
    )


def daily_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new responses into bronze, upsert staging, then build and validate the warehouse."""
    inputs = InputFolder(spark, data_dir)
    return daily.run_daily(
        inputs.response_stream(), resolve_output_dir(spark, output_dir), inputs.staged
    )


def entities_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the entity tables from delivered documents and report the changes."""
    inputs = InputFolder(spark, data_dir)
    store = incremental.open_entities(
        spark, resolve_output_dir(spark, output_dir), inputs.staged
    )
    return incremental.refresh_entities(store, inputs.deliveries())


def marts_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the marts from delivered documents, correcting existing facts too."""
    inputs = InputFolder(spark, data_dir)
    store = incremental.open_marts(
        spark, resolve_output_dir(spark, output_dir), inputs.staged
    )
    return incremental.refresh_marts(store, inputs.deliveries())


def warehouse_selective_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = ("int_matches", "int_standings"),
) -> DataFrame:
    """Load delivered documents, then rebuild only ``tables`` and their downstream tables."""
    warehouse.validate_table_names(tables)
    inputs = InputFolder(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)

    def build_if_missing() -> None:
        if not find_warehouse(InputFolder(spark, output_root), warehouse.TABLES):
            warehouse.refresh_warehouse(
                spark, inputs.staged, f"{output_root}/warehouse"
            )

    def load_staging() -> Staging:
        store = staging.open_staging(spark, f"{output_root}/staging", inputs.staged)
        staging.load_deliveries(store, inputs.deliveries())
        return staging.get_staging_tables(store)

    _, read_staging = run_concurrently(spark, build_if_missing, load_staging)
    return warehouse.rebuild_tables(
        spark, read_staging, f"{output_root}/warehouse", tables
    )


def match_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered matches into a table with one row per match and report each outcome."""
    inputs = InputFolder(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    return matches.merge_matches(
        inputs.staged("matches"), inputs.deliveries(), output_root
    )


def match_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid matches to a fact table, quarantine the rest and return each verdict."""
    read_staging = InputFolder(spark, data_dir).staged
    validated_df = matches.publish_clean_matches(
        spark, read_staging, resolve_output_dir(spark, output_dir)
    )
    return validated_df.selectExpr("match_id", "competition_id", "season_id", "verdict")


def _table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_star_schema(spark, data_dir, _PARSE_ONCE.get(table, ()))(table)
