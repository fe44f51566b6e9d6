"""Look up human-readable labels for the ids in a report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.operators.entities import ENTITY_COLUMNS, ENTITY_IDS, Entities

# The grouping key and display columns for a competition season, used by most reports.
COMPETITION_SEASON_KEY = ("competition_id", "season_id")
COMPETITION_SEASON_LABELS = ("competition_code", "season_year")


def with_labels(df: DataFrame, entities: Entities, *labels: str) -> DataFrame:
    """Left join competition, season, team or player attributes onto ``df`` by id.

    Conflicting attributes resolve to their minimum non-null value, so the join never fans out.
    Unmatched ids get null. Call this after aggregating, when the row count is small.
    """
    for table, id_column in ENTITY_IDS.items():
        label_columns = [label for label in labels if label in ENTITY_COLUMNS[table]]
        if label_columns:
            df = df.join(entities.labels(table, *label_columns), id_column, "left")
    return df


def with_season_year(df: DataFrame, entities: Entities) -> DataFrame:
    """Add ``season_year`` and drop rows where it is null.

    Season ids are specific to a competition, so comparisons across competitions need the year.
    """
    return with_labels(df, entities, "season_year").filter("season_year IS NOT NULL")
