"""Deltas between tables treated as multisets. ``gain`` is the change in a row's multiplicity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pitchlake.relational import aggregate, row_counts, union_all

_MAX_COPIES_PER_CHUNK = 10_000


def sum_deltas(*deltas: DataFrame) -> DataFrame:
    """Sum ``gain`` per distinct row and drop rows that net to 0. Nulls compare as equal."""
    combined_df = union_all(deltas)
    data_columns = [column for column in combined_df.columns if column != "gain"]
    return aggregate(combined_df, data_columns, "sum(gain) AS gain").filter("gain != 0")


def compute_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the row deltas that transform ``before`` into ``after``."""
    return sum_deltas(
        after.selectExpr("*", "1L AS gain"), before.selectExpr("*", "-1L AS gain")
    )


def with_copies(deltas: DataFrame) -> DataFrame:
    """Replicate each row ``gain`` times, exploding in chunks to limit array size."""
    chunks_df = deltas.selectExpr(
        "*", f"explode(sequence(gain, 1, -{_MAX_COPIES_PER_CHUNK})) AS remaining"
    )
    replicated_df = chunks_df.selectExpr(
        "*", f"explode(sequence(1, least(remaining, {_MAX_COPIES_PER_CHUNK}))) AS n"
    )
    return replicated_df.drop("gain", "remaining", "n")


def change_report(
    before: Mapping[str, DataFrame], deltas: Mapping[str, DataFrame]
) -> DataFrame:
    """Report the before, after, added and removed row counts for each table in ``before``."""
    changes = union_all(
        deltas[table].selectExpr(f"'{table}' AS table_name", "gain")
        for table in before
        if table in deltas
    )
    return aggregate(
        row_counts(before).unionByName(changes, allowMissingColumns=True),
        ["table_name"],
        "sum(row_count) AS rows_before",
        "sum(coalesce(row_count, gain)) AS rows_after",
        "sum(greatest(gain, 0)) AS rows_added",
        "sum(greatest(-gain, 0)) AS rows_removed",
    )
