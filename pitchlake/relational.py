"""Relational DataFrame helpers. Keys and measures are Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def aggregate(rows: DataFrame, by: Sequence[str], *measures: str) -> DataFrame:
    """Group ``rows`` by the ``by`` expressions and compute ``measures``."""
    return rows.groupBy(*map(expr, by)).agg(*map(expr, measures))


def get_latest_records(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values in each group. Nulls sort lowest.

    Partial aggregation runs before the shuffle, so even a hot key with many versions shuffles
    only one row per task.
    """
    value_columns = [column for column in rows.columns if column not in by]
    latest_expr = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS _winner"
    columns = [
        column if column in by else f"_winner.{column}" for column in rows.columns
    ]
    return aggregate(rows, by, latest_expr).selectExpr(*columns)


def top_ranked(
    rows: DataFrame, by: Sequence[str], order: str, k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows per group, including ties, with the rank in ``rank_column``.

    Spark applies the limit in every task before the shuffle, which avoids sorting entire groups.
    """
    rank_expr = (
        f"rank() OVER (PARTITION BY {', '.join(by)} ORDER BY {order}) AS {rank_column}"
    )
    return rows.selectExpr("*", rank_expr).where(f"{rank_column} <= {k:d}")


def join_nulls_equal(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join using the join keys in ``on``."""
    key_aliases = {column: f"_right_{column}" for column in on}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in key_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def with_shuffle_reuse(aggregated_df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that branches of a plan share one shuffle. Rows are unchanged.

    Spark reuses a shuffle only between identical subplans, but predicate pushdown and column
    pruning make each branch differ. The generator added here blocks both optimizations.
    """
    return aggregated_df.selectExpr("inline(array(struct(*)))")


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. ``fill`` sets missing columns to null."""
    first, *rest = dfs
    if not rest:
        return first
    # Build a balanced tree so that Spark does not reanalyse a growing plan for every DataFrame.
    middle = len(rest) // 2
    left = union_all([first, *rest[:middle]], fill)
    right = union_all(rest[middle:], fill)
    return left.unionByName(right, allowMissingColumns=fill)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition local relation from a small number of Python tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def explode_flags(
    rows: DataFrame, flags: Mapping[str, str], label_column: str
) -> DataFrame:
    """Emit each row once per true condition in ``flags``, with its label in ``label_column``."""
    labels = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in flags.items()
    )
    flagged_df = rows.selectExpr(
        "*", f"stack({len(flags)}, {labels}) AS {label_column}"
    )
    return flagged_df.where(f"{label_column} IS NOT NULL")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``table_name`` and ``row_count`` for all tables, even empty ones, in one stage."""
    unit_counts_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", "1L AS row_count")
        for name, df in tables.items()
    )
    zero_counts_df = literal_rows(
        unit_counts_df.sparkSession,
        [(name, 0) for name in tables],
        "table_name string, row_count bigint",
    )
    return aggregate(
        unit_counts_df.unionByName(zero_counts_df),
        ["table_name"],
        "sum(row_count) AS row_count",
    )
