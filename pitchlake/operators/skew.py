"""Window functions and lookups that stay parallel on skewed keys.

A standard window processes each partition in a single task. These functions split each window
partition into slices by sort key range (a day, a range of ids), compute within each slice, and
combine the results using one summary row per slice. The output is identical to a standard window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pitchlake.relational import aggregate, join_nulls_equal, with_shuffle_reuse

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def build_lookup_table(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Aggregate ``df`` into a lookup table for a potentially skewed join.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregate on the join key does not. Grouping by a struct of the key keeps that shuffle.
    """
    grouped_df = aggregate(df, [f"struct({', '.join(by)}) AS _key"], *agg_exprs)
    return grouped_df.selectExpr("_key.*", "* EXCEPT (_key)")


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    slice_by: str | None,
    order: Mapping[str, str],
    name: str,
) -> DataFrame:
    """Add the column ``name`` with each row's rank in its partition, equivalent to SQL ``rank()``.

    ``order`` maps columns to sort directions, such as ``DESC``. Ties are counted before the shuffle
    and ranked once, so low-cardinality columns, such as points, need no ``slice_by``. Otherwise,
    ``slice_by`` is an expression over those columns that is non-decreasing in the sort order.
    ``slice_by`` values and the ``by`` columns must not be null.
    """
    outer_window, inner_window = _window_specs(
        by, ", ".join(f"{column} {direction}" for column, direction in order.items())
    )
    tie_counts = aggregate(
        df, [*by, *order], "count(*) AS _rows", f"{slice_by or 0} AS _slice"
    )
    rank_expr = f"1 + {_preceding_count_expr(inner_window)}"
    if slice_by:
        tie_counts = with_shuffle_reuse(tie_counts)
        offsets = aggregate(
            tie_counts, [*by, "_slice"], "sum(_rows) AS _rows"
        ).selectExpr(*by, "_slice", f"{_preceding_count_expr(outer_window)} AS _offset")
        tie_counts = tie_counts.join(offsets, [*by, "_slice"])
        rank_expr = f"{rank_expr} + _offset"
    ranks = tie_counts.selectExpr(*by, *order, f"{rank_expr} AS {name}")
    return join_nulls_equal(df, ranks, [*by, *order], "left")


def with_lag_lead(
    df: DataFrame, by: Sequence[str], slice_by: str, item: Sequence[str]
) -> DataFrame:
    """Add ``position``, ``previous`` and ``next`` per partition, ordered by the ``item`` columns.

    ``position`` is the 1-based row number. ``previous`` and ``next`` are structs of the adjacent
    rows' ``item`` columns, null at partition boundaries. ``slice_by`` must be non-decreasing in the
    sort order. ``slice_by`` values and the ``by`` columns must not be null.
    """
    order = ", ".join(item)
    item_struct = f"struct({order})"
    sliced_df = df.selectExpr("*", f"{slice_by} AS _slice")
    outer_window, inner_window = _window_specs(by, order)
    slice_boundaries = aggregate(
        sliced_df,
        [*by, "_slice"],
        "count(*) AS _rows",
        f"min({item_struct}) AS _first",
        f"max({item_struct}) AS _last",
    ).selectExpr(
        *by,
        "_slice",
        f"{_preceding_count_expr(outer_window)} AS _offset",
        f"lag(_last) OVER ({outer_window}) AS _before",
        f"lead(_first) OVER ({outer_window}) AS _after",
    )
    return sliced_df.join(slice_boundaries, [*by, "_slice"]).selectExpr(
        *df.columns,
        f"_offset + row_number() OVER ({inner_window}) AS position",
        f"coalesce(lag({item_struct}) OVER ({inner_window}), _before) AS previous",
        f"coalesce(lead({item_struct}) OVER ({inner_window}), _after) AS next",
    )


def _window_specs(by: Sequence[str], order: str) -> tuple[str, str]:
    """Return the outer (across slices) and inner (within a slice) window specifications."""
    keys = ", ".join(by)
    return (
        f"PARTITION BY {keys} ORDER BY _slice",
        f"PARTITION BY {keys}, _slice ORDER BY {order}",
    )


def _preceding_count_expr(window: str) -> str:
    return f"coalesce(sum(_rows) OVER ({window} {PRECEDING_ROWS_FRAME}), 0)"
