"""Mix sources to target weights by Pareto order sampling, with Spark expressions only.

See Rosén, "On sampling with probability proportional to size" (1997).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pitchlake.llm.dataflow import deduplicate_by_key, store
from pitchlake.llm.texts import WORD_PATTERN
from pitchlake.relational import aggregate

# Number of Pareto rank slices per source. Only the slice containing the cutoff has to be sorted.
SLICES = 4096


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (word count, 0 for null text)."""
    size = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
    return store(
        deduplicate_by_key(docs).select(
            "doc_id", "source", size.cast("long").alias("size")
        )
    ).rows


def cyclic_weights(df: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sorted_sources = (
        df.select("source").distinct().orderBy(col("source").asc_nulls_last())
    )
    partitioned = store(sorted_sources.withColumn("part", spark_partition_id())).rows
    partition_counts = aggregate(partitioned, ["part"], "count(*) AS sources")
    offsets = partition_counts.select(
        "part", _exclusive_cumsum("sources", Window.orderBy("part")).alias("offset")
    )
    partition_window = Window.partitionBy("part").orderBy(
        col("source").asc_nulls_last()
    )
    cycle_index = (col("offset") + row_number().over(partition_window) - 1) % len(cycle)
    weight = lit([float(value) for value in cycle])[cycle_index.cast("int")]
    return partitioned.join(offsets, "part").select("source", weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute ``source_size`` and the ``target`` word count for each ``source``.

    A budget of ``total_share`` times the total word count is allocated by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed until no target
    exceeds its cap. Sources without a positive weight get a target of 0. Weights of duplicate
    source entries are summed.
    """
    weight_rows = weights.selectExpr(
        "source", "0L AS size", "greatest(double(weight), 0) AS weight"
    )
    combined = weight_rows.unionByName(
        sizes.selectExpr("source", "size", "0D AS weight")
    )
    sources = store(
        aggregate(
            combined, ["source"], "sum(size) AS source_size", "sum(weight) AS weight"
        )
    ).rows
    weight = col("weight")
    cap = col("source_size") * max_copies

    # Increase the scale (words per unit of weight) until no additional source reaches its cap.
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            target = least(weight * scale, cap).alias("target")
            return sources.select("source", "source_size", target)
        scale = next_scale


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of ``copies`` in the mix and their word count, ``taken``.

    Every document first gets ``floor(target / source_size)`` copies. A sample of documents gets one
    extra copy to fill the remainder of the target. Inclusion probability is proportional to
    ``preference``, which defaults to the logarithm of the size and so mildly favours whole articles
    over fragments. Documents are ranked by their random odds divided by their inclusion odds. The
    sample size is fixed in words: it is the prefix of the ranking that comes closest to the target,
    so a source misses its target by at most half a document.

    Random draws are hashes of ``doc_id`` and ``seed``, with ties broken by the smaller id, so the
    result is deterministic across reruns and task retries. Null is treated as a regular source.
    Documents without words get no copies.
    """
    preference = log1p("size") if preference is None else greatest(preference, lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("key")
    docs = sizes.select(
        "doc_id", "source", "size", join_key, preference.cast("double").alias("liking")
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0))
    quotas = source_targets(sizes, weights, total_share, max_copies).select(
        join_key,
        "source_size",
        "target",
        floor(rate).alias("whole"),
        greatest(col("target") - floor(rate) * col("source_size"), lit(0)).alias(
            "rest"
        ),
    )
    weighted_sizes = aggregate(
        docs, ["key"], "sum(CAST(liking * size AS decimal(38, 9))) AS mass"
    )
    ranked = _add_pareto_rank(
        docs.join(store(quotas.join(weighted_sizes, "key")).lookup(), "key"), seed
    )

    is_sampled = col("stop").isNull() | (col("place") < col("stop"))
    copies = when(col("size") > 0, col("whole") + is_sampled.cast("long")).otherwise(0)
    return ranked.join(
        store(_find_sample_cutoffs(ranked)).lookup(), "key", "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan``, appending a 1-based copy number."""
    docs = deduplicate_by_key(docs)
    copy_counts = store(plan.filter("copies > 0").select("doc_id", "copies")).lookup()
    column_name = "copy"
    while column_name in (column.lower() for column in docs.columns):
        column_name += "_"
    copy_number = explode(sequence(lit(1), copy_counts["copies"])).alias(column_name)
    return docs.join(copy_counts, docs["doc_id"] == copy_counts["doc_id"]).select(
        docs["*"], copy_number
    )


def _add_pareto_rank(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's Pareto sort key, ``place``, and the ``slice`` that contains it."""
    draw = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / (1 << 52)
    expected_copies = try_divide(
        col("rest") * col("liking"), col("mass").cast("double")
    )
    inclusion_prob = least(coalesce(expected_copies, lit(0)), lit(1))
    # Map the odds ratio q to q / (1 + q), which preserves the order and lies between 0 and 1.
    numerator = draw * (1 - inclusion_prob)
    ratio = numerator / (numerator + inclusion_prob * (1 - draw))
    sort_key = struct(ratio.alias("ratio"), "doc_id")
    return docs.withColumns({"place": sort_key, "slice": floor(ratio * SLICES)})


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return each source's ``stop``, the exclusive upper bound on ``place`` for its sample."""
    ranked = ranked.filter("size > 0")
    slices = aggregate(
        ranked, ["key", "slice", "rest"], "sum(size) AS words"
    ).withColumn(
        "before", _exclusive_cumsum("words", Window.partitionBy("key").orderBy("slice"))
    )
    cutoff_slices = slices.filter("before <= rest AND rest < before + words").drop(
        "rest", "words"
    )
    cutoff_docs = ranked.join(store(cutoff_slices).lookup(), ["key", "slice"])
    words_before = col("before") + _exclusive_cumsum(
        "size", Window.partitionBy("key").orderBy("place")
    )
    flagged = cutoff_docs.withColumn(
        "too_far", words_before + col("size") / 2 >= col("rest")
    )
    next_slice_start = (
        f"struct((min(slice) + 1) / {SLICES} AS ratio, {-(1 << 63)}L AS doc_id)"
    )
    cutoff_expr = (
        f"coalesce(min(place) FILTER (WHERE too_far), {next_slice_start}) AS stop"
    )
    return aggregate(flagged, ["key"], cutoff_expr)


def _exclusive_cumsum(column: str, window: Window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )
