"""Prefilter a large table against any number of hashes without shuffling it.

The hashes are aggregated into a Bloom filter of bounded size, which is broadcast. There are no
false negatives, but the false positive rate is about 2% at six million hashes, so callers must
follow up with an exact match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pitchlake.relational import aggregate

# Maximum number of rows in the Bloom filter. Each row holds one 64-bit word.
MAX_WORDS = 1 << 20


def filter_by_hashes(df: DataFrame, hashes: DataFrame, *hash_exprs: str) -> DataFrame:
    """Keep rows where any of the 64-bit ``hash_exprs`` passes a Bloom filter of ``hashes``."""
    bloom_df = aggregate(
        hashes.toDF("hash"), [_word("hash")], f"bit_or({_bits('hash')})"
    )
    hash_cols = [f"_hash{i}" for i in range(len(hash_exprs))]
    probe_df = df.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in zip(hash_cols, hash_exprs))
    )
    for name in hash_cols:
        broadcast_df = broadcast(bloom_df.toDF(f"{name}_word", f"{name}_bits"))
        probe_df = probe_df.join(
            broadcast_df, expr(f"{name}_word = {_word(name)}"), "left"
        )
    might_contain = " OR ".join(
        f"({_bits(name)} & ~{name}_bits) = 0" for name in hash_cols
    )
    return probe_df.filter(might_contain).select(df.columns)


def find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return the ``hashes`` that occur more than once."""
    hash_counts = aggregate(hashes.toDF("hash"), ["hash"], "count(*) AS copies")
    return hash_counts.filter("copies > 1").select("hash")


def _word(value: str) -> str:
    return f"pmod({value}, {MAX_WORDS})"


def _bits(value: str) -> str:
    masks = (
        f"shiftleft(1L, int(shiftright({value}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    return f"({' | '.join(masks)})"
