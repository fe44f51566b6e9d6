"""Recompression: identical passages get the same interior symbols regardless of surrounding text.

Each round compresses runs of one symbol, then pairs of a *left* and a *right* symbol; see Jeż,
"Faster Fully Compressed Pattern Matching by Recompression" (2015). A symbol's name is a hash of
what it replaces, and one bit of that hash determines its side. Names are therefore consistent
across tasks without shuffling a dictionary in every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pitchlake.llm.arrays import run_start_mask, combine_hashes, runs, concat_columns

# A key spanning this many words is as unlikely to repeat by chance as any longer one.
_MIN_DISTINCTIVE_WORDS = 10
_ROUNDS = 5


class Level(NamedTuple):
    """A sequence of symbols, each with its hash, first word index and context range.

    The context is the words from ``low`` to ``high`` (inclusive). The same context always produces
    the same symbol.
    """

    name: np.ndarray
    first: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(tokens: np.ndarray) -> Iterator[Level]:
    """Yield the symbols after each round of run and pair compression, lowest level first."""
    positions = np.arange(len(tokens), dtype=np.int32)
    level = Level(tokens, positions, positions, positions)
    for round_index in range(_ROUNDS):
        level = _compress_pairs(_compress_runs(level), round_index)
        yield level


def window_anchors(tokens: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor symbol index for each window of ``width`` tokens, and each symbol's key.

    A window only considers symbols whose context it fully contains, so identical windows select the
    same anchor. Long symbols with little context are preferred because many windows can share them,
    with ties broken by the smallest key. A key combines the symbol's hash with a context checksum.
    """
    prefix_sums = np.append(np.uint64(0), np.cumsum(tokens))
    candidates = []
    for symbols, starts, low, high in recompress(tokens):
        eligible = np.flatnonzero(high - low < width)
        low = low[eligible]
        high = high[eligible]
        lengths = np.diff(starts, append=len(tokens))[eligible]
        candidates.append(
            (
                combine_hashes(
                    symbols[eligible], prefix_sums[high + 1] - prefix_sums[low]
                ),
                lengths,
                low,
                high,
            )
        )
    keys, lengths, low, high = concat_columns(candidates)
    context_sizes = high - low + 1
    penalties = (_MIN_DISTINCTIVE_WORDS - context_sizes).clip(min=0) << 7 | (
        64 + context_sizes - 3 * lengths // 2
    ).clip(0, 127)
    ranks = (
        penalties.astype(np.uint64) << 52
        | keys >> 44 << 32
        | np.arange(len(keys), dtype=np.uint64)
    )

    # A window of one or two long runs has no eligible symbol, so fall back to its checksum.
    checksums = prefix_sums[width:] - prefix_sums[:-width]
    fallback_ranks = (
        np.arange(len(keys), len(keys) + len(checksums), dtype=np.uint64) | 1 << 63
    )
    best_ranks = _min_covering_rank(
        len(tokens) + 2 * width, high + 1, low + width, ranks
    )[width:]
    anchor_indices = np.minimum(
        best_ranks[: len(fallback_ranks)], fallback_ranks
    ).astype(np.uint32)
    return anchor_indices, np.concatenate([keys, checksums])


def _compress_runs(level: Level) -> Level:
    starts, lengths = runs(run_start_mask(level.name))
    symbols = level.name[starts]
    repeated = np.flatnonzero(lengths > 1)
    symbols[repeated] = combine_hashes(
        symbols[repeated], lengths[repeated].astype(np.uint64)
    )
    return _build_level(level, symbols, starts, starts - 1, starts + lengths)


def _compress_pairs(level: Level, round_index: int) -> Level:
    is_left = level.name & np.uint64(1 << round_index) == 0
    is_pair_end = np.zeros(len(is_left) + 1, bool)
    is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(~is_pair_end[:-1])
    symbols = level.name[starts]
    pairs = np.flatnonzero(is_pair_end[1:][starts])
    symbols[pairs] = combine_hashes(symbols[pairs], level.name[starts[pairs] + 1])
    # A left symbol's context includes the next symbol; a right symbol's includes the previous one.
    context_ends = starts + is_left[starts]
    return _build_level(level, symbols, starts, context_ends - 1, context_ends)


def _build_level(
    previous: Level,
    symbols: np.ndarray,
    starts: np.ndarray,
    context_starts: np.ndarray,
    context_ends: np.ndarray,
) -> Level:
    """Build the next level. Out-of-range contexts get sentinel bounds that fit in no window."""
    sentinel = np.array([1 << 29], np.int32)
    low = np.concatenate([previous.low, -sentinel])
    high = np.concatenate([previous.high, 2 * sentinel])
    return Level(
        symbols, previous.first[starts], low[context_starts], high[context_ends]
    )


def _min_covering_rank(
    size: int, starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the minimum rank among the inclusive intervals covering each position."""
    levels = np.frexp(ends - starts + 1)[1] - 1
    sparse_table = np.full((levels.max(initial=0) + 1, size), np.iinfo(np.uint64).max)
    for block_starts in (starts, ends + 1 - (1 << levels)):
        np.minimum.at(
            sparse_table.ravel(), levels.astype(np.int64) * size + block_starts, ranks
        )
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << level - 1
        lower_row = sparse_table[level - 1]
        np.minimum(lower_row, sparse_table[level], out=lower_row)
        np.minimum(lower_row[half:], sparse_table[level, :-half], out=lower_row[half:])
    return sparse_table[0]
