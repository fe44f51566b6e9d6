"""Vectorized Smith-Waterman local alignment for batches of token sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pitchlake.llm.arrays import lengths_to_offsets, concat_ranges, segment_ids

MATCH, MISMATCH, GAP = 2, -1, -1


class Sequences(NamedTuple):
    """Non-empty, possibly overlapping slices of a shared token array."""

    tokens: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def local_alignment_scores(items: Sequences, passages: Sequences) -> np.ndarray:
    """Return the best local alignment score of each item against the passage at the same index.

    The passages are concatenated to form the columns of one scoring matrix, which is filled one row
    per item token position. Items are sorted longest first, so the active columns are always a prefix.
    """
    order = np.argsort(-items.lengths, kind="stable")
    item_lengths = items.lengths[order]
    passage_lengths = passages.lengths[order]
    offsets = lengths_to_offsets(passage_lengths)
    pair_ids = segment_ids(passage_lengths)
    passage_tokens = passages.tokens[
        concat_ranges(passages.starts[order], passage_lengths)
    ]
    item_starts = items.starts[order][pair_ids]

    # This bias lets a cumulative maximum apply gap penalties along a row without crossing pairs.
    max_item_length = item_lengths.max(initial=0)
    gap_bias = (
        -GAP * np.arange(len(passage_tokens)) + MATCH * max_item_length * pair_ids
    )
    row, best_scores = np.zeros((2, len(passage_tokens)), np.int64)
    for row_idx in range(max_item_length):
        n_active = np.count_nonzero(item_lengths > row_idx)
        width = offsets[n_active]
        prev_row = row[:width]
        diagonal = np.roll(prev_row, 1)
        diagonal[offsets[:n_active]] = 0
        is_match = passage_tokens[:width] == items.tokens[item_starts[:width] + row_idx]
        row = np.maximum(
            diagonal + np.where(is_match, MATCH, MISMATCH), prev_row + GAP
        ).clip(min=0)
        row = np.maximum.accumulate(row + gap_bias[:width]) - gap_bias[:width]
        np.maximum(best_scores[:width], row, out=best_scores[:width])

    scores = np.empty(len(order), np.int64)
    scores[order] = np.maximum.reduceat(best_scores, offsets[:-1])
    return scores
