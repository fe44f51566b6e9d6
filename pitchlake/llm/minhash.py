"""Compute shingle sets and one-permutation MinHash signatures for batches of texts.

See Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from pitchlake.llm.arrays import (
    run_start_mask,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from pitchlake.llm.texts import Words

PARITY_WORDS = 16

_EMPTY_BIN = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text, concatenated into one array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(words: Words, shingle_size: int) -> ShingleSets:
        """Build the shingle set of each text.

        A text shorter than ``shingle_size`` words has one shingle, or none if it has no words.
        """
        text_ids = segment_ids(words.counts)
        # Zero-pad each text so that a short text still fills one shingle.
        positions = np.arange(len(words)) + text_ids * (shingle_size - 1)
        padded = np.zeros(
            len(words) + len(words.counts) * (shingle_size - 1), np.uint64
        )
        padded[positions] = words.hashes()
        counts = np.maximum(
            words.counts - shingle_size + 1, np.minimum(words.counts, 1)
        )
        starts = positions[
            np.arange(len(words)) < (words.offsets[:-1] + counts)[text_ids]
        ]
        num_windows = max(len(padded) - shingle_size + 1, 0)
        hashes = combine_hashes(
            *(padded[i : i + num_windows] for i in range(shingle_size))
        )[starts]

        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes, segment_ids(counts))
        return ShingleSets(hashes[distinct_mask], segment_sums(distinct_mask, offsets))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have identical digests."""
        offsets = lengths_to_offsets(self.sizes).tolist()
        return [
            xxhash.xxh3_128_digest(self.hashes[a:b])
            for a, b in zip(offsets, offsets[1:])
        ]

    def signatures(self, num_bins: int) -> np.ndarray:
        """Return the minimum hash per bin, filling empty bins from the first non-empty bin probed.

        Each bin has its own random probe order, shared by all sets, so the probability that two
        sets match in a bin equals their Jaccard similarity.
        """
        min_hashes = np.full(len(self.sizes) * num_bins, _EMPTY_BIN)
        bin_ids = ((self.hashes >> 32) * num_bins >> 32).astype(np.int64)
        np.minimum.at(
            min_hashes, segment_ids(self.sizes) * num_bins + bin_ids, self.hashes
        )

        random_keys = mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64))
        probes = np.argsort(random_keys.reshape(num_bins, num_bins), axis=0)
        dense = min_hashes.copy()
        empty_bins = np.flatnonzero(
            (min_hashes == _EMPTY_BIN) & np.repeat(self.sizes > 0, num_bins)
        )
        for probe in probes - np.arange(num_bins):
            fill_values = dense[empty_bins] = min_hashes[
                empty_bins + probe[empty_bins % num_bins]
            ]
            empty_bins = empty_bins[fill_values == _EMPTY_BIN]
        return dense.reshape(-1, num_bins)

    def buckets(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Return each set's LSH bucket hashes, one per band of ``rows_per_band`` bins."""
        banded = self.signatures(num_bands * rows_per_band).reshape(
            -1, rows_per_band, num_bands
        )
        return combine_hashes(
            np.arange(num_bands, dtype=np.uint64), *banded.transpose(1, 0, 2)
        )

    def parities(self) -> np.ndarray:
        """Return a parity bitmap for each set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
        difference.
        """
        bitmaps = np.zeros(len(self.sizes) * PARITY_WORDS, np.uint64)
        word_indices = ((self.hashes >> 6) % PARITY_WORDS).astype(np.int64)
        positions = segment_ids(self.sizes) * PARITY_WORDS + word_indices
        np.bitwise_xor.at(bitmaps, positions, np.uint64(1) << (self.hashes & 63))
        return bitmaps.reshape(-1, PARITY_WORDS)
