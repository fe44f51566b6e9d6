"""Text batches stored as flat byte arrays for vectorized tokenization and hashing."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pitchlake.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    combine_hashes,
    mix64,
    concat_ranges,
    runs,
    segment_ids,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sized so that the arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# Spans up to this length use vectorized hashing, 8 bytes per step; longer ones are hashed in a loop.
_SHORT_SPAN = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NON_ASCII_PUNCTUATION = r"[^\p{L}\p{N}\p{M}\x00-\x7F]"


def byte_class(characters: str, wide: bool = False) -> bytes:
    """Build a lookup table with 1 for the ASCII ``characters`` and, if ``wide``, non-ASCII bytes."""
    return bytes(chr(byte) in characters if byte < 128 else wide for byte in range(256))


_WORD_BYTES = bytes(
    1 - is_whitespace for is_whitespace in byte_class(string.whitespace)
)
_TERM_BYTES = byte_class(string.ascii_letters + string.digits, wide=True)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``size`` bytes of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, count in zip(
            *runs(run_start_mask(np.cumsum(lengths, dtype=np.int64) // size))
        ):
            yield batch.slice(start, count)


class Texts:
    """Texts concatenated in ``data``, each followed by a separator byte. Nulls count as empty."""

    def __init__(self, column: pa.Array, separator: bytes = b"\n") -> None:
        binary_type = pa.large_binary()
        filled = column.cast(binary_type).fill_null(b"")
        terminated = pc.binary_join_element_wise(
            filled, pa.scalar(b"", binary_type), pa.scalar(separator, binary_type)
        )
        _, offsets, content = terminated.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(terminated) + 1)
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:] - 1
        size = int(self.offsets[-1])
        self._padded = np.zeros(size + 8, np.uint8)
        self.data = self._padded[:size]
        self.data[:] = np.frombuffer(content or b"", np.uint8, size)

    def __len__(self) -> int:
        return len(self.starts)

    def mask(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a :func:`byte_class` table."""
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def grams(self, width: int = 8) -> np.ndarray:
        """Return the n-gram of ``width`` bytes (at most 8) at each position as an integer."""
        grams64 = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        return grams64 if width == 8 else grams64 & _LOW_BYTE_MASKS[width]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span that depends only on its content."""
        grams64, lengths = self.grams(), ends - starts
        prefixes = grams64[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        pending_idx = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN))
        offset = 8
        while len(pending_idx):
            remaining = lengths[pending_idx] - offset
            next_bytes = (
                grams64[starts[pending_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] + next_bytes)
            pending_idx = pending_idx[remaining > 8]
            offset = offset + 8
        long_idx = np.flatnonzero(lengths > _SHORT_SPAN)
        view = memoryview(self.data)
        spans = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
        hashes[long_idx] = [
            xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans
        ]
        return hashes

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each span as an Arrow array. Spans may overlap."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        # Odd entries are the spans. Even entries are the gaps between them and are never read.
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self._padded)]
        entries = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return entries.take(np.arange(1, len(entries), 2)).cast(pa.binary())

    def without(self, remove_mask: np.ndarray) -> pa.BinaryArray:
        """Return each text without the bytes flagged in ``remove_mask``."""
        keep_mask = ~remove_mask
        keep_mask[self.ends] = False
        offsets = self.offsets - np.searchsorted(
            np.flatnonzero(~keep_mask), self.offsets
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[keep_mask])]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


class Words:
    """Byte spans of the words in a batch of texts; ``offsets`` delimits each text's words."""

    def __init__(self, texts: Texts, word_bytes: bytes = _WORD_BYTES) -> None:
        boundaries = np.flatnonzero(np.diff(texts.mask(word_bytes), prepend=False))
        self.texts = texts
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return segment_ids(counts), concat_ranges(self.offsets[:-1], counts)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the :meth:`windows` along with a hash of each window's word sequence."""
        text_idx, first_word = self.windows(width)
        hashes = self.hashes()
        count = max(len(self) - width + 1, 0)
        return (
            text_idx,
            first_word,
            combine_hashes(*(hashes[i : i + count] for i in range(width)))[first_word],
        )


def extract_terms(column: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric terms, discarding punctuation."""
    cleaned = pc.replace_substring_regex(column, _NON_ASCII_PUNCTUATION, " ")
    return Words(Texts(pc.utf8_lower(cleaned)), _TERM_BYTES)
