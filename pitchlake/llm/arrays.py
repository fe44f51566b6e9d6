"""Small vector tools for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """One hash for each ordered tuple of hashes."""
    for other in others:
        first = first * GOLDEN_RATIO_64 + other
    return mix64(first + GOLDEN_RATIO_64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first one or differs from the row before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(changed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin where ``changed`` is set."""
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = ~run_start_mask(keys[order])
    same[:-1] |= same[1:]
    found = np.empty(len(keys), bool)
    found[order] = same
    return found


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each offset and the next; 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(
        values[: offsets[-1]], offsets[filled], dtype=sums.dtype
    )
    return sums


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as ordered spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of the half-open spans."""
    borders = np.column_stack(merge_spans(starts, ends)).ravel()
    lengths = np.diff(borders, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists that hold consecutive ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_lists` with each list as its raw bytes, which are much cheaper to move."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def flatten_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The row of every element of a list column, and the elements. A null list is empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return segment_ids(lengths), column.flatten().to_numpy()


def batch_by_size(
    items: Iterable[T], size: Callable[[T], int], least: int
) -> Iterator[list[T]]:
    """Consecutive items, handed on as soon as their sizes add up to ``least``."""
    held, total = [], 0
    for item in items:
        held.append(item)
        total += size(item)
        if total >= least:
            yield held
            held, total = [], 0
    if held:
        yield held


def concat_columns(parts: Iterable[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Concatenate tuples of columns, column by column."""
    return tuple(map(np.concatenate, zip(*parts)))


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> tuple[np.ndarray, ...]:
    """Some numeric columns of an Arrow batch."""
    return tuple(batch.column(name).to_numpy(zero_copy_only=False) for name in names)


def range_min(values: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """The minimum of ``values[first : last + 1]`` for each pair, through a sparse table."""
    levels = np.frexp(lasts - firsts + 1)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        count = len(values) - (1 << level) + 1
        below = table[level - 1]
        np.minimum(below[:count], below[half : half + count], out=table[level, :count])
    flat = table.ravel()
    row = levels.astype(np.int64) * len(values)
    return np.minimum(flat[row + firsts], flat[row + lasts - (1 << levels) + 1])
