"""Build a shard's suffix array and longest common prefix (LCP) array by external induced sorting.

Implements Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013),
vectorized over blocks of tuples.

A suffix is *L-type* if it is greater than the next one, and *S-type* otherwise. A *seed* (LMS
suffix) is an S-type suffix that directly follows an L-type one. Once the seeds are sorted, an
ascending sweep over the alphabet induces the order of all L-type suffixes, and a descending sweep
that of all S-type suffixes. Starting from unsorted seeds, the same two sweeps sort the *segments*
(LMS substrings) between seeds. Naming each segment by its rank gives a reduced text of at most half
the length, whose suffix array is computed recursively and gives the order of the seeds.

To avoid random access to the text, each suffix is queued as a tuple of:

- ``segment``: the symbols from the previous seed to the next, ``left`` of which precede the suffix;
- ``origin``: the start position of that segment;
- ``run``: the run length of the suffix's first symbol;
- ``lcp``: the LCP length with the previous suffix in its queue.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pitchlake.llm.arrays import (
    run_start_mask,
    to_numpy_columns,
    range_min,
    concat_ranges,
    runs,
    segment_ids,
    to_binaries,
)
from pitchlake.llm.external import (
    PriorityQueue,
    SpillStore,
    SpillBuffer,
    lookup_rows,
    sort_by,
    stable_argsort,
)

# Run length assigned to a segment's last symbol while sorting segments, so that two segments have
# an LCP of at least this length if and only if they are equal.
INFINITE_LENGTH = 1 << 60

# Alphabet of the top-level text: the sentinel 0, and every byte value shifted up by 1.
_BYTE_ALPHABET_SIZE = 257


def suffix_array(
    store: SpillStore, chunks: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield the suffix array of the concatenated byte arrays in batches.

    Each row holds a suffix's ``position`` and ``lcp``, its LCP in bytes with the previous suffix.
    """
    symbols = (
        pa.record_batch({"symbol": chunk.astype(np.int16) + 1}) for chunk in chunks
    )
    text = SpillBuffer(store, symbols)
    if size := text.offsets()[-1]:
        cum_counts = np.cumsum(
            sum(
                np.bincount(block["symbol"], minlength=_BYTE_ALPHABET_SIZE)
                for block in text
            )
        )
        pivots = np.searchsorted(
            cum_counts, np.arange(store.block_rows, size, store.block_rows)
        )
        yield from _sort_suffixes(text, _Alphabet.cut_at(pivots, _BYTE_ALPHABET_SIZE))


class _Alphabet(NamedTuple):
    """Range-partitioned alphabet. Each range has one symbol or at most one block of suffixes."""

    borders: np.ndarray
    mirrored: bool = False

    @staticmethod
    def cut_at(pivots: np.ndarray, size: int) -> _Alphabet:
        return _Alphabet(np.unique(np.concatenate([[0, size], pivots, pivots + 1])))

    def mirror(self) -> _Alphabet:
        """Return the reversed alphabet, so a descending sweep can run as an ascending one."""
        return _Alphabet(self.borders[-1] - self.borders[::-1], True)

    def kind(self) -> np.dtype:
        """Return the smallest signed dtype that can store the symbols in tuples."""
        return np.min_scalar_type(-1 - self.borders[-1])

    def range_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, symbols, "right") - 1

    def is_single(self, range_id: int) -> bool:
        return self.borders[range_id + 1] - self.borders[range_id] == 1

    def read(self, tuples: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the tuples' concatenated symbols and the start offset of each suffix in them."""
        segments, dtype = tuples["segment"], self.kind()
        _, offsets, data = segments.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(tuples) + 1, 4 * segments.offset)
        symbols = np.frombuffer(data, dtype, offsets[-1] // dtype.itemsize)
        starts = offsets[:-1] // dtype.itemsize + tuples["left"].to_numpy()
        return (
            int(self.borders[-1]) - 1 - symbols if self.mirrored else symbols
        ), starts


class _Suffixes(NamedTuple):
    """Batch of suffixes, each starting ``depth`` symbols before that of ``tuples[source]``."""

    tuples: pa.RecordBatch
    source: np.ndarray
    depth: np.ndarray
    run: np.ndarray
    lcp: np.ndarray
    induced: np.ndarray

    def as_tuples(
        self, indices: np.ndarray, back: int = 0, **overrides: np.ndarray
    ) -> pa.RecordBatch:
        """Build tuples for the suffixes starting ``back`` symbols before those at ``indices``."""
        source = self.source[indices]
        origin, left = to_numpy_columns(self.tuples, "origin", "left")
        return pa.record_batch(
            {
                "segment": self.tuples["segment"].take(source),
                "origin": origin[source],
                "left": left[source] - self.depth[indices] - back,
                "run": self.run[indices],
                **overrides,
            }
        )


class _LcpTracker:
    """Tracks the LCP between consecutive suffixes in each bucket as sorted suffixes are added."""

    def __init__(self, num_buckets: int) -> None:
        self._since_last = np.zeros(num_buckets, np.int64)

    def deal(
        self, lcp: np.ndarray, indices: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each suffix at ``indices`` with the previous suffix in its bucket.

        ``lcp`` must continue the sorted order from the previous call, and ``indices`` must be
        ascending within each run of ``buckets``.
        """
        bucket_lcp = np.empty(len(indices), np.int64)
        running_min = np.minimum(self._since_last, lcp.min())
        # Range minima between a bucket's rows give their LCPs; the trailing minimum carries over.
        padded = np.append(lcp, 2 * INFINITE_LENGTH)
        for start, count in zip(*runs(run_start_mask(buckets))):
            minima = np.minimum.reduceat(
                padded, np.append(0, indices[start : start + count] + 1)
            )
            minima[0] = min(minima[0], self._since_last[buckets[start]])
            bucket_lcp[start : start + count], running_min[buckets[start]] = (
                minima[:-1],
                minima[-1],
            )
        self._since_last = running_min
        return bucket_lcp


def _sort_suffixes(text: SpillBuffer, alphabet: _Alphabet) -> Iterator[pa.RecordBatch]:
    """Build the suffix array of a text of positive symbols with an implicit trailing sentinel 0."""
    store = text.space
    l_suffixes = SpillBuffer(store)
    s_suffixes = SpillBuffer(store)
    seeds = _sort_seeds(
        SpillBuffer(store, _extract_seeds(text, alphabet.kind())), alphabet
    )
    _induce(store, seeds, alphabet, l_suffixes, s_suffixes)

    queue = PriorityQueue(store)
    for batch in chain(l_suffixes, _read_reversed(s_suffixes)):
        queue.push(batch, alphabet.range_of(batch["symbol"].to_numpy()))
    return _merged(queue, alphabet)


def _extract_seeds(text: SpillBuffer, dtype: np.dtype) -> Iterator[pa.RecordBatch]:
    """Yield the seed tuples in text order, ending with the sentinel's."""
    blocks = (block["symbol"].to_numpy() for block in text)
    tail, origin = np.zeros(0, dtype), 0
    for block in chain(blocks, [np.array([0, 1])]):
        symbols = np.concatenate([tail, block], dtype=dtype)
        starts, lengths = runs(run_start_mask(symbols))
        is_s_type = np.diff(symbols[starts]) > 0
        seed_runs = np.flatnonzero(~is_s_type[:-1] & is_s_type[1:]) + 1
        boundaries = np.concatenate([[0], starts[seed_runs]])
        left = np.diff(boundaries)
        segments = to_binaries(
            symbols[concat_ranges(boundaries[:-1], left + 1)], left + 1
        )
        columns = [segments, origin + boundaries[:-1], left, lengths[seed_runs]]
        yield pa.record_batch(columns, ["segment", "origin", "left", "run"])
        tail = symbols[boundaries[-1] :]
        origin = origin + boundaries[-1]


def _sort_seeds(seeds: SpillBuffer, alphabet: _Alphabet) -> Iterator[pa.RecordBatch]:
    """Yield the seed tuples in suffix order, with their ``lcp``."""
    store = seeds.space
    num_segments = seeds.offsets()[-1] - 1
    yield _with_columns(next(reversed(seeds)).slice(0, 1), lcp=np.zeros(1, np.int64))
    if not num_segments:
        return

    segments = SpillBuffer(
        store,
        _name_segments(
            _read_reversed(_induce(store, _init_unsorted_seeds(seeds), alphabet))
        ),
    )
    segment_lcps = SpillBuffer(
        store,
        (
            b.filter(b["lcp"].to_numpy() < INFINITE_LENGTH).select(["lcp"])
            for b in segments
        ),
    )
    reduced_text = SpillBuffer(
        store, sort_by(store, (b.drop_columns("lcp") for b in segments), "position")
    )
    num_distinct = segment_lcps.offsets()[-1]
    if num_distinct == num_segments:
        order = SpillBuffer(
            store, (_with_columns(b, lcp=np.zeros(len(b), np.int64)) for b in segments)
        )
    else:
        pivots = np.array([block["symbol"][0].as_py() for block in segments])[1:]
        del segments
        order = SpillBuffer(
            store,
            _sort_suffixes(reduced_text, _Alphabet.cut_at(pivots, num_distinct + 1)),
        )

    # The LCP of two seeds spans their matching segments plus the LCP of the first mismatched pair.
    mismatches = SpillBuffer(store)
    for pairs in lookup_rows(
        SpillBuffer(store, _segment_extents(seeds, reduced_text)),
        _build_mismatch_requests(order),
    ):
        prev = pairs.slice(0, len(pairs) // 2)
        curr = pairs.slice(len(pairs) // 2)
        mismatches.append(
            _with_columns(
                curr, first=prev["symbol"], last=curr["symbol"].to_numpy() - 1
            )
        )
    tuples = lookup_rows(
        seeds, (pa.record_batch({"row": block["position"]}) for block in order)
    )
    for batch, mismatch, segment_lcp in zip(
        tuples, mismatches, _range_minima(segment_lcps, mismatches)
    ):
        start, extent = to_numpy_columns(mismatch, "start", "extent")
        matched_length = start - np.add(*to_numpy_columns(batch, "origin", "left"))
        yield _with_columns(batch, lcp=matched_length + np.minimum(segment_lcp, extent))


def _init_unsorted_seeds(seeds: SpillBuffer) -> Iterator[pa.RecordBatch]:
    """Yield seeds with infinite ``run`` and ``lcp`` and the previous seed's index as ``origin``."""
    for offset, batch in zip(seeds.offsets(), seeds):
        infinite = np.full(len(batch), INFINITE_LENGTH)
        yield _with_columns(
            batch, origin=offset - 1 + np.arange(len(batch)), run=infinite, lcp=infinite
        )


def _name_segments(segments: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each sorted segment by its dense rank, starting at 1."""
    last_rank = 0
    for batch in segments:
        origin, lcp = to_numpy_columns(batch, "origin", "lcp")
        ranks = last_rank + np.cumsum(lcp < INFINITE_LENGTH)
        last_rank = ranks[-1]
        yield pa.record_batch({"position": origin, "symbol": ranks, "lcp": lcp})


def _segment_extents(
    seeds: SpillBuffer, reduced_text: SpillBuffer
) -> Iterator[pa.RecordBatch]:
    """Yield the rank, ``start`` and ``extent`` of the segment following each seed.

    ``extent`` is the length from the segment's start to the end of its last symbol's run.
    """
    requests = (
        pa.record_batch({"row": block["position"].to_numpy() + 1})
        for block in reduced_text
    )
    for block, next_seeds in zip(reduced_text, lookup_rows(seeds, requests)):
        extent = np.add(*to_numpy_columns(next_seeds, "left", "run"))
        yield _with_columns(
            block.select(["symbol"]), start=next_seeds["origin"], extent=extent
        )
    yield pa.record_batch({"symbol": [0], "start": [0], "extent": [0]})


def _build_mismatch_requests(order: SpillBuffer) -> Iterator[pa.RecordBatch]:
    """Yield lookup requests for the first mismatch between each suffix and its predecessor.

    Each batch lists the positions in the predecessors, then those in the suffixes themselves.
    """
    last_position = order.offsets()[-1]
    for block in order:
        position, lcp = to_numpy_columns(block, "position", "lcp")
        prev_position = np.append(last_position, position[:-1])
        last_position = position[-1]
        yield pa.record_batch(
            {"row": np.concatenate([prev_position + lcp, position + lcp])}
        )


def _range_minima(values: SpillBuffer, queries: SpillBuffer) -> Iterator[np.ndarray]:
    """For each query batch, yield the minimum ``lcp`` over rows ``first`` through ``last``."""

    def query_block(
        block: pa.RecordBatch, offset: int, requests: pa.RecordBatch
    ) -> pa.RecordBatch:
        ends = (
            np.clip(end - offset, 0, len(block) - 1)
            for end in to_numpy_columns(requests, *bound_cols)
        )
        return pa.record_batch({"lcp": range_min(block["lcp"].to_numpy(), *ends)})

    bound_cols = ["first", "last"]
    offsets = values.offsets()
    block_minima = np.array([block["lcp"].to_numpy().min() for block in values])
    endpoint_requests = (
        pa.concat_batches(
            [
                _with_columns(batch.select(bound_cols), row=batch[end])
                for end in bound_cols
            ]
        )
        for batch in queries
    )
    for batch, results in zip(
        queries, lookup_rows(values, endpoint_requests, query_block)
    ):
        minima = results["lcp"].to_numpy().reshape(2, -1).min(axis=0)
        low, high = (
            np.searchsorted(offsets, to_numpy_columns(batch, *bound_cols), "right") - 1
        )
        has_interior = high - low > 1
        minima[has_interior] = np.minimum(
            minima[has_interior],
            range_min(block_minima, low[has_interior] + 1, high[has_interior] - 1),
        )
        yield minima


def _induce(
    store: SpillStore,
    seeds: Iterable[pa.RecordBatch],
    alphabet: _Alphabet,
    l_suffixes: SpillBuffer | None = None,
    s_suffixes: SpillBuffer | None = None,
) -> SpillBuffer:
    """Run the L-type and S-type sweeps, and return the re-induced seeds in descending order."""
    leftmost_l_suffixes = _read_reversed(_sweep(store, seeds, alphabet, l_suffixes))
    return _sweep(store, leftmost_l_suffixes, alphabet.mirror(), s_suffixes)


def _sweep(
    store: SpillStore,
    initial_tuples: Iterable[pa.RecordBatch],
    alphabet: _Alphabet,
    output: SpillBuffer | None,
) -> SpillBuffer:
    """Induce the L-type suffixes (S-type if mirrored) preceding the sorted ``initial_tuples``.

    Append them to ``output`` in order, and return the tuples at which the suffix type changes.
    """
    queue = PriorityQueue(store)
    for batch in store.blocks(initial_tuples):
        symbols, starts = alphabet.read(batch)
        initial_batch = _with_columns(batch, induced=np.zeros(len(batch), bool))
        queue.push(initial_batch, _priority(alphabet, symbols[starts], late=True))

    boundaries = SpillBuffer(store)
    boundary_tracker = _LcpTracker(1)
    queue_tracker = _LcpTracker(2 * len(alphabet.borders))
    for suffixes in _drain_sorted(queue, alphabet):
        symbols, starts = alphabet.read(suffixes.tuples)
        origin, left = (
            column[suffixes.source]
            for column in to_numpy_columns(suffixes.tuples, "origin", "left")
        )
        offsets = starts[suffixes.source] - suffixes.depth
        left = left - suffixes.depth
        symbol = symbols[offsets]
        prev_symbol = symbols[offsets - 1]
        can_induce = (left > 0) & (prev_symbol >= symbol)

        indices = np.flatnonzero(can_induce)
        priorities = _priority(alphabet, prev_symbol[indices], late=False)
        order = stable_argsort(priorities)
        indices = indices[order]
        priorities = priorities[order]
        run = np.where(
            prev_symbol[indices] == symbol[indices], suffixes.run[indices] + 1, 1
        )
        lcp = queue_tracker.deal(suffixes.lcp, indices, priorities) + 1
        induced = np.ones(len(indices), bool)
        queue.push(
            suffixes.as_tuples(indices, back=1, run=run, lcp=lcp, induced=induced),
            priorities,
        )

        # The start of the text is neither a leftmost L-type suffix nor a seed.
        indices = np.flatnonzero(
            ~can_induce & (origin >= 0 if alphabet.mirrored else left > 0)
        )
        boundaries.append(
            suffixes.as_tuples(
                indices, lcp=boundary_tracker.deal(suffixes.lcp, indices, indices * 0)
            )
        )
        if output is not None:
            symbol = alphabet.borders[-1] - 1 - symbol if alphabet.mirrored else symbol
            columns = [
                symbol.astype(np.int64),
                origin + left,
                suffixes.run,
                suffixes.lcp,
            ]
            output_batch = pa.record_batch(
                columns, ["symbol", "position", "run", "lcp"]
            )
            output.append(output_batch.filter(suffixes.induced))
    return boundaries


def _priority(alphabet: _Alphabet, symbols: np.ndarray, late: bool) -> np.ndarray:
    """Map symbols to queue priorities, reserving two per range.

    Only single-symbol ranges use the second, so that their initial tuples are dequeued last.
    """
    range_id = alphabet.range_of(symbols)
    return 2 * range_id + late * (np.diff(alphabet.borders) == 1)[range_id]


def _drain_sorted(queue: PriorityQueue, alphabet: _Alphabet) -> Iterator[_Suffixes]:
    """Drain the queue in sorted order while the caller pushes newly induced suffixes."""
    last_range, last_run = -1, 0
    for priority, blocks in queue.drain():
        range_id = priority // 2
        if not alphabet.is_single(range_id):
            yield _sort_range(pa.concat_batches(list(blocks)), alphabet)
            continue
        # A single-symbol range is already sorted, so it can be streamed regardless of size.
        for block_index, tuples in enumerate(blocks):
            run, lcp, induced = to_numpy_columns(tuples, "run", "lcp", "induced")
            if not block_index:
                lcp = np.append(
                    min(last_run, run[0]) if range_id == last_range else 0, lcp[1:]
                )
            last_range, last_run = range_id, run[-1]
            yield _Suffixes(
                tuples, np.arange(len(run)), np.zeros_like(run), run, lcp, induced
            )


def _sort_range(tuples: pa.RecordBatch, alphabet: _Alphabet) -> _Suffixes:
    """Sort the tuples in a range of rare symbols, along with all suffixes they induce within it."""
    symbols, starts = alphabet.read(tuples)
    left, source_run, induced = to_numpy_columns(tuples, "left", "run", "induced")
    range_end = alphabet.borders[alphabet.range_of(symbols[starts[0]]) + 1]
    stop_mask = np.append(
        True, (symbols[:-1] < symbols[1:]) | (symbols[:-1] >= range_end)
    )
    last_stop = np.maximum.accumulate(np.where(stop_mask, np.arange(len(symbols)), 0))
    counts = np.minimum(starts - last_stop[starts], left) + 1

    # Row i + 1 is the suffix one symbol before row i, unless its depth is 0.
    source = segment_ids(counts)
    depth = concat_ranges(np.zeros_like(counts), counts)
    symbol = symbols[starts[source] - depth].astype(np.int64)
    _, lengths = runs(run_start_mask(source, symbol))
    repeats = concat_ranges(np.zeros_like(lengths), lengths)
    run = repeats + np.where(repeats == depth, source_run[source], 1)

    # Order within a symbol: induced by earlier ranges, induced by this range, then initial tuples.
    size = len(symbol)
    tiebreaker = np.where(
        depth > 0, size, source + np.where(induced[source], 0, size + 1)
    )
    order = _order_chains((symbol - symbol.min()) * (2 * size + 1) + tiebreaker)

    suffixes = _Suffixes(
        tuples, source, depth, run, np.zeros(0), induced[source] | (depth > 0)
    )
    lcp = _common_prefix_lengths(suffixes, symbol, order)
    return _Suffixes(
        tuples, source[order], depth[order], run[order], lcp, suffixes.induced[order]
    )


def _common_prefix_lengths(
    suffixes: _Suffixes, symbol: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Compute the LCP of adjacent suffixes in ``order`` by comparing their induction chains.

    If both chains end at tuples with the same ``induced`` flag, the remainder comes from the stored
    ``lcp`` values. If only one ends, or the flags differ, it is limited to the shorter run.
    """
    lcp = np.zeros(len(order), np.int64)
    range_queries = [np.zeros((3, 0), np.int64)]
    pairs = np.arange(1, len(order))
    prev = order[:-1]
    curr = order[1:]
    while len(pairs):
        matches = np.flatnonzero(symbol[prev] == symbol[curr])
        pairs = pairs[matches]
        prev = prev[matches]
        curr = curr[matches]
        depths = suffixes.depth[prev], suffixes.depth[curr]
        use_stored = (np.maximum(*depths) == 0) & (
            suffixes.induced[prev] == suffixes.induced[curr]
        )
        range_queries.append(
            np.stack(
                [
                    pairs[use_stored],
                    suffixes.source[prev[use_stored]],
                    suffixes.source[curr[use_stored]],
                ]
            )
        )
        common_run = np.minimum(suffixes.run[prev], suffixes.run[curr])
        step = np.minimum(common_run, np.minimum(*depths))
        lcp[pairs] += np.where((step > 0) | use_stored, step, common_run)
        active = np.flatnonzero(step)
        pairs = pairs[active]
        prev = (prev - step)[active]
        curr = (curr - step)[active]
    pairs, prev, curr = np.concatenate(range_queries, axis=1)
    lcp[pairs] += range_min(suffixes.tuples["lcp"].to_numpy(), prev + 1, curr)
    return lcp


def _order_chains(keys: np.ndarray) -> np.ndarray:
    """Argsort rows by key, breaking ties by the rank of preceding rows using prefix doubling."""
    size, step = len(keys), 1
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    unresolved = np.arange(size)
    while len(unresolved):
        key_order = np.argsort(keys)
        rows = order[unresolved] = order[unresolved[key_order]]
        starts, lengths = runs(run_start_mask(keys[key_order]))
        rank[rows] = np.repeat(unresolved[starts], lengths)
        tied = np.repeat(lengths > 1, lengths)
        unresolved, rows = unresolved[tied], rows[tied]
        keys = rank[rows] * size + rank[rows - step]
        step = 2 * step
    return order


def _merged(queue: PriorityQueue, alphabet: _Alphabet) -> Iterator[pa.RecordBatch]:
    """Yield each symbol's L-type then S-type suffixes. The boundary LCP is the shorter run."""
    last_symbol = last_run = 0
    for range_id, blocks in queue.drain():
        if not alphabet.is_single(range_id):
            blocks = [pa.concat_batches(list(blocks)).sort_by("symbol")]
        for block in blocks:
            symbol, run, lcp = to_numpy_columns(block, "symbol", "run", "lcp")
            is_boundary = (lcp == 0) & (symbol == np.append(last_symbol, symbol[:-1]))
            lcp = np.where(
                is_boundary, np.minimum(run, np.append(last_run, run[:-1])), lcp
            )
            last_symbol, last_run = symbol[-1], run[-1]
            yield pa.record_batch({"position": block["position"], "lcp": lcp})


def _read_reversed(buffer: SpillBuffer) -> Iterator[pa.RecordBatch]:
    """Yield rows in reverse, shifting ``lcp`` so that it still refers to the preceding row."""
    last_lcp = 0
    for batch in reversed(buffer):
        lcp = batch["lcp"].to_numpy()
        yield _with_columns(batch, lcp=np.append(last_lcp, lcp[:-1]))
        last_lcp = lcp[-1]


def _with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
