"""Buffers and priority queues of Arrow batches that spill to disk when a task runs out of memory.

Data is read and written in whole batches, so spill files can live on the cluster's shared storage.
"""

from __future__ import annotations

import heapq
import weakref
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from uuid import uuid4

import numpy as np
import pyarrow as pa

from pitchlake.llm.arrays import (
    run_start_mask,
    to_numpy_columns,
    batch_by_size,
    lengths_to_offsets,
    runs,
)
from pitchlake.llm.dataflow import open_file_system


class SpillStore(ExitStack):
    """Batch store that holds up to ``memory_bytes`` in memory and spills the rest to ``spill_dir``.

    Rows are processed in blocks of about ``block_rows``. A spill file is deleted when its last
    batch is released, or at the latest when the ``with`` block exits.
    """

    def __init__(self, spill_dir: str, memory_bytes: int, block_rows: int) -> None:
        super().__init__()
        self.folder = spill_dir
        self.memory_bytes = memory_bytes
        self.block_rows = block_rows
        self.resident_bytes = self.spilled_bytes = 0
        self._resident: weakref.WeakSet[_Page] = weakref.WeakSet()

    def keep(self, batch: pa.RecordBatch) -> _Page:
        """Store a copy of ``batch`` for the lifetime of the returned page."""
        page = _Page(self, batch)
        self._resident.add(page)
        if self.resident_bytes > self.memory_bytes:
            self._spill()
        return page

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rebatch the input into non-empty batches of about ``block_rows`` rows."""
        size = self.block_rows
        slices = (
            batch.slice(i, size)
            for batch in batches
            for i in range(0, len(batch), size)
        )
        return map(pa.concat_batches, batch_by_size(slices, len, size // 2 + 1))

    def _spill(self) -> None:
        fs, spill_dir = open_file_system(self.folder)
        fs.create_dir(spill_dir)
        path = f"{spill_dir}/{uuid4().hex}"
        pages = list(self._resident)
        locations = []
        with fs.open_output_stream(path) as sink:
            for page in pages:
                compressed = pa.compress(page.content, "lz4")
                locations.append((compressed.size, sink.tell()))
                sink.write(compressed)
        file = _SpillFile(fs.open_input_file(path))
        self.callback(weakref.finalize(file, fs.delete_file, path))
        for page, location in zip(pages, locations):
            page.content, page.file, page.place = None, file, location
        self._resident.clear()
        self.spilled_bytes += self.resident_bytes
        self.resident_bytes = 0


class _SpillFile:
    def __init__(self, source: pa.NativeFile) -> None:
        self.read_at = source.read_at


class _Page:
    def __init__(self, store: SpillStore, batch: pa.RecordBatch) -> None:
        self.space = store
        self.schema = batch.schema
        self.rows = len(batch)
        self.content = batch.serialize()
        self.file = None
        self.place = None
        self.size = self.content.size
        store.resident_bytes += self.size

    def __del__(self) -> None:
        if self.content is not None:
            self.space.resident_bytes -= self.size

    def load(self) -> pa.RecordBatch:
        content = self.content or pa.decompress(
            self.file.read_at(*self.place), self.size, "lz4"
        )
        return pa.ipc.read_record_batch(content, self.schema)


class SpillBuffer:
    """Append-only row buffer that can be scanned repeatedly in either direction."""

    def __init__(
        self, store: SpillStore, batches: Iterable[pa.RecordBatch] = ()
    ) -> None:
        self.space = store
        self._pages = [store.keep(block) for block in store.blocks(batches)]

    def append(self, batch: pa.RecordBatch) -> None:
        """Append rows to the end of the buffer."""
        if len(batch):
            self._pages.append(self.space.keep(batch))

    def offsets(self) -> np.ndarray:
        """Return the starting row offset of each batch, followed by the total row count."""
        return lengths_to_offsets(
            np.array([page.rows for page in self._pages], np.int64)
        )

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        return (page.load() for page in self._pages)

    def __reversed__(self) -> Iterator[pa.RecordBatch]:
        return (
            page.load().take(np.arange(page.rows)[::-1])
            for page in reversed(self._pages)
        )


class PriorityQueue:
    """Spillable row queue ordered by ascending integer priority, FIFO within each priority."""

    def __init__(self, store: SpillStore) -> None:
        self._space = store
        self._pages: dict[int, deque[_Page]] = {}
        self._priorities: list[int] = []

    def push(self, batch: pa.RecordBatch, priorities: np.ndarray) -> None:
        """Enqueue each row with its corresponding priority."""
        if np.any(priorities[1:] < priorities[:-1]):
            order = stable_argsort(priorities)
            batch = batch.take(order)
            priorities = priorities[order]
        starts, counts = runs(run_start_mask(priorities))
        for priority, start, count in zip(priorities[starts].tolist(), starts, counts):
            if priority not in self._pages:
                self._pages[priority] = deque()
                heapq.heappush(self._priorities, priority)
            self._pages[priority].append(self._space.keep(batch.slice(start, count)))

    def drain(self) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
        """Yield ``(priority, blocks)`` pairs until the queue is empty.

        While draining, callers may still push rows at the current priority or a later one.
        """
        while self._priorities:
            priority = heapq.heappop(self._priorities)
            yield priority, self._popped(self._pages[priority])
            del self._pages[priority]

    def _popped(self, pages: deque[_Page]) -> Iterator[pa.RecordBatch]:
        while pages:
            block_pages = [pages.popleft()]
            remaining_rows = self._space.block_rows - block_pages[0].rows
            while pages and pages[0].rows <= remaining_rows:
                block_pages.append(pages.popleft())
                remaining_rows -= block_pages[-1].rows
            yield pa.concat_batches([page.load() for page in block_pages])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``, using radix sort when the values fit in 16 bits."""
    dtype = np.min_scalar_type(values.max(initial=0))
    return np.argsort(values.astype(dtype), kind="stable")


def sort_by(
    store: SpillStore, batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Sort rows by the ``key`` column, which must hold distinct row indices."""
    queue = PriorityQueue(store)
    for batch in batches:
        queue.push(batch, batch[key].to_numpy() // store.block_rows)
    return (pa.concat_batches(list(blocks)).sort_by(key) for _, blocks in queue.drain())


def lookup_rows(
    table: SpillBuffer,
    requests: Iterable[pa.RecordBatch],
    lookup_fn: (
        Callable[[pa.RecordBatch, int, pa.RecordBatch], pa.RecordBatch] | None
    ) = None,
) -> Iterator[pa.RecordBatch]:
    """For each batch of ``requests``, yield the rows of ``table`` indexed by its ``row`` column.

    Requests are grouped by block, so the table is read in one sequential scan. If provided,
    ``lookup_fn(block, block_offset, requests)`` computes the results. Batches must be non-empty.
    """
    offsets, request_queue, result_queue = table.offsets(), *(
        PriorityQueue(table.space) for _ in range(2)
    )
    for index, batch in enumerate(requests):
        tagged = batch.append_column(
            "ticket", pa.array((index << 32) + np.arange(len(batch)))
        )
        request_queue.push(
            tagged, np.searchsorted(offsets, batch["row"].to_numpy(), "right") - 1
        )

    indexed_blocks = enumerate(table)
    for block_index, batches in request_queue.drain():
        block = next(block for index, block in indexed_blocks if index == block_index)
        for batch in batches:
            row_indices, request_ids = to_numpy_columns(batch, "row", "ticket")
            offset = offsets[block_index]
            results = (
                lookup_fn(block, offset, batch)
                if lookup_fn
                else block.take(row_indices - offset)
            )
            result_queue.push(
                results.append_column("ticket", batch["ticket"]), request_ids >> 32
            )

    for _, batches in result_queue.drain():
        results = pa.concat_batches(list(batches))
        order = np.empty(len(results), np.int64)
        order[results["ticket"].to_numpy() & 0xFFFFFFFF] = np.arange(len(results))
        yield results.drop_columns("ticket").take(order)
