"""Test suffix and LCP arrays against a naive sort, both in memory and when spilling to disk."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pitchlake.llm.external import PriorityQueue, SpillStore
from pitchlake.llm.induced_sort import suffix_array
from tests.llm.support import generate_words


def build_induced_suffix_array(
    spill_store: SpillStore, content: bytes
) -> list[tuple[int, int]]:
    chunks = np.array_split(np.frombuffer(content, np.uint8), 3)
    return [
        tuple(row.values())
        for batch in suffix_array(spill_store, chunks)
        for row in batch.to_pylist()
    ]


def build_naive_suffix_array(content: bytes) -> list[tuple[int, int]]:
    offsets = sorted(range(len(content)), key=lambda offset: content[offset:])
    pairs = zip([len(content), *offsets], offsets)
    return [
        (offset, len(os.path.commonprefix([content[previous:], content[offset:]])))
        for previous, offset in pairs
    ]


def generate_edge_case_strings(count: int) -> list[bytes]:
    rng, fibonacci = random.Random(5), [b"a", b"ab"]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    strings = [
        b"",
        b"a",
        b"a" * 70,
        b"ab" * 40,
        bytes(range(256)),
        bytes(range(255, -1, -1)),
    ]
    for _ in range(count):
        alphabet = rng.sample(range(256), rng.choice([2, 3, 9]))
        fragments = [
            bytes(rng.choices(alphabet, k=rng.randint(1, 3))) * repeats
            for repeats in range(1, 5)
        ]
        strings.append(b"".join(rng.choices(fragments, k=rng.randint(1, 40))))
    return [*strings, fibonacci[-1], b"\x00\xff\x00\x00\xff\xff\x00"]


@pytest.mark.parametrize(("block_rows", "count"), [(4, 6), (32, 30), (4096, 100)])
def test_matches_naive_sort_on_edge_case_strings(tmp_path, block_rows, count):
    with SpillStore(str(tmp_path), 1 << 30, block_rows) as spill_store:
        for content in generate_edge_case_strings(count):
            assert build_induced_suffix_array(
                spill_store, content
            ) == build_naive_suffix_array(content), content
        assert spill_store.spilled_bytes == 0


def test_spilling_preserves_results_and_cleans_up_files(tmp_path):
    words = generate_words(random.Random(6), 500)
    content = " ".join(words + words[100:300]).encode()
    with SpillStore(tmp_path.as_uri(), 20_000, 512) as spill_store:
        assert build_induced_suffix_array(
            spill_store, content
        ) == build_naive_suffix_array(content)
        assert spill_store.spilled_bytes > 50 * spill_store.memory_bytes
    assert not list(tmp_path.iterdir())


def test_peak_memory_does_not_scale_with_shard_size(tmp_path, monkeypatch):
    def measure_peak_bytes(num_blocks: int) -> int:
        rng, peaks = np.random.default_rng(7), []

        def instrumented_keep(spill_store, batch):
            peaks.append(
                tracemalloc.get_traced_memory()[1]
                + pa.total_allocated_bytes()
                - baseline_bytes
            )
            return original_keep(spill_store, batch)

        monkeypatch.setattr(SpillStore, "keep", instrumented_keep)
        tracemalloc.start()
        with SpillStore(str(tmp_path), 500_000, 8192) as spill_store:
            content = (rng.integers(0, 4, 8192, np.uint8) for _ in range(num_blocks))
            assert (
                sum(map(len, suffix_array(spill_store, content))) == 8192 * num_blocks
            )
        tracemalloc.stop()
        return max(peaks)

    original_keep = SpillStore.keep
    baseline_bytes = pa.total_allocated_bytes()
    assert measure_peak_bytes(48) < 2 * measure_peak_bytes(6)


def test_priority_queue_yields_rows_pushed_while_draining(tmp_path):
    with SpillStore(str(tmp_path), 0, 2) as spill_store:
        queue, dequeued = PriorityQueue(spill_store), []
        queue.push(pa.record_batch({"name": list("abcd")}), np.array([7, 2, 7, 2]))
        for priority, blocks in queue.drain():
            for block in blocks:
                if not dequeued:
                    queue.push(pa.record_batch({"name": list("ef")}), np.array([3, 2]))
                dequeued += [f"{priority}{name}" for name in block["name"].to_pylist()]
    assert dequeued == ["2b", "2d", "2f", "3e", "7a", "7c"]
