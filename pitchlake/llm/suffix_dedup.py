"""Use suffix arrays to remove byte sequences that also occur in an earlier document.

Spark partitions the candidate text so that identical sequences share a shard (see ``repeats``).
Each task builds its shard's suffix array by external induced sorting. Duplicates then appear as
adjacent suffixes with a long common prefix, and are removed from all but the earliest document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchlake.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    to_numpy_columns,
    span_mask,
    flatten_lists,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    duplicate_mask,
    runs,
    segment_ids,
    sliding_min,
    to_lists,
)
from pitchlake.llm.dataflow import deduplicate_by_key, select_texts
from pitchlake.llm.external import PriorityQueue, SpillStore, SpillBuffer
from pitchlake.llm.induced_sort import suffix_array
from pitchlake.llm.repeats import (
    HOT_ANCHOR_THRESHOLD,
    WindowRuns,
    DedupStrategy,
    find_repeated_spans,
    to_document_spans,
    to_batch_spans,
)
from pitchlake.llm.texts import Texts, chunk_batches
from pitchlake.runtime import scratch_folder

MIN_MATCH_BYTES = 50
SORT_MEMORY_BYTES = 96 << 20

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_WORKING_BYTES_PER_ROW = 1536


def remove_repeated_bytes(
    docs: DataFrame,
    min_match: int = MIN_MATCH_BYTES,
    sort_memory: int = SORT_MEMORY_BYTES,
    hot_pieces: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``min_match`` bytes that also occurs under a lower ``doc_id``.

    Texts are treated as UTF-8 and nulls as empty. Matches never cross document boundaries, repeats
    within one document are ignored, and duplicates are detected on the original input. Each task's
    queues hold ``sort_memory`` bytes; the rest of its shard spills to the shared checkpoint folder.

    Returns one row per ``doc_id`` with ``n_bytes``, the ``starts`` and ``ends`` of the maximal
    removed spans, and the remaining bytes in ``kept``. That column is binary because a match may
    end in the middle of a character.
    """
    docs = deduplicate_by_key(docs)
    scheme = _ByteWindowStrategy(
        min_match, scratch_folder(docs.sparkSession, "queues"), sort_memory
    )
    joined_df = select_texts(docs).join(
        find_repeated_spans(docs, scheme, hot_pieces).rows, "doc_id", "left"
    )
    span_exprs = (f"coalesce({name}, array()) AS {name}" for name in ("starts", "ends"))
    return joined_df.selectExpr("doc_id", "text", *span_exprs).mapInArrow(
        _remove_spans,
        "doc_id long, starts array<int>, ends array<int>, n_bytes long, kept binary",
    )


@dataclass(frozen=True)
class _ByteWindowStrategy(DedupStrategy):
    width: int
    folder: str
    memory_bytes: int
    keeps_first = True

    def anchored(self, texts: Texts) -> WindowRuns:
        """Anchor each window on a substring just over half its length, located by its minimizer.

        This is the mod-minimizer of Groot Koerkamp and Pibiri (2024). For 50-byte windows, the
        anchor changes about every 15 bytes and is 29 bytes long, so chance matches are rare.
        """
        gram_size = min(8 - (self.width + 1) % 2, self.width)
        num_candidates = (self.width - gram_size + 2) // 2
        positions = np.arange(len(texts.data), dtype=np.uint32)
        ranks = (texts.grams(gram_size) * GOLDEN_RATIO_64) & np.uint64(
            0xFFFFFFFF << 32
        ) | positions
        min_pos = sliding_min(ranks, self.width - gram_size + 1).astype(np.uint32)
        anchor_pos = np.where(
            min_pos - positions[: len(min_pos)] >= num_candidates,
            min_pos - num_candidates,
            min_pos,
        )

        # Split windows that cross a text boundary into separate runs, then drop them.
        limits = np.maximum(texts.ends - self.width + 1, texts.starts)
        is_run_start = run_start_mask(anchor_pos)
        boundaries = np.concatenate([texts.starts, limits])
        is_run_start[boundaries[boundaries < len(is_run_start)]] = True
        starts, counts = runs(is_run_start)
        text_idx = segment_ids(np.diff(np.searchsorted(starts, texts.offsets)))
        in_bounds = starts < limits[text_idx]
        starts, anchor_starts = starts[in_bounds], anchor_pos[starts[in_bounds]].astype(
            np.int64
        )
        anchors = texts.hashes(
            anchor_starts, anchor_starts + self.width - num_candidates + 1
        )
        return WindowRuns(
            text_idx[in_bounds],
            anchors,
            starts,
            starts + counts[in_bounds] + self.width - 1,
        )

    def windows(self, texts: Texts) -> WindowRuns:
        counts = np.maximum(texts.ends - texts.starts - self.width + 1, 0)
        starts = concat_ranges(texts.starts, counts)
        ends = starts + self.width
        return WindowRuns(segment_ids(counts), texts.hashes(starts, ends), starts, ends)

    def resolve(self, pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_rows = max(self.memory_bytes // _WORKING_BYTES_PER_ROW, 1024)
        with SpillStore(self.folder, self.memory_bytes, block_rows) as spill_store:
            shard = SpillBuffer(spill_store)
            empty = np.zeros(0, np.int64)
            for batch in pieces:
                shard.append(self._trimmed(batch))
                yield to_document_spans(batch, empty, empty, empty)

            suffixes = suffix_array(
                spill_store, (Texts(b["piece"], _SEPARATOR).data for b in shard)
            )
            matches = _with_doc_ids(
                shard, _group_by_prefix(suffixes, self.width), self.width
            )
            for batch, offsets, positions in _group_by_piece(
                shard, _find_later_occurrences(spill_store, matches)
            ):
                starts = positions["position"].to_numpy()
                yield to_document_spans(batch, offsets, starts, starts + self.width)

    def _trimmed(self, pieces: pa.RecordBatch) -> pa.RecordBatch:
        """Reduce overlap between pieces by trimming regions where even shorter n-grams are unique."""
        texts = Texts(pieces["piece"])
        grams = replace(self, width=self.width - self.width // 3).windows(texts)
        is_duplicate = duplicate_mask(grams.anchor)
        starts, ends = merge_spans(grams.start[is_duplicate], grams.end[is_duplicate])
        starts, ends = (
            bounds[ends - starts >= self.width] for bounds in (starts, ends)
        )
        piece_idx = np.searchsorted(texts.starts, starts, "right") - 1
        source_pieces = pieces.select(["doc_id", "starts"]).take(piece_idx)
        row_idx, piece_starts = flatten_lists(source_pieces["starts"])
        shifted_starts = to_lists(
            piece_starts + (starts - texts.starts[piece_idx])[row_idx],
            np.bincount(row_idx),
        )
        columns = [texts.slices(starts, ends), source_pieces["doc_id"], shifted_starts]
        return pa.record_batch(columns, pieces.column_names)


def _group_by_prefix(
    suffixes: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes that share a ``width``-byte prefix with a neighbour, with group IDs."""
    num_groups = 0
    prev_position = 0
    prev_matched = False
    for block in suffixes:
        positions = block["position"].to_numpy()
        is_match = block["lcp"].to_numpy() >= width
        is_new_group = is_match & ~np.append(prev_matched, is_match[:-1])
        group_ids = num_groups + np.cumsum(is_new_group)
        first_positions = np.append(prev_position, positions[:-1])[is_new_group]
        columns = [
            np.append(first_positions, positions[is_match]),
            np.append(group_ids[is_new_group], group_ids[is_match]),
        ]
        yield pa.record_batch(columns, ["position", "group"])
        num_groups = group_ids[-1]
        prev_position = positions[-1]
        prev_matched = is_match[-1]


def _with_doc_ids(
    shard: SpillBuffer, matches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Add ``doc_id`` to each match, and drop matches that extend past the end of their piece."""
    for batch, offsets, match_block in _group_by_piece(shard, matches):
        positions = match_block["position"].to_numpy()
        piece_idx = np.searchsorted(offsets, positions, "right") - 1
        doc_matches = match_block.append_column(
            "doc_id", batch["doc_id"].take(piece_idx)
        )
        yield doc_matches.filter(positions + width < offsets[piece_idx + 1])


def _find_later_occurrences(
    spill_store: SpillStore, matches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the positions of matches whose ``doc_id`` is not the lowest in their group."""
    queue = PriorityQueue(spill_store)
    block_rows = spill_store.block_rows
    for batch in matches:
        queue.push(batch, batch["group"].to_numpy() // block_rows)
    for _, blocks in queue.drain():
        buffered = SpillBuffer(spill_store, blocks)
        min_doc_ids = np.full(block_rows, np.iinfo(np.int64).max)
        for block in buffered:
            np.minimum.at(
                min_doc_ids,
                block["group"].to_numpy() % block_rows,
                block["doc_id"].to_numpy(),
            )
        for block in buffered:
            group_ids, doc_ids = to_numpy_columns(block, "group", "doc_id")
            yield block.select(["position"]).filter(
                doc_ids > min_doc_ids[group_ids % block_rows]
            )


def _group_by_piece(
    shard: SpillBuffer, rows: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.RecordBatch]]:
    """Yield piece batches with their shard offsets and the rows whose positions fall in them."""

    def get_piece_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return lengths_to_offsets(
            pc.binary_length(batch["piece"]).to_numpy() + len(_SEPARATOR)
        )

    batch_offsets = lengths_to_offsets(
        np.array([get_piece_offsets(batch)[-1] for batch in shard], np.int64)
    )
    queue = PriorityQueue(shard.space)
    indexed_batches = enumerate(shard)
    for block in shard.space.blocks(rows):
        queue.push(
            block,
            np.searchsorted(batch_offsets, block["position"].to_numpy(), "right") - 1,
        )
    for batch_idx, blocks in queue.drain():
        batch = next(batch for idx, batch in indexed_batches if idx == batch_idx)
        for block in blocks:
            yield batch, batch_offsets[batch_idx] + get_piece_offsets(batch), block


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = Texts(batch["text"])
        remaining_bytes = texts.without(
            span_mask(len(texts.data), *to_batch_spans(batch, texts))
        )
        with_byte_counts = batch.append_column(
            "n_bytes", pa.array(texts.ends - texts.starts)
        )
        yield with_byte_counts.drop_columns("text").append_column(
            "kept", remaining_bytes
        )
