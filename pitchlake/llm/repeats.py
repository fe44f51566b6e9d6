"""Spark stages that co-locate identical text windows, shared by both span dedup strategies.

Every window has an *anchor* that depends only on its content, and adjacent windows usually share
one. A *piece* is the text covered by consecutive windows with the same anchor.

1. Shuffle only the anchors to find the repeated ones. Only their windows can be duplicates.
2. Extract those anchors' pieces and partition them by anchor, which co-locates identical windows.
3. Compare the actual text in each shard, so hash collisions cost time but never affect the result.

Identical pieces are deduplicated before the shuffle and again within each shard. To mitigate skew,
the pieces of a hot anchor are split into individual windows and partitioned by full content hash.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pitchlake.llm.arrays import (
    run_start_mask,
    to_numpy_columns,
    flatten_lists,
    batch_by_size,
    merge_spans,
    mix64,
    concat_ranges,
    duplicate_mask,
    runs,
    segment_ids,
    concat_columns,
    to_binaries,
    to_lists,
)
from pitchlake.llm.dataflow import (
    ScratchTable,
    ensure_deterministic_order,
    store,
    select_texts,
)
from pitchlake.llm.texts import Texts, chunk_batches
from pitchlake.relational import aggregate

# Anchors with more distinct pieces than this are split across shards to mitigate skew.
HOT_ANCHOR_THRESHOLD = 10_000

_ANCHORS_PER_BATCH = 500_000
_BUCKETS_PER_PARTITION = 16
_BYTES_PER_BATCH = 8 << 20
_RUNS_PER_PIECE = 64
_NUM_SALTS = 64
_NUM_PASSES = 2
_PIECES_SCHEMA = (
    "anchor long, doc_id long, start int, end int, piece binary, novel boolean"
)
_PACKED_SCHEMA = "bucket long, keys binary, doc_ids binary"
_SPANS_SCHEMA = "doc_id long, start int, end int"


class WindowRuns(NamedTuple):
    """Runs of windows in text order, with the text index, anchor and byte range of each run."""

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


class DedupStrategy(ABC):
    """Defines how windows are built and anchored, and which duplicates are removed."""

    # If true, keep a duplicate window in the lowest doc_id containing it; otherwise remove them all.
    keeps_first: bool

    @abstractmethod
    def anchored(self, texts: Texts) -> WindowRuns:
        """Return all windows, grouped into runs that share the same anchor occurrence."""

    @abstractmethod
    def windows(self, texts: Texts) -> WindowRuns:
        """Return each window individually, anchored by a hash of its full content."""

    @abstractmethod
    def resolve(self, pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the spans to remove (see :func:`to_document_spans`) for a shard's distinct pieces.

        Each row has a ``piece``, the lowest ``doc_id`` containing it, and its ``starts`` in that
        document. An anchor is never split across batches.
        """


def find_repeated_spans(
    docs: DataFrame, scheme: DedupStrategy, hot_pieces: int = HOT_ANCHOR_THRESHOLD
) -> ScratchTable:
    """Return the ``starts`` and ``ends`` of the byte spans to remove per affected ``doc_id``."""
    # Salts depend on row order, which must be deterministic so that task retries reproduce them.
    texts_df = ensure_deterministic_order(select_texts(docs))
    candidates_df = texts_df.join(_find_shared_anchors(texts_df, scheme), "doc_id")
    pieces_df = store(
        candidates_df.mapInArrow(partial(_extract_pieces, scheme), _PIECES_SCHEMA)
    ).rows

    piece_counts_df = aggregate(
        pieces_df.filter("novel"), ["anchor"], "count(*) AS pieces"
    )
    hot_anchors = store(
        piece_counts_df.filter(col("pieces") > hot_pieces).select("anchor")
    )
    if not hot_anchors.rows.isEmpty():
        hot_anchors_df = hot_anchors.lookup()
        salt = pmod(xxhash64("doc_id"), lit(_NUM_SALTS))
        skewed_df = pieces_df.join(hot_anchors_df, "anchor", "left_semi").repartition(
            "anchor", salt
        )
        windows_df = skewed_df.sortWithinPartitions("anchor").mapInArrow(
            partial(_split_into_windows, scheme), _PIECES_SCHEMA
        )
        pieces_df = pieces_df.join(hot_anchors_df, "anchor", "left_anti").unionByName(
            store(windows_df).rows
        )

    # Pieces overlap, so they dominate shuffle volume. Multiple passes reduce peak disk usage.
    spans_df = pieces_df.filter("anchor IS NULL").select("doc_id", "start", "end")
    for pass_idx in range(_NUM_PASSES):
        shards_df = _repartition_and_sort(
            pieces_df.filter(f"pmod(anchor, {_NUM_PASSES}) = {pass_idx}").drop("novel"),
            "anchor",
        )
        spans_df = spans_df.union(
            store(
                shards_df.mapInArrow(
                    partial(_resolve_duplicates, scheme), _SPANS_SCHEMA
                )
            ).rows
        )
    output_schema = "doc_id long, starts array<int>, ends array<int>"
    return store(
        _repartition_and_sort(spans_df, "doc_id").mapInArrow(
            _merge_document_spans, output_schema
        )
    )


def to_document_spans(
    pieces: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Map spans in a buffer of separator-delimited ``pieces`` at ``offsets`` to document spans."""
    starts, ends = merge_spans(starts, ends)
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    span_idx, piece_starts = flatten_lists(pieces["starts"].take(piece_idx))
    doc_ids = pieces["doc_id"].to_numpy()[piece_idx][span_idx]
    shift = piece_starts - offsets[piece_idx][span_idx]
    return _build_span_batch(doc_ids, starts[span_idx] + shift, ends[span_idx] + shift)


def to_batch_spans(
    batch: pa.RecordBatch, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a batch's per-document ``starts`` and ``ends`` into offsets in its text buffer."""
    (row_idx, starts), (_, ends) = flatten_lists(batch["starts"]), flatten_lists(
        batch["ends"]
    )
    return texts.starts[row_idx] + starts, texts.starts[row_idx] + ends


def _find_shared_anchors(texts_df: DataFrame, scheme: DedupStrategy) -> DataFrame:
    """Return the ``keys`` (low 32 bits) of anchors that occur more than once, per ``doc_id``."""
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = _BUCKETS_PER_PARTITION * num_partitions
    bucketed_df = texts_df.mapInArrow(
        partial(_bucket_anchors, scheme, buckets), _PACKED_SCHEMA
    )
    # Only a fraction of the anchors are shared, so use fewer buckets to avoid near-empty rows.
    duplicates_df = _repartition_and_sort(bucketed_df, "bucket").mapInArrow(
        partial(_find_duplicate_keys, buckets // 4), _PACKED_SCHEMA
    )
    return store(
        _repartition_and_sort(duplicates_df, "bucket").mapInArrow(
            _collect_keys_by_document, "doc_id long, keys array<int>"
        )
    ).rows


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key)


def _bucket_anchors(
    scheme: DedupStrategy, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack anchor occurrences into one row per bucket."""

    def extract_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        window_runs = scheme.anchored(Texts(batch["text"]))
        return window_runs.anchor, batch["doc_id"].to_numpy()[window_runs.text]

    occurrences = map(extract_anchors, chunk_batches(batches))
    for parts in batch_by_size(
        occurrences, lambda part: len(part[0]), _ANCHORS_PER_BATCH
    ):
        anchors, doc_ids = concat_columns(parts)
        order = np.argsort(anchors)
        anchors, doc_ids = anchors[order], doc_ids[order]
        # Two occurrences are enough to detect a duplicate, so salt hot anchors in pairs. Only the
        # first pair stays in the anchor's own bucket, to match occurrences from other batches.
        _, counts = runs(run_start_mask(anchors))
        max_salt = np.repeat(np.maximum(counts // 2 - 1, 0), counts)
        salt = np.minimum(concat_ranges(np.zeros_like(counts), counts) // 2, max_salt)
        yield _pack(
            ((anchors >> 32).astype(np.int64) + salt) % buckets, anchors, doc_ids
        )


def _find_duplicate_keys(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep occurrences whose key is duplicated within its bucket, and rebucket by ``doc_id``."""

    def select_duplicates(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        bucket_ids, keys, doc_ids = _unpack(batch)
        is_duplicate = duplicate_mask(bucket_ids << 32 | keys)
        return keys[is_duplicate], doc_ids[is_duplicate]

    duplicates = map(select_duplicates, _rebatch_by_key(batches, "bucket", "keys"))
    for parts in batch_by_size(
        duplicates, lambda part: len(part[0]), _ANCHORS_PER_BATCH
    ):
        keys, doc_ids = concat_columns(parts)
        yield _pack(
            (mix64(doc_ids.view(np.uint64)) % buckets).astype(np.int64), keys, doc_ids
        )


def _collect_keys_by_document(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_key(batches, "bucket", "keys"):
        _, keys, doc_ids = _unpack(batch)
        order = np.argsort(doc_ids)
        starts, counts = runs(run_start_mask(doc_ids[order]))
        key_lists = to_lists(keys[order].view(np.int32), counts)
        yield pa.record_batch({"doc_id": doc_ids[order][starts], "keys": key_lists})


def _extract_pieces(
    scheme: DedupStrategy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the pieces whose anchors appear in the document's ``keys``."""

    def extract_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch["text"])
        window_runs = scheme.anchored(texts)
        # Periodic text yields consecutive runs with the same anchor. Merge them to get fewer pieces.
        first_idx, counts = runs(run_start_mask(window_runs.text, window_runs.anchor))
        first_idx, counts = runs(
            concat_ranges(np.zeros_like(counts), counts) % _RUNS_PER_PIECE == 0
        )
        row_idx, keys = flatten_lists(batch["keys"])
        shared_keys = np.sort(row_idx << 32 | keys.view(np.uint32))
        piece_keys = window_runs.text[first_idx] << 32 | window_runs.anchor[
            first_idx
        ].astype(np.uint32)
        is_shared = (
            shared_keys[np.searchsorted(shared_keys, piece_keys, "right") - 1]
            == piece_keys
        )
        first_idx, last_idx = first_idx[is_shared], (first_idx + counts - 1)[is_shared]
        piece_runs = WindowRuns(
            window_runs.text[first_idx],
            window_runs.anchor[first_idx],
            window_runs.start[first_idx],
            window_runs.end[last_idx],
        )
        return _build_piece_batch(
            texts, piece_runs, batch["doc_id"], np.zeros(len(batch), np.int64)
        )

    return _collapse_duplicate_pieces(map(extract_from_batch, chunk_batches(batches)))


def _split_into_windows(
    scheme: DedupStrategy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the input pieces into one piece per window."""

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch["piece"])
        return _build_piece_batch(
            texts, scheme.windows(texts), batch["doc_id"], batch["start"].to_numpy()
        )

    return _collapse_duplicate_pieces(map(split_batch, chunk_batches(batches, "piece")))


def _build_piece_batch(
    texts: Texts, piece_runs: WindowRuns, doc_ids: pa.Array, doc_offsets: np.ndarray
) -> pa.RecordBatch:
    shift = (doc_offsets - texts.starts)[piece_runs.text]
    spans = _build_span_batch(
        doc_ids.to_numpy()[piece_runs.text],
        piece_runs.start + shift,
        piece_runs.end + shift,
    )
    with_anchors = spans.add_column(
        0, "anchor", pa.array(piece_runs.anchor.view(np.int64))
    )
    return with_anchors.append_column(
        "piece", texts.slices(piece_runs.start, piece_runs.end)
    )


def _collapse_duplicate_pieces(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep a piece's anchor and text for its first two documents, and only the span for others."""
    for parts in batch_by_size(batches, lambda batch: batch.nbytes, _BYTES_PER_BATCH):
        batch = pa.concat_batches(parts)
        order, is_new_piece, is_new_doc = _group_duplicate_pieces(batch)
        doc_rank, keep_content, is_first = np.cumsum(is_new_doc), *np.empty(
            (2, len(batch)), bool
        )
        keep_content[order] = (
            doc_rank - np.maximum.accumulate(doc_rank * is_new_piece) < 2
        )
        is_first[order] = is_new_piece
        masked_idx = pa.array(np.arange(len(batch)), mask=~keep_content)
        anchor, *span_columns, piece = batch.columns
        columns = [
            anchor.take(masked_idx),
            *span_columns,
            piece.take(masked_idx),
            is_first,
        ]
        yield pa.record_batch(columns, [*batch.column_names, "novel"])


def _resolve_duplicates(
    scheme: DedupStrategy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans for exact duplicate pieces, plus those ``scheme`` finds in the distinct ones."""
    duplicate_spans = []

    def deduplicate_pieces() -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, "anchor", "piece"):
            order, is_new_piece, _ = _group_duplicate_pieces(batch)
            column_names = ("anchor", "doc_id", "start", "end")
            anchors, doc_ids, starts, ends = (
                column[order] for column in to_numpy_columns(batch, *column_names)
            )
            first_idx, counts = runs(is_new_piece)
            piece_idx = segment_ids(counts)
            is_first_doc = doc_ids == doc_ids[first_idx][piece_idx]
            remove_mask = ~is_first_doc if scheme.keeps_first else counts[piece_idx] > 1
            duplicate_spans.append(
                _build_span_batch(
                    doc_ids[remove_mask], starts[remove_mask], ends[remove_mask]
                )
            )

            # Skip anchors that only have copies of one piece, as there is nothing left to compare.
            _, pieces_per_anchor = runs(run_start_mask(anchors[first_idx]))
            needs_comparison = (np.repeat(pieces_per_anchor, pieces_per_anchor) > 1) | (
                counts == 1
            )
            start_lists = to_lists(
                starts[is_first_doc], np.bincount(piece_idx[is_first_doc])
            )
            columns = [
                batch["piece"].take(order[first_idx]),
                doc_ids[first_idx],
                start_lists,
            ]
            yield pa.record_batch(columns, ["piece", "doc_id", "starts"]).filter(
                needs_comparison
            )

    for spans in scheme.resolve(deduplicate_pieces()):
        yield pa.concat_batches([spans, *duplicate_spans])
        duplicate_spans.clear()
    yield from duplicate_spans


def _group_duplicate_pieces(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (piece, doc_id) sort order and group start masks for piece and (piece, doc_id)."""
    codes = batch["piece"].dictionary_encode().indices.to_numpy()
    doc_ids = batch["doc_id"].to_numpy()
    order = np.lexsort((doc_ids, codes))
    return (
        order,
        run_start_mask(codes[order]),
        run_start_mask(codes[order], doc_ids[order]),
    )


def _merge_document_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_key(batches, "doc_id"):
        doc_ids, starts, ends = to_numpy_columns(batch, "doc_id", "start", "end")
        first_idx, counts = runs(run_start_mask(doc_ids))
        base_offsets = segment_ids(counts) << 32
        starts, ends = merge_spans(base_offsets + starts, base_offsets + ends)
        counts = np.bincount(starts >> 32)
        span_columns = (
            to_lists(bounds.astype(np.int32), counts) for bounds in (starts, ends)
        )
        yield pa.record_batch(
            [doc_ids[first_idx], *span_columns], ["doc_id", "starts", "ends"]
        )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size_column: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``key`` into small batches without splitting a key across batches."""
    pending = []
    for batch in filter(
        len, chunk_batches(batches, size_column) if size_column else batches
    ):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or pending and pending[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    columns = [doc_ids, starts.astype(np.int32), ends.astype(np.int32)]
    return pa.record_batch(columns, ["doc_id", "start", "end"])


def _pack(buckets: np.ndarray, keys: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    """Pack occurrences into one row per bucket: 12 bytes each, versus 28 as separate rows."""
    order = np.argsort(buckets)
    starts, counts = runs(run_start_mask(buckets[order]))
    packed = (
        to_binaries(values[order], counts)
        for values in (keys.astype(np.uint32), doc_ids)
    )
    return pa.record_batch(
        [buckets[order][starts], *packed], ["bucket", "keys", "doc_ids"]
    )


def _unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, doc_ids = (batch[name].to_pylist() for name in ("keys", "doc_ids"))
    buckets = np.repeat(batch["bucket"].to_numpy(), [len(part) // 4 for part in keys])
    return (
        buckets,
        np.frombuffer(b"".join(keys), np.uint32),
        np.frombuffer(b"".join(doc_ids), "i8"),
    )
