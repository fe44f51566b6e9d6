"""Word-level substring deduplication: find long repeated passages by recompression and remove them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, struct, when
from pyspark.sql.types import StructType

from pitchlake.llm.arrays import run_start_mask, span_mask, mix64, runs, segment_sums
from pitchlake.llm.dataflow import deduplicate_by_key
from pitchlake.llm.recompression import window_anchors
from pitchlake.llm.repeats import (
    HOT_ANCHOR_THRESHOLD,
    WindowRuns,
    DedupStrategy,
    find_repeated_spans,
    to_document_spans,
    to_batch_spans,
)
from pitchlake.llm.texts import Texts, Words, chunk_batches

WINDOW_WORDS = 35


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, hot_pieces: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Words are compared verbatim, ignoring the whitespace between them. Duplicates are detected on
    the original input.

    Returns one row per ``doc_id`` with the remaining ``text``, ``n_words``, ``n_removed``, the byte
    offsets of the removed spans (``starts`` and ``ends``), and all other columns in the ``others``
    struct. Remaining whitespace is preserved. Null texts and texts shorter than ``window`` words
    are returned unchanged.
    """
    docs = deduplicate_by_key(docs)
    other_columns = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    input_df = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        struct(*other_columns).alias("others"),
    )
    # Long passages yield few spans. If they fit in a broadcast, the texts avoid a second shuffle.
    spans_df = find_repeated_spans(
        docs, _WordWindowStrategy(window), hot_pieces
    ).lookup()
    joined_df = input_df.join(spans_df, "doc_id", "left")
    schema = (
        StructType(list(joined_df.schema))
        .add("n_words", "long")
        .add("n_removed", "long")
    )
    return joined_df.mapInArrow(_remove_spans, schema)


def strip_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated passages, update ``n_chars``, and drop documents that lost all words."""
    cleaned_df = remove_repeated_passages(docs, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    return cleaned_df.select(*(column.alias(name) for name, column in columns.items()))


@dataclass(frozen=True)
class _WordWindowStrategy(DedupStrategy):
    """Deduplicates word windows, anchoring each on its best-ranked recompression symbol."""

    width: int
    keeps_first = False

    def anchored(self, texts: Texts) -> WindowRuns:
        words = Words(texts)
        text_idx, first_word = words.windows(self.width)
        anchor_idx, keys = window_anchors(words.hashes(), self.width)
        starts, counts = runs(run_start_mask(text_idx, anchor_idx[first_word]))
        first_word = first_word[starts]
        ends = words.ends[first_word + counts + self.width - 2]
        return WindowRuns(
            text_idx[starts],
            mix64(keys[anchor_idx[first_word]]),
            words.starts[first_word],
            ends,
        )

    def windows(self, texts: Texts) -> WindowRuns:
        words = Words(texts)
        text_idx, first_word, hashes = words.ngrams(self.width)
        return WindowRuns(
            text_idx,
            hashes,
            words.starts[first_word],
            words.ends[first_word + self.width - 1],
        )

    def resolve(self, pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find duplicate windows in pieces that share an anchor, using collision-free word IDs."""
        for batch in pieces:
            texts = Texts(batch["piece"])
            words = Words(texts)
            _, first_word = words.windows(self.width)
            if len(first_word):
                word_ids = _dictionary_encode(texts.slices(words.starts, words.ends))
                window_buffer = pa.py_buffer(
                    sliding_window_view(word_ids, self.width)[first_word]
                )
                window_type = pa.binary(self.width * word_ids.itemsize)
                window_ids = _dictionary_encode(
                    pa.Array.from_buffers(
                        window_type, len(first_word), [None, window_buffer]
                    )
                )
                first_word = first_word[np.bincount(window_ids)[window_ids] > 1]
            ends = words.ends[first_word + self.width - 1]
            yield to_document_spans(
                batch, texts.offsets, words.starts[first_word], ends
            )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = Texts(batch["text"])
        words = Words(texts)
        remove_mask = span_mask(len(texts.data), *to_batch_spans(batch, texts))
        masked_idx = pa.array(
            np.arange(len(batch)), mask=batch["text"].is_null().to_numpy(False)
        )
        cleaned = batch.set_column(
            1, "text", texts.without(remove_mask).cast(pa.string()).take(masked_idx)
        )
        removed_counts = pa.array(
            segment_sums(remove_mask[words.starts], words.offsets)
        )
        with_word_counts = cleaned.append_column("n_words", pa.array(words.counts))
        yield with_word_counts.append_column("n_removed", removed_counts)
