"""Detect benchmark items in training documents, including edited copies.

Every n-gram that a document shares with an item is a *seed*. The passage around a seed is aligned
with the item, and the score determines whether it is a leak. Case and punctuation are always ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.alignment import MATCH, Sequences, local_alignment_scores
from pitchlake.llm.arrays import (
    run_start_mask,
    flatten_lists,
    merge_spans,
    runs,
    segment_ids,
)
from pitchlake.llm.dataflow import deduplicate_by_key, store, select_texts, without
from pitchlake.llm.texts import Words, chunk_batches, extract_terms
from pitchlake.relational import aggregate

# Size in 64-bit words (8 MB) of the n-gram bitmap sent to tasks, regardless of benchmark size.
_FILTER_WORDS = 1 << 20
# Approximate words per batch of extracted passages, regardless of how many items share a common phrase.
_BATCH_WORDS = 1 << 18


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds for seeding and leak detection. Lengths and scores are measured in matching words.

    An n-gram of ``seed_words`` is a seed regardless of its frequency. Frequency cannot distinguish a
    common phrase from a widely quoted item, and a document's result must not depend on other documents.

    A leak must score at least ``min_share`` of the item's length, capped at ``enough_words``. Matches
    below ``chance_words`` must be verbatim, and items shorter than ``min_item_words`` never match.
    """

    seed_words: int = 3
    min_share: float = 0.5
    enough_words: int = 15
    chance_words: int = 8
    min_item_words: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``item_id``, ``score`` and ``similarity`` of each leak.

    ``similarity`` is the score as a fraction of a verbatim copy's score. Null or empty texts never
    match, duplicate benchmark rows count once, and items may have a null id.
    """
    texts = select_texts(deduplicate_by_key(docs))
    distinct_items = select_texts(benchmark, "item_id").distinct()
    items = store(
        distinct_items.selectExpr("xxhash64(item_id, text) AS item", "item_id", "text")
    )
    schema = "item long, words long, lead long, gram long"
    seeds = store(items.rows.mapInArrow(partial(_extract_seeds, rule), schema))

    schema = "doc_id long, offset long, gram long"
    hits = texts.mapInArrow(
        partial(_find_seed_hits, rule, _build_bitmap(seeds.rows)), schema
    )
    seed_matches = hits.join(seeds.lookup(), "gram")
    pairs = aggregate(
        seed_matches,
        ["doc_id", "item", "words"],
        "collect_set(offset - lead) AS starts",
    )
    candidates = aggregate(
        pairs, ["doc_id"], "collect_list(struct(item, words, starts)) AS items"
    )
    passages = texts.join(store(candidates).lookup(), "doc_id").mapInArrow(
        _extract_passages, "doc_id long, item long, passage string"
    )
    aligned = passages.join(items.lookup(), "item").mapInArrow(
        _align, "doc_id long, item long, item_id long, words long, score long"
    )
    base_threshold = f"least({rule.min_share} * words, {rule.enough_words})"
    threshold = f"greatest({base_threshold}, least(words, {rule.chance_words}), {rule.min_item_words})"
    leaks = aligned.filter(f"score >= {MATCH} * {threshold}")
    best_scores = aggregate(
        leaks, ["doc_id", "item", "item_id", "words"], "max(score) AS score"
    )
    return best_scores.selectExpr(
        "doc_id", "item_id", "score", f"score / ({MATCH} * words) AS similarity"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``contaminated`` flag, leaked item count and most similar item.

    Ties in similarity go to the smaller ``item_id``. Clean documents have a null ``item_id``.
    """
    leak_summary = aggregate(
        find_leaks(docs, benchmark, rule),
        ["doc_id"],
        "count(*) AS n_items",
        "min(struct(-similarity, item_id)).item_id AS item_id",
        "max(similarity) AS similarity",
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(leak_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no leaked benchmark items."""
    docs = deduplicate_by_key(docs)
    return without(docs, find_leaks(docs, benchmark, rule))


def _build_bitmap(grams: DataFrame) -> pa.Table:
    """Build a bitmap with one bit set per ``gram`` and return its nonzero 64-bit words."""
    word_index = f"shiftright(gram, 6) & {_FILTER_WORDS - 1} AS word"
    return aggregate(
        grams, [word_index], "bit_or(shiftleft(1L, int(gram & 63))) AS bits"
    ).toArrow()


class _NgramFilter:
    """Bloom filter over the n-grams from :func:`_build_bitmap`. The join drops its few false positives."""

    def __init__(self, bitmap: pa.Table) -> None:
        self._words = np.zeros(_FILTER_WORDS, np.int64)
        self._words[bitmap["word"].to_numpy()] = bitmap["bits"].to_numpy()

    def ngrams(self, words: Words, width: int) -> tuple[np.ndarray, ...]:
        text_idx, first_word, hashes = words.ngrams(width)
        grams = hashes.view(np.int64)
        hits = np.flatnonzero(
            self._words[grams >> 6 & _FILTER_WORDS - 1] >> (grams & 63) & 1
        )
        offsets = first_word[hits] - words.offsets[text_idx[hits]]
        return text_idx[hits], offsets, grams[hits]


def _extract_seeds(
    rule: LeakConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per n-gram with its ``item``, the item's length and its word offset (``lead``)."""
    for batch in chunk_batches(batches):
        words = extract_terms(batch["text"])
        text_idx, first_word, hashes = words.ngrams(rule.seed_words)
        offsets = first_word - words.offsets[text_idx]
        columns = [
            batch["item"].take(text_idx),
            words.counts[text_idx],
            offsets,
            hashes.view(np.int64),
        ]
        yield pa.record_batch(columns, ["item", "words", "lead", "gram"])


def _find_seed_hits(
    rule: LeakConfig, bitmap: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seed_filter = _NgramFilter(bitmap)
    for batch in chunk_batches(batches):
        text_idx, *hit_columns = seed_filter.ngrams(
            extract_terms(batch["text"]), rule.seed_words
        )
        yield pa.record_batch(
            [batch["doc_id"].take(text_idx), *hit_columns], ["doc_id", "offset", "gram"]
        )


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract passages for a document's candidate ``items`` at the start offsets their seeds imply."""
    for batch in chunk_batches(batches):
        pairs = batch["items"].flatten()
        doc_idx = segment_ids(batch["items"].value_lengths())
        doc_words = extract_terms(batch["text"])

        # Pad each passage by half the item's length on both sides to allow for insertions.
        pair_idx, start = flatten_lists(pairs.field("starts"))
        item_length = pairs.field("words").to_numpy()[pair_idx]
        doc_length = doc_words.counts[doc_idx][pair_idx]
        low = (start - item_length // 2).clip(0, doc_length)
        high = (start + 3 * item_length // 2).clip(0, doc_length)
        non_empty = low < high
        low, high = merge_spans(
            (pair_idx << 32 | low)[non_empty], (pair_idx << 32 | high)[non_empty]
        )
        pair_idx, widths = low >> 32, high - low

        first_word = doc_words.offsets[doc_idx][pair_idx] + (low & 0xFFFFFFFF)
        starts = doc_words.starts[first_word]
        ends = doc_words.ends[first_word + widths - 1]
        doc_ids = batch["doc_id"].take(doc_idx[pair_idx])
        items = pairs.field("item").take(pair_idx)
        for offset, count in zip(
            *runs(run_start_mask(np.cumsum(widths) // _BATCH_WORDS))
        ):
            chunk = slice(offset, offset + count)
            passages = doc_words.texts.slices(starts[chunk], ends[chunk]).view(
                pa.string()
            )
            yield pa.record_batch(
                {"doc_id": doc_ids[chunk], "item": items[chunk], "passage": passages}
            )


def _align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score each ``passage`` against the ``text`` of its item."""
    for batch in chunk_batches(batches, "passage"):
        items, passages = (
            Sequences(words.hashes(), words.offsets[:-1], words.counts)
            for words in (extract_terms(batch["text"]), extract_terms(batch["passage"]))
        )
        id_columns = ["doc_id", "item", "item_id"]
        columns = [
            *batch.select(id_columns).columns,
            items.lengths,
            local_alignment_scores(items, passages),
        ]
        yield pa.record_batch(columns, [*id_columns, "words", "score"])
