"""Filter documents by quality using two fixed rules and a decision list learned from labels."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from pitchlake.llm.arrays import (
    run_start_mask,
    combine_hashes,
    span_mask,
    duplicate_mask,
    segment_ids,
    segment_sums,
)
from pitchlake.llm.dataflow import (
    deduplicate_by_key,
    store,
    select_texts,
    training_sample,
    without,
)
from pitchlake.llm.decision_list import Rule, first_matching_rule, learn_rules
from pitchlake.llm.texts import Texts, Words, byte_class, chunk_batches

MAX_TRAINING_ROWS = 200_000
REPEAT_WINDOW = 5
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_capitals",
    "n_sentence_ends",
)

# Features available to the learned rules, as SQL expressions.
STATISTICS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "sentence_ends_per_word": "n_sentence_ends / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "words": "CAST(n_words AS double)",
}

_SYMBOLS = byte_class("#*$%&|<>")
_DIGITS = byte_class(string.digits)
_CAPITALS = byte_class(string.ascii_uppercase)
_SENTENCE_ENDS = np.frombuffer(byte_class(".!?"), bool)


def text_counts(docs: DataFrame) -> DataFrame:
    """Compute :data:`COUNT_COLUMNS` for each ``doc_id`` over its full text, without shuffling text.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines``
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words covered by 5-grams
    that occur more than once in the text. All counts are 0 for null or empty text.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS))
    return select_texts(deduplicate_by_key(docs)).mapInArrow(_compute_counts, schema)


def fit_rules(
    counts: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules that reject documents whose ``quality`` label is 0.

    Trains on at most ``max_training_rows`` labelled documents that pass the base rule. Null
    labels are ignored, and a document with conflicting labels counts as good.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("bad")).dropna()
    )
    examples = counts.filter(f"NOT ({BASE_RULE})").join(doc_labels, "doc_id")
    feature_exprs = [f"{formula} AS {name}" for name, formula in STATISTICS.items()]
    training_data = store(examples.selectExpr("doc_id", "bad", *feature_exprs)).rows
    sample = training_sample(training_data, max_training_rows)
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return learn_rules(features, sample["bad"].to_numpy())


def apply_rules(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by``, the text of the first matching rule."""
    learned_reason = first_matching_rule(
        rules, {name: expr(formula) for name, formula in STATISTICS.items()}
    )
    reason = when(expr(BASE_RULE), BASE_RULE).otherwise(learned_reason)
    return counts.withColumns(
        {"base_failed": expr(BASE_RULE), "kept": reason.isNull(), "rejected_by": reason}
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return one row per document with the :func:`text_counts` and :func:`apply_rules` columns.

    Texts are read once. Null and empty texts fail the base rule, and identical texts get identical
    results. Only the base rule applies unless the labels include both classes.
    """
    counts = store(text_counts(docs)).rows
    return apply_rules(counts, fit_rules(counts, labels, max_training_rows))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`."""
    docs = deduplicate_by_key(docs)
    return without(docs, evaluate_quality(docs, labels).filter("NOT kept"))


def _compute_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = Texts(batch["text"])
        words = Words(texts)
        n_lines, n_distinct_lines = _line_counts(words)
        word_bytes = segment_sums(words.ends - words.starts, words.offsets)
        last_bytes = texts.data[words.ends - 1]
        counts = {
            "n_words": words.counts,
            "word_chars": word_bytes
            - _count_per_text(texts, texts.data & 0xC0 == 0x80),
            "n_symbols": _count_per_text(texts, texts.mask(_SYMBOLS)),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": n_lines,
            "n_digits": _count_per_text(texts, texts.mask(_DIGITS)),
            "n_capitals": _count_per_text(texts, texts.mask(_CAPITALS)),
            "n_sentence_ends": segment_sums(_SENTENCE_ENDS[last_bytes], words.offsets),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **counts})


def _count_per_text(texts: Texts, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), texts.offsets))


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    texts = words.texts
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_words], ends[has_words]
    text_ids = segment_ids(np.diff(np.searchsorted(starts, texts.offsets)))
    keys = combine_hashes(texts.hashes(starts, ends), text_ids.astype(np.uint64))
    order = np.argsort(keys)
    distinct_line_text_ids = text_ids[order][run_start_mask(keys[order])]
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        distinct_line_text_ids, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids, starts, hashes = words.ngrams(REPEAT_WINDOW)
    starts = starts[duplicate_mask(hashes + text_ids.astype(np.uint64))]
    return segment_sums(
        span_mask(len(words), starts, starts + REPEAT_WINDOW), words.offsets
    )
