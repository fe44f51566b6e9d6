"""Tests for vectorized tokenization, hashing and span operations against pure Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.arrays import span_mask, duplicate_mask, sliding_min
from pitchlake.llm.texts import Texts, Words, chunk_batches, extract_terms
from tests.llm.support import EDGE_CASE_TEXTS, tokenize

fast_settings = settings(max_examples=60, deadline=None, database=None)


def to_word_lists(words: Words) -> list[list[str]]:
    tokens = [
        word.decode()
        for word in words.texts.slices(words.starts, words.ends).to_pylist()
    ]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@fast_settings
@given(st.lists(st.none() | st.text("ab é\n\t\x00\xa0🙂"), max_size=6))
def test_words_match_regex_tokenizer(texts):
    words = Words(Texts(pa.array(texts, pa.string())))
    assert to_word_lists(words) == [tokenize(text) for text in texts]


def test_word_hashes_are_consistent_and_do_not_collide():
    tokens = [
        stem + suffix
        for n in range(1, 80)
        for stem in ["a" * n]
        for suffix in ("", "b", "\0")
    ]
    words = Words(Texts(pa.array([" ".join(tokens), "\n\n".join(reversed(tokens))])))
    pairs = set(zip(tokens + tokens[::-1], words.hashes().tolist()))
    assert len(pairs) == len({word_hash for _, word_hash in pairs}) == len(tokens)


def test_extract_terms_lowercases_and_strips_punctuation():
    terms = extract_terms(pa.array(["“ÉTÉ,” it's\xa0No.1 — 漢字!", ""]))
    assert to_word_lists(terms) == [["été", "it", "s", "no", "1", "漢字"], []]


def test_chunk_batches_does_not_split_rows():
    chunks = list(chunk_batches([pa.record_batch({"text": EDGE_CASE_TEXTS})], size=16))
    assert len(chunks) > 2
    assert [
        words
        for chunk in chunks
        for words in to_word_lists(Words(Texts(chunk["text"])))
    ] == [tokenize(text) for text in EDGE_CASE_TEXTS]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5))))
def test_span_mask_marks_covered_positions(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(0 <= pos - start < length for start, length in spans) for pos in range(25)
    ]
    assert span_mask(25, starts, starts + lengths).tolist() == expected


@fast_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 9))
def test_sliding_min_and_duplicate_mask_match_brute_force(values, width):
    array = np.array(values, np.int64)
    minima = [min(values[pos : pos + width]) for pos in range(len(values) - width + 1)]
    assert sliding_min(array, width).tolist() == minima
    assert duplicate_mask(array).tolist() == [
        values.count(value) > 1 for value in values
    ]
