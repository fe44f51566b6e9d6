"""Tests that recompression is locally consistent and substring dedup matches brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from pitchlake.llm.arrays import combine_hashes
from pitchlake.llm.corpus import read_table
from pitchlake.llm.queries import repeated_passages
from pitchlake.llm.recompression import recompress, window_anchors
from pitchlake.llm.substring_dedup import (
    remove_repeated_passages,
    strip_repeated_passages,
)
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_partitioned_df,
    generate_overlapping_texts,
    generate_words,
    sha256,
    tokenize,
)


def brute_force_substring_dedup(texts: dict, width: int) -> dict:
    """Return each document's words that are not covered by a repeated window of ``width`` words."""
    words = {doc_id: tokenize(text) for doc_id, text in texts.items()}
    windows = {
        n: list(zip(*(doc_words[pos:] for pos in range(width))))
        for n, doc_words in words.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    retained = {}
    for doc_id, doc_windows in windows.items():
        removed = {
            pos + n
            for pos, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(width)
        }
        retained[doc_id] = [
            word for pos, word in enumerate(words[doc_id]) if pos not in removed
        ]
    return retained


@pytest.mark.parametrize(
    ("symbols", "width"), [(2, 1), (2, 9), (3, 35), (50, 35), (50, 200)]
)
def test_identical_windows_have_same_anchor_in_any_context(symbols, width):
    rng = np.random.default_rng(8)
    token_pool = np.repeat(
        rng.integers(0, symbols, 600), rng.choice([1] * 30 + [2, 40], 600)
    )
    anchor_by_window = {}
    for start in rng.integers(0, len(token_pool), 120):
        context = rng.integers(0, symbols, (2, start % 4))
        tokens = np.concatenate(
            [context[0], token_pool[start : start + width + 60], context[1]]
        )
        anchor_indices, anchor_hashes = window_anchors(
            combine_hashes(tokens.astype(np.uint64)), width
        )
        assert len(anchor_indices) == max(len(tokens) - width + 1, 0)
        for pos, anchor_hash in enumerate(anchor_hashes[anchor_indices].tolist()):
            assert (
                anchor_by_window.setdefault(
                    tokens[pos : pos + width].tobytes(), anchor_hash
                )
                == anchor_hash
            )


def test_recompression_levels_shrink_and_anchors_are_sparse():
    tokens = combine_hashes(
        np.random.default_rng(9).zipf(1.3, 50_000).astype(np.uint64)
    )
    level_sizes = [len(level.name) for level in recompress(tokens)]
    assert all(
        next_size < 0.85 * size for size, next_size in zip(level_sizes, level_sizes[1:])
    )
    anchor_indices, anchor_hashes = window_anchors(tokens, 35)
    selected = np.unique(anchor_indices)
    assert len(selected) < len(tokens) / 8 and len(
        np.unique(anchor_hashes[selected])
    ) > 0.99 * len(selected)


@pytest.mark.parametrize(("width", "hot_pieces"), [(35, 10_000), (35, 2), (3, 5)])
def test_removed_words_match_brute_force(spark, width, hot_pieces):
    long_doc = generate_words(random.Random(10), 60_000)
    texts = generate_overlapping_texts(11, 150) + [
        " ".join(long_doc + long_doc[-50:]),
        "spam " * 50_000,
    ]
    docs = create_documents_df(
        spark, texts, clashing=["starts", "keys", "n_words", "others", "a.b"]
    )
    actual = collect_by_id(remove_repeated_passages(docs, width, hot_pieces))
    expected = brute_force_substring_dedup(dict(enumerate(texts)), width)
    assert {doc_id: tokenize(row.text) for doc_id, row in actual.items()} == expected
    for doc_id, row in actual.items():
        assert (
            row.n_words
            == len(tokenize(texts[doc_id]))
            == row.n_removed + len(expected[doc_id])
        )
        assert row.n_removed or row.text == texts[doc_id]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    digests = dict(
        repeated_passages(spark, sample_dir).select("doc_id", "kept_sha256").collect()
    )
    assert digests == {
        n: sha256(" ".join(words))
        for n, words in brute_force_substring_dedup(texts, 35).items()
    }


def test_stripping_preserves_schema_and_whitespace(spark):
    rows = [(1, "é\n\na b c\tend", 12), (2, "a  b c", 6), (3, None, None), (4, " ", 99)]
    docs = create_partitioned_df(spark, rows, "doc_id long, text string, n_chars long")
    docs = docs.selectExpr("7 AS n_removed", "*")
    stripped_df = strip_repeated_passages(docs, window=3)
    assert stripped_df.dtypes == docs.dtypes
    assert sorted(map(tuple, stripped_df.collect())) == [
        (7, 1, "é\n\n\tend", 7),
        (7, 3, None, None),
        (7, 4, " ", 99),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
