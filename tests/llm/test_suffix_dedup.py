"""Tests for byte-level deduplication against a brute-force scan in doc_id order."""

import random
import re

import pytest

from pitchlake.llm import dataflow
from pitchlake.llm.corpus import read_table
from pitchlake.llm.queries import repeated_bytes
from pitchlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_overlapping_texts,
    generate_words,
    sha256,
)


def brute_force_suffix_dedup(texts: dict, width: int) -> dict:
    """Return the byte length, removed spans and retained bytes of each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        windows = [
            content[pos : pos + width] for pos in range(len(content) - width + 1)
        ]
        removal_mask = bytearray(len(content))
        for pos, window in enumerate(windows):
            if window in seen:
                removal_mask[pos : pos + width] = b"\1" * width
        seen.update(windows)
        retained = bytes(
            byte for byte, removed in zip(content, removal_mask) if not removed
        )
        results[doc_id] = (
            len(content),
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            retained,
        )
    return results


def outcome(result_df) -> dict:
    return {
        n: (r.n_bytes, list(zip(r.starts, r.ends)), r.kept)
        for n, r in collect_by_id(result_df).items()
    }


def test_matches_hand_computed_example(spark):
    texts = {5: "abcdé-abcd", -3: "xabcdè", 7: "cdèxabc", 9: None}
    assert outcome(
        remove_repeated_bytes(create_documents_df(spark, texts), min_match=4)
    ) == {
        -3: (7, [], "xabcdè".encode()),
        5: (11, [(0, 5), (7, 11)], b"\xa9-"),
        7: (8, [(0, 8)], b""),
        9: (0, [], b""),
    }


@pytest.mark.parametrize(
    "settings",
    [{}, {"hot_pieces": 3}, {"min_match": 21, "sort_memory": 200_000}],
    ids=["usual", "hot anchors split", "queues on disk"],
)
def test_removed_bytes_match_brute_force(spark, settings):
    long_doc = " ".join(generate_words(random.Random(12), 80_000))
    texts = dict(
        enumerate(
            generate_overlapping_texts(13, 120)
            + [long_doc, long_doc[-900:], "z" * 300_000]
        )
    )
    docs = create_documents_df(spark, texts, clashing=["starts", "kept", "piece"])
    expected = brute_force_suffix_dedup(texts, settings.get("min_match", 50))
    assert outcome(remove_repeated_bytes(docs, **settings)) == expected


def test_sample_corpus_matches_brute_force_with_broadcast_disabled(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(dataflow, "MAX_BROADCAST_BYTES", 0)
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(map(tuple, repeated_bytes(spark, sample_dir).collect())) == [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, (size, spans, retained) in brute_force_suffix_dedup(
            texts, 50
        ).items()
    ]


def test_empty_input(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []
