"""Tests for MinHash similarity estimates and near-duplicate clustering against brute force."""

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pitchlake.llm import near_dedup
from pitchlake.llm.corpus import read_table
from pitchlake.llm.minhash import ShingleSets
from pitchlake.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from pitchlake.llm.texts import Texts, Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    tokenize,
)
from tests.support import capture_stage_metrics


def brute_force_near_dedup(texts: dict) -> list[tuple]:
    shingles, neighbors = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = tokenize(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {hash(tuple(words[pos : pos + 5])) for pos in starts}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        total_size = len(left) + len(right)
        if left and 7 * min(len(left), len(right)) >= 3 * total_size <= 7 * len(
            left & right
        ):
            neighbors[left_id].add(right_id)
            neighbors[right_id].add(left_id)
    cluster_ids = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (n, len(shingles[n]), cluster_ids[n], n == cluster_ids[n])
        for n in sorted(texts)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.random()}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


@pytest.mark.parametrize("size", [8, 400])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    def make_text(pair: int, side: int) -> str:
        return " ".join(
            f"{pair}-{n + side * size // 8}" for n in range(size - size // 8)
        )

    texts = pa.array([make_text(pair, side) for pair in range(300) for side in (0, 1)])
    signatures = ShingleSets.of(Words(Texts(texts)), 1).signatures(128)
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(
        0.75, abs=0.01
    )
    assert not np.any(signatures[0:-2] == signatures[2:])


def test_clusters_match_brute_force(spark):
    rng = random.Random(14)
    texts = EDGE_CASE_TEXTS * 2 + ["ONE", "one two three four", "été", "ÉTÉ"]
    texts += ["a " * 9, "A " * 5, "a " * 4]
    # Threshold boundary cases: Jaccard similarities of exactly 75/100, 74/99 and 3/4.
    for prefix, count in zip("ppqqrr", (79, 104, 78, 103, 7, 8)):
        texts.append(" ".join(f"{prefix}{n}" for n in range(count)))
    chain, base, passage, long_doc = (
        generate_words(rng, count) for count in (120, 150, 70, 100_000)
    )
    for _ in range(60):
        chain = replace_random_words(rng, chain, 3)
        texts += [
            " ".join(chain),
            " ".join(passage + generate_words(rng, rng.randrange(60))),
        ]
        texts += [
            " ".join(variant := replace_random_words(rng, base, rng.randint(2, 7)))
        ]
        texts += [" ".join(replace_random_words(rng, variant, rng.randint(3, 5)))]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:80_000]),
        " ".join(long_doc[:50_000]),
    ]
    rng.shuffle(texts)
    docs = create_documents_df(
        spark, texts, clashing=["kept", "bucket", "first", "node"]
    )
    actual = sorted(map(tuple, near_duplicate_classes(docs).collect()))
    assert actual == brute_force_near_dedup(dict(enumerate(texts)))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    expected = brute_force_near_dedup(dict(docs.select("doc_id", "text").collect()))
    assert sorted(map(tuple, near_duplicate_classes(docs).collect())) == expected


def test_candidate_pairs_scale_linearly_with_large_clusters_and_shared_passage(
    spark, monkeypatch
):
    rng = random.Random(15)
    candidate_counts = []
    original_confirmed = near_dedup._confirmed

    def count_and_confirm(candidates, *args):
        candidate_counts.append(candidates.distinct().count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    original = generate_words(rng, 100)
    passage = generate_words(rng, 60)
    texts = [" ".join(replace_random_words(rng, original, 2)) for _ in range(1500)] + [
        " ".join(original)
    ] * 1500
    texts += [" ".join(passage + generate_words(rng, 30)) for _ in range(1500)]
    deduped_rows = (
        drop_near_duplicates(create_documents_df(spark, texts))
        .select("doc_id")
        .collect()
    )
    assert sorted(doc_id for (doc_id,) in deduped_rows) == [0, *range(3000, 4500)]
    assert sum(candidate_counts) < 5 * len(texts)


def test_shared_shingles_are_counted_exactly_without_per_document_shuffle(spark):
    session, rows = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shingles_df = session.range(500, numPartitions=2).selectExpr(
        "id AS doc_id",
        "id DIV 2 AS owner",
        "concat(sequence(1L, 100L), array(1000 + id DIV 2, 2000 + id % 499)) AS shingles",
    )
    stages = capture_stage_metrics(
        session,
        lambda: rows.extend(near_dedup._count_shared_shingles(shingles_df).collect()),
    )
    assert dict(rows) == {**dict.fromkeys(range(500), 100), 0: 101, 499: 101}
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 500 * 10


def test_empty_input(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []
