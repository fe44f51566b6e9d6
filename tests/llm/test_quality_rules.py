"""Tests for text quality metrics against brute force and learned rules against ground truth."""

import random
import re
from collections import Counter

import numpy as np

from pitchlake.llm.corpus import read_table
from pitchlake.llm.decision_list import learn_rules
from pitchlake.llm.quality_rules import BASE_RULE, drop_low_quality, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_partitioned_df,
    generate_words,
    tokenize,
)

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force_quality_metrics(text) -> dict:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_brute_force_and_only_base_rule_applies_without_labels(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "a\na\n\n\na \n \n \na\r\na",
        "a " * 6,
        "a b c d e " * 2,
        "a b c d e",
    ]
    texts += ["a b c d e a b c d e " + " ".join(map(str, range(n))) for n in (39, 40)]
    texts += [
        "".join(rng.choices("ab  \n#é<", k=rng.randrange(300))) for _ in range(100)
    ]
    texts.append(" ".join(generate_words(rng, 150_000)))
    docs = create_documents_df(
        spark, texts, clashing=["n_words", "kept", "bad", "quality"]
    )
    results = collect_by_id(
        evaluate_quality(docs, create_partitioned_df(spark, [], LABELS_SCHEMA))
    )
    assert len(results) == len(texts)
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        assert brute_force_quality_metrics(text).items() <= row.asDict().items()
        assert row.kept != row.base_failed
        assert row.rejected_by == (BASE_RULE if row.base_failed else None)


def test_learned_rules_recover_ground_truth_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_examples(count):
        features = {name: rng.random(count) for name in ("a", "b", "c", "noise")}
        return features, (features["a"] > 0.9) | (
            (features["b"] <= 0.3) & (features["c"] > 0.6)
        )

    train_features, train_labels = generate_examples(6000)
    rules = learn_rules(train_features, train_labels ^ (rng.random(6000) < 0.03))
    test_features, test_labels = generate_examples(4000)
    assert len(rules) <= 4
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
        )
        > 0.99
    )


def test_learns_no_rules_from_noise_constant_features_or_single_class():
    rng = np.random.default_rng(1)
    assert learn_rules({"a": rng.random(3000)}, rng.random(3000) < 0.1) == []
    assert learn_rules({"a": np.ones(30)}, np.arange(30) < 20) == []
    assert learn_rules({"a": np.arange(30.0)}, np.ones(30, bool)) == []


def test_predictions_match_holdout_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions_df = evaluate_quality(
        docs, labels.filter("doc_id % 2 = 0"), max_training_rows=150
    )
    holdout_df = predictions_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    assert holdout_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_filter_leaves_retained_rows_unchanged(spark):
    rng = random.Random(2)
    texts = [
        (" | " if n % 4 == 0 else " ").join(generate_words(rng, 40)) for n in range(80)
    ] + [None]
    labels = [(n, int(n % 4 != 0)) for n in range(40)] + [
        (1, 0),
        (1, 1),
        (41, None),
        (None, 0),
    ]
    docs = create_documents_df(spark, texts, clashing=["kept"])
    filtered_df = drop_low_quality(
        docs, create_partitioned_df(spark, labels, LABELS_SCHEMA)
    )
    assert sorted(filtered_df.collect()) == [
        (n, texts[n], "extra") for n in range(80) if n % 4
    ]


def test_empty_input(spark):
    assert (
        evaluate_quality(
            create_documents_df(spark, []),
            create_partitioned_df(spark, [(1, 0)], LABELS_SCHEMA),
        ).collect()
        == []
    )
