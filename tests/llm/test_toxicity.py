"""Tests for the label model on simulated labeling functions and for scores on holdout labels.

The toxic texts in this module are synthetic test data.
"""

import random
import zlib

import numpy as np
import pytest

from pitchlake.llm.corpus import read_table
from pitchlake.llm.queries import HOLDOUT_CONDITION, toxicity_scores
from pitchlake.llm.toxicity import fit_and_score, score_toxicity
from pitchlake.llm.weak_supervision import fit_label_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_partitioned_df,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_corpus(toxic_terms: str, num_docs: int) -> list[str]:
    """Generate random texts, adding three toxic terms to every eighth one."""
    rng, texts = random.Random(18), []
    for doc_id in range(num_docs):
        words = generate_words(rng, 80) + rng.choices(
            toxic_terms.split(), k=3 * (doc_id % 8 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts


def test_label_model_estimates_precisions_and_correlations_without_labels():
    rng = np.random.default_rng(19)
    true_labels = rng.random(60_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5], [0.02, 0.01, 0.05, 0.15]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    correlated_votes = votes[:, 3] ^ (rng.random(len(true_labels)) < 0.03)
    votes = np.column_stack([votes, correlated_votes]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    precisions = [true_labels[lf_votes == 1].mean() for lf_votes in votes.T]
    assert model.precisions == pytest.approx(precisions, abs=0.08)
    assert model.parents[4] == 3 or model.parents[3] == 4
    assert model.correlations[3, 4] > 0.8 and abs(model.correlations[0, 3]) < 0.1
    predictions = model.posterior(votes) > 0.5
    majority_vote = votes.sum(axis=1) > 2
    assert np.mean(predictions == true_labels) > np.mean(majority_vote == true_labels)


def test_handwritten_labeling_functions_detect_toxicity_without_labels(spark):
    texts = generate_corpus("Idiot! moron loser scum pathetic TRASH", 400)
    _, scores = fit_and_score(
        create_documents_df(spark, texts),
        create_partitioned_df(spark, [], LABELS_SCHEMA),
    )
    assert {n for n, row in collect_by_id(scores).items() if row.predicted} == set(
        range(0, 400, 8)
    )


def test_mines_unknown_toxic_terms_without_bias_from_duplicates(spark):
    texts = generate_corpus("zorg blëk fnord quux", 600)
    texts += [f"harmless pleasant {texts[0]} {n}" for n in range(100)]
    labels = [(n, int(n % 8 == 0 or n >= 600)) for n in range(300, 700)]
    labels += [(1, None), (None, 1), (304, 0)]
    docs = create_documents_df(spark, texts, clashing=["toxic", "score", "words"])
    model, scores = fit_and_score(
        docs, create_partitioned_df(spark, labels, LABELS_SCHEMA), max_training_rows=500
    )
    assert collect_by_id(scores.filter("predicted = 1 AND doc_id < 300")).keys() == set(
        range(0, 300, 8)
    )

    toxic_suffix_text = " ".join(
        generate_words(random.Random(20), 100_000) + ["zorg", "fnord"] * 1000
    )
    new_scores = collect_by_id(
        score_toxicity(
            create_documents_df(
                spark, [toxic_suffix_text, "harmless pleasant", *EDGE_CASE_TEXTS]
            ),
            model,
        )
    )
    assert [n for n, row in new_scores.items() if row.predicted] == [0]
    assert (
        all(0 <= row.score <= 1 for row in new_scores.values())
        and new_scores[2].score == new_scores[3].score
    )


def test_mines_every_term_of_large_toxic_vocabulary(spark):
    rng = random.Random(24)
    term_groups = [
        [f"zorg{group:03}{letter}" for letter in "abcd"] for group in range(300)
    ]
    texts = [
        " ".join(generate_words(rng, 20) + terms)
        for terms in term_groups * 10 + [[]] * 9000
    ]
    labels = [(n, int(n < 3000)) for n in range(len(texts))]
    model, _ = fit_and_score(
        create_documents_df(spark, texts),
        create_partitioned_df(spark, labels, LABELS_SCHEMA),
    )

    unseen_docs = create_documents_df(
        spark,
        [
            " ".join(generate_words(rng, 20) + terms)
            for terms in term_groups + [[]] * 300
        ],
    )
    flagged = collect_by_id(score_toxicity(unseen_docs, model).filter("predicted = 1"))
    assert sorted(flagged) == list(range(300))
    assert {term for terms in term_groups for term in terms} <= set(model.vocabulary)


def test_training_drops_duplicates_but_keeps_texts_with_shared_passage(spark):
    rng = random.Random(25)
    passage = generate_words(rng, 60)
    original = generate_words(rng, 80) + ["harmless"]
    # Mining a term takes at least two examples, so both texts for each term must be retained.
    toxic_terms = [f"zorg{n}" for n in range(20)]
    toxic_docs = [
        passage + generate_words(rng, 30) + [term] for term in toxic_terms * 2
    ]
    toxic_docs += [original] * 3
    toxic_docs += [
        [word if pos % 16 != n else "other" for pos, word in enumerate(original)]
        for n in (4, 8, 12)
    ]
    texts = [
        " ".join(words)
        for words in toxic_docs + [generate_words(rng, 80) for _ in range(200)]
    ]
    labels = [(n, int(n < len(toxic_docs))) for n in range(len(texts))]
    model, _ = fit_and_score(
        create_documents_df(spark, texts),
        create_partitioned_df(spark, labels, LABELS_SCHEMA),
    )
    assert len(set(toxic_terms) & set(model.vocabulary)) == len(toxic_terms)
    assert "harmless" not in model.vocabulary


def test_predicts_holdout_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_table(spark, sample_dir, "labels")
    scores = collect_by_id(toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    is_correct = [
        scores[row.doc_id].predicted == row.toxic
        for row in labels.filter(HOLDOUT_CONDITION).collect()
    ]
    assert np.mean(is_correct) > 0.93

    flipped_labels = labels.selectExpr(
        "doc_id", "quality", f"IF({HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_docs = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    text_only_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == scores


def test_empty_input(spark):
    assert (
        fit_and_score(
            create_documents_df(spark, []),
            create_partitioned_df(spark, [(1, 1)], LABELS_SCHEMA),
        )[1].collect()
        == []
    )
