"""Test alignment against reference Smith-Waterman scores, and leak detection on synthetic items."""

import random

import numpy as np

from pitchlake.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    Sequences,
    local_alignment_scores,
)
from pitchlake.llm.corpus import read_table
from pitchlake.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_partitioned_df,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def textbook_score(item, passage) -> int:
    best_score = 0
    previous_row = [0] * (len(passage) + 1)
    for item_token in item:
        row = [0]
        for j, passage_token in enumerate(passage):
            diagonal_score = previous_row[j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            row.append(max(0, diagonal_score, previous_row[j + 1] + GAP, row[-1] + GAP))
        best_score = max(best_score, *row)
        previous_row = row
    return best_score


def test_alignment_scores_match_reference_implementation():
    rng = np.random.default_rng(16)
    tokens = rng.integers(0, 4, 200)
    batches = [
        Sequences(tokens, rng.integers(0, 150, 300), rng.integers(1, 30, 300))
        for _ in "ab"
    ]
    token_lists = [
        [tokens[start : start + n].tolist() for start, n in zip(*batch[1:])]
        for batch in batches
    ]
    assert local_alignment_scores(*batches).tolist() == list(
        map(textbook_score, *token_lists)
    )


def test_flags_edited_copies_but_not_superficial_matches(spark):
    rng = random.Random(17)
    items = [generate_words(rng, 40) for _ in range(8)] + [
        ["which", "of", "these"] + generate_words(rng, 3)
    ]

    def pad_with_filler(words: list[str], prefix_length: int = 50) -> str:
        return " ".join(
            generate_words(rng, prefix_length) + words + generate_words(rng, 20)
        )

    leaks = [
        (0, " ".join(items[0])),
        (1, pad_with_filler([f"“{word.upper()},”" for word in items[1]])),
        (
            2,
            pad_with_filler(
                ["other" if n % 4 == 3 else word for n, word in enumerate(items[2])]
            ),
        ),
        (3, pad_with_filler([word for n, word in enumerate(items[3]) if n % 5])),
        (
            4,
            pad_with_filler(
                [
                    f"{word} well" if n % 4 == 0 else word
                    for n, word in enumerate(items[4])
                ]
            ),
        ),
        (5, pad_with_filler(items[5][20:] + items[5][:20], prefix_length=120_000)),
        (8, pad_with_filler(items[8])),
    ]
    # An item that leaked so often that none of its n-grams is rare in the corpus.
    leaks += [
        (6, pad_with_filler(["x" if n % 7 == 6 else w for n, w in enumerate(items[6])]))
    ] * 300
    clean_texts = EDGE_CASE_TEXTS + [
        pad_with_filler(items[7][:9]),
        pad_with_filler(rng.sample(items[7], 40)),
    ]
    clean_texts += [pad_with_filler(["so", "it", "is"])] + [
        pad_with_filler(["which", "of", "these"]) for _ in range(200)
    ]
    rows = [(n, " ".join(item)) for n, item in enumerate(items)]
    rows += [
        rows[1],
        (50, rows[0][1]),
        (51, None),
        (52, ""),
        (53, "so it is"),
        (None, "y z " * 9),
    ]
    docs = create_documents_df(
        spark, [text for _, text in leaks] + clean_texts, clashing=["item_id", "items"]
    )

    flags = collect_by_id(
        flag_contamination(docs, create_partitioned_df(spark, rows, ITEMS_SCHEMA))
    )
    actual = [(flags[n].contaminated, flags[n].item_id) for n in range(len(flags))]
    assert actual == [(True, item_id) for item_id, _ in leaks] + [(False, None)] * len(
        clean_texts
    )
    assert [(flags[n].n_items, flags[n].similarity) for n in (0, 1)] == [
        (2, 1.0),
        (1, 1.0),
    ]


def test_flags_edited_copies_regardless_of_document_frequency(spark):
    rng = random.Random(22)
    rows = []
    texts = []
    expected = []
    # Replace every fourth word, or enough words that only one 3-gram remains intact.
    for edited_positions, score in [(range(3, 25, 4), 32), (range(3, 25, 3), 27)]:
        for num_copies in (1, 50, 1000):
            item = generate_words(rng, 25)
            edited = [
                "other" if n in edited_positions else word
                for n, word in enumerate(item)
            ]
            texts += [
                " ".join(generate_words(rng, 30, "x y z") + edited)
                for _ in range(num_copies)
            ]
            expected += [(True, len(rows), score / 50)] * num_copies
            rows.append((len(rows), " ".join(item)))

    flags = collect_by_id(
        flag_contamination(
            create_documents_df(spark, texts),
            create_partitioned_df(spark, rows, ITEMS_SCHEMA),
        )
    )
    actual = [
        (row.contaminated, row.item_id, row.similarity)
        for _, row in sorted(flags.items())
    ]
    assert sum(row.contaminated for row in flags.values()) == len(texts)
    assert actual == expected


def test_drops_sample_documents_containing_benchmark_items(spark, sample_dir):
    docs, benchmark = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    items = [row.text for row in benchmark.collect()]
    clean_rows = {
        row for row in docs.collect() if not any(item in row.text for item in items)
    }
    assert len(clean_rows) < docs.count()
    assert set(drop_contaminated(docs, benchmark).collect()) == clean_rows


def test_handles_empty_input(spark):
    text = "a b c d e f g h i"
    assert not flag_contamination(
        create_documents_df(spark, []),
        create_partitioned_df(spark, [(1, text)], ITEMS_SCHEMA),
    ).collect()
    (row,) = flag_contamination(
        create_documents_df(spark, [text]),
        create_partitioned_df(spark, [], ITEMS_SCHEMA),
    ).collect()
    assert tuple(row) == (0, False, 0, None, 0.0)
