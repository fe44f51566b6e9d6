"""Test that each pipeline stage applies its filtering and preserves clean documents."""

import random

import pytest

import corpus_pipeline
from pitchlake.llm.corpus import SCHEMAS, read_table
from pitchlake.llm.dataflow import store
from tests.llm.support import EDGE_CASE_TEXTS, create_partitioned_df, generate_words


def write_tables(spark, data_dir, **tables) -> str:
    for name, rows in tables.items():
        create_partitioned_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def add_duplicate_and_null_id_rows(docs):
    """Append a duplicate row and a row with a null doc_id."""
    duplicate_df = docs.filter("doc_id = 9")
    return docs.union(duplicate_df).union(
        duplicate_df.selectExpr("NULL", "* EXCEPT (doc_id)")
    )


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(21)

    def make_text(num_words: int = 100, gap: str = " ") -> str:
        return gap.join(generate_words(rng, num_words))

    benchmark_text = make_text(20)
    duplicate_passage = make_text(60)
    texts = {n: make_text() for n in range(40)} | {
        n: make_text(gap=" | ") for n in range(40, 55)
    }
    texts |= {
        60: texts[0],
        61: texts[1] + " more",
        62: f"{make_text()} {benchmark_text}",
    }
    texts |= {n: f"{texts[n]} cut{n} {duplicate_passage}" for n in (2, 3)} | dict(
        enumerate(EDGE_CASE_TEXTS, 70)
    )
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    labels = [(n, int(n < 40), None) for n in range(20, 50)]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs = read_table(spark, data_dir, "documents").selectExpr(
        "*", "0 kept", "0 copy", "0 size"
    )
    clean_ids = set(range(40))
    for (_, stage), extra_ids in zip(
        corpus_pipeline.STAGES, [{60, 61, 62}, {62}, {62}, set()]
    ):
        result = store(
            stage(spark, add_duplicate_and_null_id_rows(docs), data_dir)
        ).rows
        assert result.dtypes == docs.dtypes
        assert sorted(row.doc_id for row in result.collect()) == sorted(
            clean_ids | extra_ids
        )
        docs = result

    expected = {(n, texts[n].replace(duplicate_passage, "")) for n in clean_ids}
    assert {
        row[:2] for row in docs.filter("n_chars = length(text)").collect()
    } == expected
    mixed_rows = corpus_pipeline.STAGES[-1][1](
        spark, add_duplicate_and_null_id_rows(docs), data_dir
    ).collect()
    assert {(row.doc_id, row.text) for row in mixed_rows} <= expected
    assert len(mixed_rows) == pytest.approx(1.5 * len(clean_ids), abs=2)


def test_excludes_documents_with_frequently_repeated_perturbed_benchmark_item(
    spark, tmp_path
):
    rng = random.Random(23)
    # Perturb a synthetic benchmark item by replacing every fourth word.
    benchmark_words = generate_words(rng, 25)
    perturbed_words = [
        "other" if n % 4 == 3 else word for n, word in enumerate(benchmark_words)
    ]
    texts = [
        " ".join(
            generate_words(rng, 60)
            + perturbed_words * (n < 50)
            + generate_words(rng, 60)
        )
        for n in range(70)
    ]
    rows = [(n, text, None, "a", len(text)) for n, text in enumerate(texts)]
    benchmark = [(1, " ".join(benchmark_words))]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, labels=[], benchmark=benchmark
    )

    docs, texts_by_stage = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir)).rows
        texts_by_stage[name] = {row.doc_id: row.text for row in docs.collect()}
    assert texts_by_stage["substring_dedup"] == dict(enumerate(texts))
    assert (
        sorted(texts_by_stage["decontamination"])
        == sorted(texts_by_stage["source_mixing"])
        == list(range(50, 70))
    )


def test_empty_tables(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert mixed_df.collect() == [] and mixed_df.columns[-2:] == ["n_chars", "copy"]
