"""Test source targets against hand-computed values, and sampling against targets and probabilities."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from pitchlake.llm.mixing import (
    cyclic_weights,
    plan_mixture,
    repeat_documents,
    source_targets,
)
from pitchlake.llm.queries import standard_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_partitioned_df,
    add_dirty_rows,
    tokenize,
)
from tests.support import capture_plans

DOCS_SCHEMA = "doc_id long, text string, source string"
SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "é", "\uffff", "🙂", None]
    weights = cyclic_weights(
        create_partitioned_df(spark, list(zip(sources * 2)), "source string"), (5, 2, 1)
    )
    assert dict(weights.collect()) == dict(zip(sources, [5, 2, 1] * 3))


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        # 1,500 words: "a" is capped at 200 immediately, "b" at 600 only after the first redistribution.
        (1.5, {"a": 200, "b": 600, None: 700, "unweighted": 0, "absent": 0}),
        (0.16, {"a": 100, "b": 40, None: 20, "unweighted": 0, "absent": 0}),
        (9.0, {"a": 200, "b": 600, None: 1000, "unweighted": 0, "absent": 0}),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, share, targets):
    sizes = [(1, "a", 100), (2, "b", 300), (3, None, 500), (4, "unweighted", 100)]
    weights = [
        ("a", 5.0),
        ("b", 2.0),
        (None, 1.0),
        ("absent", 3.0),
        ("unweighted", None),
    ]
    actual = source_targets(
        create_partitioned_df(spark, sizes, SIZES_SCHEMA),
        create_partitioned_df(spark, weights, WEIGHTS_SCHEMA),
        share,
        2,
    )
    assert {row.source: row.target for row in actual.collect()} == pytest.approx(
        targets
    )


def test_mix_meets_source_targets_deterministically_without_python_udfs(spark):
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS + [
        "w " * int(rng.paretovariate(1.2) * 5) for _ in range(1500)
    ]
    sources = ["hot", "hot", "hot", "a", "b", "c", "d", None]
    rows = [(n, text, rng.choice(sources)) for n, text in enumerate(texts)]
    rows += [(-1, None, "wordless"), (-2, "w " * 20_000, "single")]
    docs = create_partitioned_df(spark, add_dirty_rows(rows), DOCS_SCHEMA).selectExpr(
        "*", "'x' size", "'x' key", "'x' copies"
    )

    mixture = {}
    query_plans = capture_plans(
        spark, lambda: mixture.update(collect_by_id(standard_mix(docs)))
    )
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", query_plans)
    assert mixture == collect_by_id(standard_mix(docs.repartition(7)))

    rows_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        row = mixture[doc_id]
        assert row.size == len(tokenize(text)) and row.taken == row.copies * row.size
        assert 0 <= row.copies <= 2
        rows_by_source[source].append(row)
    total_size = sum(row.size for row in mixture.values())
    assert sum(group[0].target for group in rows_by_source.values()) == pytest.approx(
        1.5 * total_size
    )
    for group in rows_by_source.values():
        assert group[0].source_size == sum(row.size for row in group)
        target_error = abs(sum(row.taken for row in group) - group[0].target)
        assert target_error <= max(row.size for row in group) / 2
        copy_counts = [row.copies for row in group if row.size] or [0]
        assert max(copy_counts) - min(copy_counts) <= 1


def test_inclusion_is_proportional_to_preference_with_fixed_sample_size(spark):
    sizes = spark.range(30_000).selectExpr(
        "id AS doc_id", "'only' AS source", "10L AS size"
    )
    weights = create_partitioned_df(spark, [("only", 1.0)], WEIGHTS_SCHEMA)
    mixture = plan_mixture(
        sizes, weights, total_share=0.4, preference=expr("1 + doc_id % 3")
    )
    sample_counts = dict(mixture.groupBy(expr("doc_id % 3")).sum("copies").collect())
    assert sum(sample_counts.values()) == 12_000
    assert sample_counts == pytest.approx({0: 2000, 1: 4000, 2: 6000}, rel=0.06)


def test_repeat_documents_preserves_input_columns(spark):
    docs = create_partitioned_df(
        spark, [(n, f"t{n}", None) for n in range(3)], DOCS_SCHEMA
    ).selectExpr("*", "7 AS copy")
    repeated_docs = repeat_documents(
        docs, docs.selectExpr("doc_id", "doc_id AS copies")
    )
    assert repeated_docs.columns == [*docs.columns, "copy_"]
    assert sorted(map(tuple, repeated_docs.drop("source").collect())) == [
        (1, "t1", 7, 1),
        (2, "t2", 7, 1),
        (2, "t2", 7, 2),
    ]


def test_handles_empty_input(spark):
    assert standard_mix(create_partitioned_df(spark, [], DOCS_SCHEMA)).collect() == []
