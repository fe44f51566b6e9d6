"""Small synthetic corpora for testing the text operators."""

import hashlib
import random
import re

import pyarrow as pa

from pitchlake.llm.texts import WORD_PATTERN

# Null, empty and blank texts, whitespace variants, multibyte characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "One  two\tthree\r\nfour",
    "no\xa0break em\x85next \x00 \x1f \ufeffmark",
    "ÉTÉ été 漢字 🙂🙂 e\u0301",
    "x" * 5000,
]


def tokenize(text) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def sha256(content) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_words(
    rng: random.Random, count: int, syllables="ka lo mi ré tun sha pe or vi 字"
) -> list[str]:
    """Generate random words from ``syllables``. Shorter words repeat more often."""
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(count)]


def create_partitioned_df(spark, rows, schema: str, num_partitions: int = 3):
    """Create a multi-partition DataFrame from tuples."""
    column_names = [field.split()[0] for field in schema.split(",")]
    if not rows:
        return spark.createDataFrame([], schema)
    table = pa.table(dict(zip(column_names, map(list, zip(*rows)))))
    return spark.createDataFrame(table, schema).repartition(num_partitions)


def add_dirty_rows(rows: list[tuple]) -> list[tuple]:
    """Add rows that must not affect results: exact duplicates, null ids and a duplicate id with nulls."""
    null_id_rows = [(None, *row[1:]) for row in rows[:40]]
    return (
        rows + rows[:40] + null_id_rows + [(rows[-1][0], *[None] * (len(rows[-1]) - 1))]
    )


def create_documents_df(spark, texts, clashing=()):
    """Create a documents DataFrame from a dict of texts by id, or from a list using indexes as ids.

    If ``clashing`` is given, add a dummy column for each name to test column name collisions, along
    with the rows from :func:`add_dirty_rows`.
    """
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    rows = add_dirty_rows(rows) if clashing else rows
    extra_columns = [f"'extra' AS `{name}`" for name in clashing]
    return create_partitioned_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", *extra_columns
    )


def collect_by_id(df) -> dict:
    """Collect rows into a dict keyed by the first column, asserting that its values are unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def generate_overlapping_texts(seed: int, count: int) -> list:
    """Generate texts with shared passages of varying length, duplicates, periodic runs and edge cases."""
    rng = random.Random(seed)
    word_pool = generate_words(rng, 3000)
    common_passage = generate_words(rng, 60)
    texts = (
        EDGE_CASE_TEXTS
        + ["a " * 35, "b " * 36, "c " * 900, "d e " * 40, "f " * 20 + "g " * 20] * 2
    )
    texts += [
        "h " * 35,
        "i " * 36,
        "j k l " * 13,
        "y" * 49,
        "y" * 49,
        "z" * 50,
        "z" * 3000,
    ]
    for i in range(count):
        words = common_passage[:] if i % 3 == 0 else []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(word_pool))
            words = (
                generate_words(rng, rng.randrange(30))
                + words
                + word_pool[start : start + rng.randint(5, 90)]
            )
        separators = rng.choices([" ", "\n", " \t "], [40, 1, 1], k=len(words))
        texts.append(
            "".join(word + separator for word, separator in zip(words, separators))
        )
    texts += rng.choices(texts, k=count // 4) + [texts[-1]] * (count // 2)
    rng.shuffle(texts)
    return texts
