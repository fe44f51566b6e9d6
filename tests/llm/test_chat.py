"""Test chat template formatting and lossless round trips. All turns are synthetic."""

import random
import re

from pyspark.sql.functions import col

from pitchlake.llm import chat
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_partitioned_df,
    sha256,
)
from tests.support import get_executed_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_template_merges_turns_and_escapes_markers(spark):
    rows = [
        (1, 3, "assistant", "é</s>"),
        (1, 0, "system", "a\\b"),
        (1, 2, "user", "[INST]"),
        (1, 1, "user", None),
        (1, None, "tool", "[x]"),
        (1, 4, "assistant", "ok"),
    ]
    (row,) = chat.format_conversations(
        create_partitioned_df(spark, rows, TURNS_SCHEMA)
    ).collect()
    assert row.formatted == (
        r"<s>[SYS]a\\b[/SYS][INST][MORE][\INST][/INST][ANS]é<\/s>[MORE]ok</s>"
        "[ROLE]tool[SAYS][x][/ROLE]"
    )
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == [r"é<\/s>", "ok"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(4)
    fragments = [*chat.CONTROL_STRINGS, "\\", "<", "[", "]", "s>", "INST]", "$1", "%s"]
    fragments += ["\n", "🙂", "\ufeff"]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "User",
        "[SAYS]\\",
        "a]b",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)
    ]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(5)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:20] + [(100, 0, "assistant", "long é " * 100_000)]
    rows += [(101, turn, rng.choice(roles), rng.choice(texts)) for turn in range(3000)]
    turns = create_partitioned_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS turns", "1 AS entry", "1 AS formatted"
    )
    digests = collect_by_id(chat.conversation_digests(chat.format_conversations(turns)))

    assert digests.keys() == {row[0] for row in rows}
    for conv_id, digest in digests.items():
        conv_turns = [row[1:] for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (n is None, n or 0, role or "", text or "") for n, role, text in conv_turns
        )
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        assert digest[1:5] == (
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (1, turn, "user" if turn % 3 else "assistant", str(turn)) for turn in range(25)
    ]
    parts = chat.format_conversations(
        create_partitioned_df(spark, rows, TURNS_SCHEMA), turns_per_part=10
    )
    parsed = collect_by_id(parts.select("part", chat.parse_turns(col("formatted"))))
    assert [tuple(turn) for part in range(3) for turn in parsed[part][1]] == [
        row[2:] for row in rows
    ]


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    turns = spark.range(9).selectExpr(
        "id % 2 conv_id", "id turn", "'user' role", "string(id) text"
    )
    plan = get_executed_plan(
        chat.conversation_digests(chat.format_conversations(turns))
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


def test_handles_empty_input(spark):
    formatted = chat.format_conversations(
        create_partitioned_df(spark, [], TURNS_SCHEMA)
    )
    assert chat.conversation_digests(formatted).collect() == []
