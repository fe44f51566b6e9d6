"""Format conversations for fine-tuning and parse them back, using only Spark expressions.

A conversation is rendered as ``<s>`` followed by one block per run of turns with the same role::

    <s>[SYS]be brief[/SYS][INST]hello[MORE]anyone there?[/INST][ANS]yes</s>

``[MORE]`` separates the turns merged into a block, and any other role is written as
``[ROLE]name[SAYS]text[/ROLE]``. Texts and role names are escaped by inserting a backslash after the
first character of each control string and after each backslash, which prevents marker injection.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF32_BE
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    decode,
    element_at,
    encode,
    expr,
    flatten,
    format_string,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

BEGIN, MORE = "<s>", "[MORE]"
OTHER_ROLE = "[ROLE]"
SAYS = "[SAYS]"
OTHER_END = "[/ROLE]"
ROLE_START_MARKERS = {"system": "[SYS]", "user": "[INST]", "assistant": "[ANS]"}
ROLE_END_MARKERS = {"system": "[/SYS]", "user": "[/INST]", "assistant": "</s>"}
CONTROL_STRINGS = (
    BEGIN,
    MORE,
    OTHER_ROLE,
    SAYS,
    OTHER_END,
    *ROLE_START_MARKERS.values(),
    *ROLE_END_MARKERS.values(),
)

_CONTROL_PREFIX_PATTERN = "|".join(
    f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS
)
_SPANS_TYPE = "array<struct<start: int, length: int>>"

# Appending to an array copies it, so aggregate within pages of this many turns, then across pages.
_TURNS_PER_PAGE = 256


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int | None = None
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``formatted`` text and the ``loss_spans`` to train on.

    Each span gives the zero-based ``start`` and ``length``, in code points, of one ``trained_role``
    text as it appears in ``formatted``. Turns are ordered by ``turn`` (nulls last), then by role and
    text; duplicate rows are kept. Null roles and texts are treated as empty, and rows with a null
    id form their own conversation.

    Each row holds a whole conversation. If that could be too large, set ``turns_per_part`` to split
    it by turn number into rows that are formatted in separate tasks and numbered by ``part``.
    """
    entry = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    keys = ["conv_id"]
    if turns_per_part:
        turns = turns.withColumn("part", expr(f"turn DIV {turns_per_part:d}"))
        keys.append("part")
    # Repartition first, since map-side aggregation would not reduce the shuffle size.
    partitioned = turns.select(*keys, entry.alias("entry")).repartition(*keys)
    ordered = partitioned.groupBy(*keys).agg(
        sort_array(collect_list("entry")).alias("turns")
    )
    pages = ordered.select(
        *keys, _format_pages(col("turns"), trained_role).alias("pages")
    )
    concatenated = pages.select(*keys, _concat_pages(col("pages")).alias("whole"))
    return concatenated.selectExpr(
        *keys, "whole.text AS formatted", "whole.spans AS loss_spans"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text`` structs."""
    body = substr(formatted, lit(len(BEGIN) + 1))
    blocks = split(body, _build_marker_pattern(*ROLE_END_MARKERS.values(), OTHER_END))
    return flatten(transform(F.slice(blocks, 1, size(blocks) - 1), _parse_block))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return all text covered by the loss mask, unescaped and concatenated."""

    def extract_spans(utf32_bytes: Column) -> Column:
        parts = transform(
            loss_spans,
            lambda span: substring(
                utf32_bytes, 4 * span["start"] + 1, 4 * span["length"]
            ),
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
        texts = transform(
            parts, lambda part: decode(concat(lit(BOM_UTF32_BE), part), "UTF-32")
        )
        return _unescape(array_join(texts, ""))

    # UTF-32 uses four bytes per code point, so spans are located without scanning preceding text.
    return transform(array(encode(formatted, "UTF-32")), extract_spans)[0]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the parsed content, to audit a formatted table."""
    parsed = formatted.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        loss_text(col("formatted"), col("loss_spans")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _format_pages(turns: Column, trained_role: str) -> Column:
    """Aggregate each page of turns into its text, loss spans and the role of its unclosed block."""

    def add_turn(acc: Column, turn: Column) -> Column:
        new_block = concat(_end_marker(acc.role), _start_marker(turn.role))
        prefix = concat(
            acc.text, when(acc.role == turn.role, MORE).otherwise(new_block)
        )
        span = struct(length(prefix).alias("start"), length(turn.text).alias("length"))
        spans = when(turn.role == trained_role, array_append(acc.spans, span))
        return _build_format_state(
            concat(prefix, turn.text), spans.otherwise(acc.spans), turn.role
        )

    def format_page(offset: Column) -> Column:
        page = transform(
            F.slice(turns, offset + 1, _TURNS_PER_PAGE),
            lambda turn: struct(
                turn.role.alias("role"), _escape(turn.text).alias("text")
            ),
        )
        initial_state = _build_format_state(
            lit(""), array(), get(turns, offset - 1).role
        )
        return aggregate(page, initial_state, add_turn)

    return transform(
        sequence(lit(0), size(turns) - 1, lit(_TURNS_PER_PAGE)), format_page
    )


def _concat_pages(pages: Column) -> Column:
    def append_offset(offsets: Column, page: Column) -> Column:
        return array_append(offsets, element_at(offsets, -1) + length(page.text))

    def shift_spans(page: Column, offset: Column) -> Column:
        return transform(
            page.spans, lambda span: span.withField("start", span.start + offset)
        )

    offsets = aggregate(pages, array(lit(len(BEGIN))), append_offset)
    spans = flatten(zip_with(pages, F.slice(offsets, 1, size(pages)), shift_spans))
    last_role = element_at(pages, -1).role
    text = concat(lit(BEGIN), array_join(pages.text, ""), _end_marker(last_role))
    return _build_format_state(text, spans, last_role)


def _build_format_state(text: Column, spans: Column, role: Column) -> Column:
    return struct(
        text.alias("text"), spans.cast(_SPANS_TYPE).alias("spans"), role.alias("role")
    )


def _start_marker(role: Column) -> Column:
    custom_marker = concat(lit(OTHER_ROLE), _escape(role), lit(SAYS))
    return coalesce(_map_lookup(ROLE_START_MARKERS.items(), role), custom_marker)


def _end_marker(role: Column) -> Column:
    """Return the end marker for ``role``, or an empty string if it is null (before the first block)."""
    marker = coalesce(_map_lookup(ROLE_END_MARKERS.items(), role), lit(OTHER_END))
    return when(role.isNull(), "").otherwise(marker)


def _parse_block(block: Column) -> Column:
    start_marker = concat(substring_index(block, "]", 1), lit("]"))
    custom_role = substr(substring_index(block, SAYS, 1), lit(len(OTHER_ROLE) + 1))
    role = coalesce(
        _map_lookup(map(reversed, ROLE_START_MARKERS.items()), start_marker),
        _unescape(custom_role),
    )
    texts = split(
        split(block, _build_marker_pattern(*ROLE_START_MARKERS.values(), SAYS), 2)[1],
        _build_marker_pattern(MORE),
    )
    return transform(
        texts, lambda text: struct(role.alias("role"), _unescape(text).alias("text"))
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, rf"(?=[\\<\[])(\\|{_CONTROL_PREFIX_PATTERN})", r"$1\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def _map_lookup(pairs: Iterable[Iterable[str]], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(part) for pair in pairs for part in pair)), key
    )


def _build_marker_pattern(*markers: str) -> str:
    return rf"(?=[<\[])(?:{'|'.join(map(re.escape, markers))})"
