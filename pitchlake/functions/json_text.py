"""Spark SQL expressions for validating and parsing JSON text."""

from uuid import uuid4

# Randomized to avoid collisions with the input. The sentinel marks the true end of the input, and
# the marker delimits both ends of a number that was wrapped in quotes.
_END_SENTINEL = f"end_{uuid4().hex}"
_NUMBER_MARKER = uuid4().hex

_UNLIMITED = 2**31 - 1
_STRICT_SYNTAX = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'maxNestingDepth', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}',"
    f" 'maxStringLen', '{_UNLIMITED}')"
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Skips whole strings and plain integers (group 1), then captures any other number.
_PLAIN_INTEGER = r"(?!-0)-?\d{1,18}+(?![\d.eE])"
_NEXT_NON_PLAIN_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_PLAIN_INTEGER})*+)(-?\d[\d.eE+-]*+)'
)

# Skips everything (group 1) before the next key that may be too long to parse, then captures it.
_LONG_STRING_LOOKAHEAD = (
    r'(?="(?:[^"\\]{0,40}+\\.){1000}|"(?:[^"\\]{0,40}+\\.)*+[^"\\]{41})'
)
_NEXT_LONG_KEY = (
    rf'\G((?:[^"]++|(?!{_LONG_STRING_LOOKAHEAD}{_STRING}\s*+:){_STRING})*+)({_STRING})'
)

# Matches everything up to and including the next bracket outside a string.
_THROUGH_NEXT_BRACKET = rf'(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]?'

# The variant parser is recursive and rejects 1,000 nesting levels. No queried path is nearly this deep.
_MAX_READ_DEPTH = 500


def is_valid_json(text: str) -> str:
    """True if ``text`` is exactly one JSON value in strict syntax; false otherwise, never null.

    There is no limit on nesting depth or on the length of numbers, strings and keys.

    Spark's JSON functions stop after the first value and ignore trailing content, so the text is
    wrapped in an array whose last element must be the sentinel, and is only tokenized. A single
    parse validates a typical object. The few remaining inputs must parse both as an object member's
    value and as an array's contents, which only a single value can do.
    """

    def parses_with_sentinels(*parts: str) -> str:
        terminated = ", ',', ".join(
            f"""{part}, ',{{"{_END_SENTINEL}":true}}'""" for part in parts
        )
        schema = f"array<struct<{_END_SENTINEL}:boolean>>"
        sentinels = f"from_json(concat('[', {terminated}, ']'), '{schema}', {_STRICT_SYNTAX}).{_END_SENTINEL}"
        return f"{sentinels} <=> array({', '.join(['NULL, true'] * len(parts))})"

    is_single_value = parses_with_sentinels(
        """'{"":', value, '}'""", """'{"":[', value, ']}'"""
    )
    return f"({parses_with_sentinels(text)} OR exists(array({_rewrite_long_keys(text)}), value -> {is_single_value}))"


def parse_preserving_numbers(text: str) -> str:
    """Parse valid JSON into a variant, storing numbers the parser would reformat as marked strings.

    :func:`restore_numbers` removes the markers. A document that exceeds the parser's limits is
    parsed without its oversized keys and its deepest nesting levels.
    """
    quoted = f"""regexp_replace({text}, r'{_NEXT_NON_PLAIN_NUMBER}', '$1"{_mark_number("$2")}"')"""
    sanitized = _truncate_nesting(_rewrite_long_keys("quoted"))
    parsed = f"coalesce(try_parse_json(quoted), parse_json({sanitized}))"
    return f"transform(array({quoted}), quoted -> {parsed})[0]"


def restore_numbers(text: str) -> str:
    """Restore the original number literals in text extracted from :func:`parse_preserving_numbers`."""
    return f"""regexp_replace({text}, '"?{_mark_number("([^ ]*)")}"?', '$1')"""


def is_integer(text: str, sql_type: str) -> str:
    """True if ``text`` is an integer that fits ``sql_type``, with optional sign and space padding."""
    return rf"({text} RLIKE r'\A *[+-]?[0-9]+ *\z' AND try_cast({text} AS {sql_type}) IS NOT NULL)"


def _mark_number(number: str) -> str:
    return f"{_NUMBER_MARKER} {number} {_NUMBER_MARKER}"


def _rewrite_long_keys(text: str) -> str:
    """Rewrite long keys as values, which have no length limit, without changing JSON validity."""
    return f"""regexp_replace({text}, r'{_NEXT_LONG_KEY}', '$1"":$2,""')"""


def _truncate_nesting(text: str) -> str:
    """Empty the arrays and objects at depth ``_MAX_READ_DEPTH`` in valid JSON."""
    depth = "so_far.depth + decode(right(part, 1), '[', 1, '{', 1, ']', -1, '}', -1, 0)"
    truncated_text = f"""CASE
        WHEN so_far.depth < {_MAX_READ_DEPTH} THEN so_far.text || part
        WHEN {depth} < {_MAX_READ_DEPTH} THEN so_far.text || right(part, 1)
        ELSE so_far.text
    END"""
    return f"""aggregate(
        regexp_extract_all({text}, r'{_THROUGH_NEXT_BRACKET}', 0),
        named_struct('depth', 0, 'text', ''),
        (so_far, part) -> named_struct('depth', {depth}, 'text', {truncated_text})
    ).text"""
