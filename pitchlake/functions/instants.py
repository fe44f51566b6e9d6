"""Normalize ISO 8601 instants.

Spark's built-in cast rejects some valid formats and fills in today's date for time-only values.
"""

_CANONICAL_INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_ISO_INSTANT_PATTERN = (
    r"\A\s*(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*\z"
)


def normalize_instant(text: str) -> str:
    """Rewrite ``text`` so that a valid instant casts to a timestamp and anything else fails to.

    A valid instant has a complete calendar date in basic or extended format. Omitted time
    components default to 0, and a missing offset means UTC.
    """
    expanded = (
        f"regexp_replace({text}, r'{_ISO_INSTANT_PATTERN}', '$1-$2-$3T$4:$5:$6.$7$8')"
    )
    return rf"""CASE
        WHEN {text} RLIKE r'{_CANONICAL_INSTANT_PATTERN}' THEN {text}
        WHEN {text} RLIKE r'{_ISO_INSTANT_PATTERN}' THEN regexp_replace({expanded}, r'(?<=[T:.])(?!\d)', '00')
        ELSE 'not an instant: ' || {text}
    END"""
