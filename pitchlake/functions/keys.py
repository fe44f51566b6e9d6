"""Expressions for object storage keys and warehouse row keys."""

# Placeholder for a null surrogate key component. Keys in existing reports depend on this value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: str) -> str:
    """Build a deterministic, non-null key: the hex MD5 of ``parts`` as strings joined by ``-``."""
    string_parts = ", ".join(
        f"coalesce(string({part}), '{NULL_KEY_PART}')" for part in parts
    )
    return f"md5(concat_ws('-', {string_parts}))"


def date_key(date: str) -> str:
    """Convert a date to a yyyyMMdd integer key."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def object_key(
    league: str = "league", season: str = "season", resource: str = "resource"
) -> str:
    """Build a document's object key: ``{league}/{season}/{league}_{resource}_{season}.json``."""
    file_name = f"concat({league}, '_', {resource}, '_', {season}, '.json')"
    return f"concat({league}, '/', {season}, '/', {file_name})"
