"""Reference implementations of the named queries in plain DuckDB SQL.

The statements are written for clarity, not for scale, and share no code with the Spark jobs. Tests
compare the results of both. A SQL file may reference the input tables and any other SQL file in
this package by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL implementation."""
    return name in _FILES


def sql_for(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
