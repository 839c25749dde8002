"""Reference SQL definitions of the queries under the default rules.

Each definition lives in the `sql` directory of its query's package. They are written for DuckDB
and not optimized for scale. The tests compare the Spark results against them.

A statement declares its dependencies in `-- uses: a, b` lines. To run another definition against
modified tables, it inlines that definition with a `$name` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by `name`."""
    headers = re.findall(r"^-- uses:(.*)", _load_statements()[name], flags=re.MULTILINE)
    direct_deps = " ".join(headers).replace(",", " ").split()
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep)
        ),
        name,
    ]


def list_definition_names() -> set[str]:
    return set(_load_statements())


def expand_references(statement: str) -> str:
    """Replace each `$name` placeholder with its SQL definition."""
    return re.sub(r"\$(\w+)", lambda match: get_sql_definition(match[1]), statement)


def get_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement over views named after the input tables."""
    clauses = (
        f"{cte} AS MATERIALIZED (\n{expand_references(_load_statements()[cte])})"
        for cte in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(clauses) + f"\nSELECT * FROM {name}"
