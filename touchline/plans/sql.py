"""Independent reference implementations of the jobs in DuckDB SQL, used by the tests to verify the jobs' results.

Each statement is a `.sql` file beside its job and reads the input tables by name. `${other}` expands to the statement
in `other.sql`, as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the library's SQL files, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parents[1].rglob("*.sql"))
    }


def expand_references(statement: str) -> str:
    """Replace each `${name}` placeholder in `statement` with the referenced statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{get_sql(match[1])})", statement)


def get_sql(name: str) -> str:
    """Load the named SQL statement and expand its references."""
    return expand_references(sql_files()[name].read_text(encoding="utf-8"))
