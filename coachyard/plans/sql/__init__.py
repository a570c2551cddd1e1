"""Reference DuckDB SQL queries that the tests compare plan results against.

Each file is named after its plan, with a `_without_ids` suffix where the plan may assign arbitrary ids.
`${name}` expands to the query in another file. The SQL is written for clarity, not scalability.
"""

from __future__ import annotations

import re
from importlib.resources import files


def equivalent_sql(name: str) -> str | None:
    """Return the named query, or None if it does not exist. Queries expect views named after the tables."""
    file = files(__name__) / f"{name}.sql"
    if not file.is_file():
        return None
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({equivalent_sql(match[1])})",
        file.read_text("utf-8"),
    )
