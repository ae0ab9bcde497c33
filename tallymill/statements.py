"""Reference SQL statements for validating query results with DuckDB.

Each statement is stored in a ``sql`` directory next to its query and references the input tables
by name. A ``${name}`` placeholder includes the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` and expand its includes."""
    (path,) = Path(__file__).parent.glob(f"**/sql/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
