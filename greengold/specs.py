"""Reference queries that specify each job's expected output, in DuckDB SQL.

Each query lives in the ``sql`` directory next to its job and is written independently of the Spark plan, so
tests can compare the two. A ``{{name}}`` placeholder expands to the query with that name.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load the query called ``name``, recursively expanding its placeholders into subqueries."""
    paths = [
        path
        for folder in (*extra_dirs, _PACKAGE)
        for path in folder.rglob(f"{name}.sql")
    ]
    if not paths:
        raise FileNotFoundError(f"No SQL statement is called {name}")
    template = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1], *extra_dirs)})",
        template,
    )
