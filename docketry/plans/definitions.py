"""Reference DuckDB SQL definitions of the job outputs.

The queries in ``sql/`` favor clarity over scalability. They document the jobs and provide the
expected results in tests. A ``${name}`` placeholder expands to the query in another file.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a job's query with placeholders expanded. It reads views named after the input tables."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
