"""Reference SQL for the queries, in the DuckDB dialect.

Each statement is in the `sql` folder next to its PySpark implementation, and the tests compare
their results. A `{{name}}` placeholder expands to the statement in `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement called `name` exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the statement called `name`, recursively expanding placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
