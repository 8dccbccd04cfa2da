"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its `sql` folder, one file per query. They favour clarity over
scalability and read from views named after the captured tables. Tests compare the Spark jobs'
results against them. Use `{{name}}` to include one file in another.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all definitions, including fragments used only as includes."""
    return set(_sql_files())


def load(name: str) -> str:
    """Load a definition's SQL with all includes expanded."""
    return expand_includes(_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each `{{name}}` placeholder with that definition's SQL."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load(match[1]), sql)
