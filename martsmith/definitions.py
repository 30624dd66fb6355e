"""Reference SQL that defines each job's expected output, written for clarity rather than scale.

The queries are stored in ``sql/`` directories next to the jobs, use the DuckDB dialect, and read the raw tables as
views. Tests compare each job's output with its query. Surrogate keys with arbitrary values are omitted.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_definitions(query: str) -> str:
    """Replace each ``{{name}}`` placeholder with that definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", query
    )
