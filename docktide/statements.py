"""Reference SQL for DuckDB. The tests compare each query's result with that of its reference statement.

The statements live in the ``sql`` directory next to each query's code. They favour readability over speed and read
the input tables by name. A name in double braces, as in ``from {{station_hour}}``, references another statement.
"""

import re
from functools import cache
from pathlib import Path

_STATEMENT_REF_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all statements."""
    return set(_files())


def render_statement(name: str) -> str:
    """Return standalone SQL for a statement, with the statements it references inlined as subqueries."""
    template = _files()[name].read_text(encoding="utf-8")
    return _STATEMENT_REF_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})", template
    )
