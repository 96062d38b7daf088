"""Load the reference SQL (DuckDB dialect) that is stored alongside the jobs and specifies their output.

Tests compare job results against it. A file declares its dependencies with a line `-- uses: one, another`.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    return {path.stem for path in _PACKAGE.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load `<name>.sql` as a self-contained query over the input tables."""
    (path,) = _PACKAGE.rglob(f"{name}.sql")
    return with_dependencies(path.read_text(encoding="utf-8"))


def with_dependencies(query: str) -> str:
    """Prepend the query's declared dependencies as common table expressions."""
    uses_match = _USES_PATTERN.search(query)
    if not uses_match:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{load_statement(name)})" for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
