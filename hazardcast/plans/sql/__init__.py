"""DuckDB reference queries over the input tables, for the jobs that produce exact results.

The queries are written for clarity rather than scale, and the tests compare each job with its
reference query. A ``-- uses: a, b`` directive declares dependencies on other queries.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^\s*-- uses: (.+)$", re.MULTILINE)


def load_query(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies inlined."""
    return with_dependencies(
        resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )


def with_dependencies(query: str) -> str:
    """Prepend a query's declared dependencies as common table expressions."""
    match = _USES_PATTERN.search(query)
    if not match:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{load_query(name)}\n)" for name in match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"
