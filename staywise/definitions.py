"""Reference SQL definitions of the study's tables, written for DuckDB.

Each `sql/<name>.sql` file next to a job's code defines that job's result as simply as possible, without regard
to scale. The definitions document the business rules, and the tests compare every job against its definition.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def list_definitions() -> list[str]:
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies declared in `-- uses:` lines, in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def build_definition_query(name: str) -> str:
    """Build a self-contained query over the source tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
