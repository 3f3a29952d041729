"""Reference implementations of the named queries in DuckDB SQL.

The statements are stored in each package's `sql` directory. They favor clarity over speed, and the
tests validate the Spark jobs against them. Dependencies are declared in a `-- uses:` directive.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(sql: str) -> list[str]:
    names = [name for line in _USES_DIRECTIVE.findall(sql) for name in line.split(", ")]
    return [
        dep
        for name in names
        for dep in (*_resolve_dependencies(_load_statements()[name]), name)
    ]


def inline_dependencies(sql: str) -> str:
    """Return a standalone query with the statement's transitive dependencies prepended as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    return f"WITH {', '.join([*ctes, f'answer AS (\n{sql})'])}\nSELECT * FROM answer"


def get_statement(name: str) -> str:
    """Return the named statement as a standalone query with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])
