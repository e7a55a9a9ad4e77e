"""Reference SQL for the queries, in DuckDB's dialect.

Each statement is stored in a ``.sql`` file next to its query's code and reads the landed tables by
name. A ``-- uses: clean_products, clean_carts`` line includes other statements as CTEs.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def statement(name: str) -> str:
    """Return the SQL in ``<name>.sql`` with its dependencies inlined."""
    return with_dependencies(_read_statement(name))


def with_dependencies(sql: str) -> str:
    """Return ``sql`` with its direct and transitive dependencies prepended as CTEs."""
    ctes = [
        f"{name} AS (\n{_read_statement(name)})" for name in _parse_dependencies(sql)
    ]
    if not ctes:
        return sql
    return USES_PATTERN.sub(
        "", "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"
    )


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def _read_statement(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")


def _parse_dependencies(sql: str) -> list[str]:
    dependencies = []
    for line in USES_PATTERN.findall(sql):
        for name in line.split(", "):
            dependencies += [*_parse_dependencies(_read_statement(name)), name]
    return list(dict.fromkeys(dependencies))
