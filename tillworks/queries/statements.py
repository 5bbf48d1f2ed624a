"""DuckDB SQL reference implementations of the queries, written for readability rather than scale.

Each file in the ``sql`` folder is one ``SELECT`` over the tables in a data directory. A file
declares its dependencies in a line such as ``-- uses: sales, all_baskets as population``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files("tillworks.queries") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir())


def sql(name: str) -> str:
    """Build the full SQL for a statement, with its dependencies as CTEs."""
    ctes = [
        f"{alias} AS MATERIALIZED (\n{query})"
        for alias, query in _resolve_ctes(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_ctes(reference: str) -> dict[str, str]:
    name, _, alias = reference.partition(" as ")
    query = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(query):
        for dependency in line.split(", "):
            ctes |= _resolve_ctes(dependency)
    return ctes | {alias or name: query}
