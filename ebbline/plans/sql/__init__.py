"""Reference implementations of the jobs in DuckDB SQL, used to validate the Spark results.

The queries favor clarity and correctness over performance. Each file may reference the input
tables and, by name, any other SQL file in this package.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def definitions() -> dict[str, str]:
    """Return the text of every SQL file, keyed by file name without the extension."""
    sql_files = [
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text().strip() for file in sql_files
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of query ``name`` in topological order."""
    dependencies: dict[str, None] = {}
    for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name]):
        if table_name in definitions():
            dependencies |= dict.fromkeys(
                [*resolve_dependencies(table_name), table_name]
            )
    return list(dependencies)


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    cte_names = [*resolve_dependencies(name), name]
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{definitions()[cte_name]}\n)"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
