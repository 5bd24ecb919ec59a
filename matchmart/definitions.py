"""Reference implementations of the queries in plain SQL (DuckDB dialect).

Each package stores ``sql/<query>.sql`` next to its query code. CTEs shared by several
definitions, such as ``matches`` or ``appearances``, are in ``sql/terms/<term>.sql``. The
tests compare every query's output with that of its SQL definition.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _read_sql_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that the statement depends on, in dependency order."""
    ctes = _read_sql_files("*/sql/terms/*.sql")

    def resolve_dependencies(query: str) -> list[str]:
        referenced = [
            name for name in re.findall(r"(?:FROM|JOIN) (\w+)", query) if name in ctes
        ]
        return [
            name
            for cte in referenced
            for name in (*resolve_dependencies(ctes[cte]), cte)
        ]

    clauses = ",\n".join(
        f"{name} AS (\n{ctes[name]}\n)"
        for name in dict.fromkeys(resolve_dependencies(sql))
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{sql}\n)" if clauses else sql


def sql_definitions() -> dict[str, str]:
    """Map each query name to a self-contained SQL statement over the input tables."""
    return {
        name: with_shared_ctes(sql)
        for name, sql in _read_sql_files("*/sql/*.sql").items()
    }
