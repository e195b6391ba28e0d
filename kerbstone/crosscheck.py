"""DuckDB reference queries for validating Spark query results.

Each SQL file is named after its Spark query and lives in the adjacent ``sql`` directory. They are
written for clarity on small data, not for scale. Shared CTEs, such as the current rows of a raw
table, are defined in ``sql/_*.sql`` files as ``name AS (...);`` blocks.
"""

import re
from functools import cache
from importlib import import_module
from pathlib import Path

_CTE_PATTERN = re.compile(
    r"^(\w+) AS (?:MATERIALIZED )?\(\n.*?^\)(?=;)", re.MULTILINE | re.DOTALL
)


def load_statements(package: str = __package__) -> dict[str, str]:
    """Load a package's SQL statements, keyed by query name, with the required CTEs prepended."""
    return {
        path.stem: prepend_ctes(path.read_text(), package)
        for path in _find_sql_files(package, "[!_]*")
    }


def prepend_ctes(statement: str, package: str = __package__) -> str:
    """Make a statement self-contained by prepending the shared CTEs it depends on."""
    available_ctes = _load_ctes(__package__) | _load_ctes(package)
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in available_ctes and token not in required_ctes:
                collect_dependencies(available_ctes[token].removeprefix(token))
                required_ctes[token] = available_ctes[token]

    collect_dependencies(statement)
    if not required_ctes:
        return statement
    return (
        "WITH "
        + ",\n".join(required_ctes.values())
        + f"\nSELECT * FROM (\n{statement}\n)"
    )


@cache
def _load_ctes(package: str) -> dict[str, str]:
    sql_texts = (path.read_text() for path in _find_sql_files(package, "_*"))
    return {
        match[1]: match[0] for sql in sql_texts for match in _CTE_PATTERN.finditer(sql)
    }


def _find_sql_files(package: str, pattern: str) -> list[Path]:
    return sorted(
        Path(import_module(package).__file__).parent.glob(f"*/sql/{pattern}.sql")
    )
