"""Build the DuckDB statements that serve as independent reference implementations of the queries.

Each query's SQL file is next to its code, and shared fragments are in this package. A file can
select from another by name, and `{name}` inlines another file's text. The statements favour
being easy to verify on small datasets over performance.
"""

import re
from functools import cache
from pathlib import Path

_SOURCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_FRAGMENT_PATTERN = re.compile(r"\{([a-z_]+)\}")


def list_statements() -> set[str]:
    """Return the names of all SQL statements and fragments."""
    return set(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a standalone SQL statement with its dependencies included as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_sql(cte_name)
        for source in _SOURCE_PATTERN.findall(sql):
            if source in _find_sql_files() and source not in sql_by_name:
                add_cte(source)
        sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parents[1].glob("*/*.sql")}


def _load_sql(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _FRAGMENT_PATTERN.sub(lambda match: _load_sql(match[1]), sql)
