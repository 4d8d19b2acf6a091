"""Reference DuckDB SQL for each job's output, written for clarity rather than for scale.

A job's SQL lives in ``sql/<job>.sql`` next to its module and references the input tables by name.
A first line such as ``-- uses: plays, valid_songs`` declares the shared CTEs in ``tunemart/sql`` that
it depends on.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"
_USES_PREFIX = "-- uses:"


def sql_file(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def equivalent_sql(job: Callable) -> str:
    """Return a self-contained SQL statement that produces the same result as `job`."""
    statement = sql_file(job).read_text(encoding="utf-8")
    return with_shared_ctes(statement, *_parse_dependencies(statement))


def with_shared_ctes(statement: str, *names: str) -> str:
    """Prepend the named shared CTEs and their transitive dependencies to `statement`."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for dependency in _parse_dependencies(sql):
            add_cte(dependency)
        ctes.setdefault(name, sql)

    for name in names:
        add_cte(name)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if ctes else statement


def _parse_dependencies(statement: str) -> list[str]:
    first_line = statement.partition("\n")[0]
    return (
        first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )
