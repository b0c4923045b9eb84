"""Reference SQL definitions of the queries, written in DuckDB's dialect over the input tables.

They favour clarity over speed, using explicit pairwise joins and window frames. The tests
compare each query with its definition. A file that starts with `-- uses: a, b` can reference
definitions `a` and `b` as tables, and `a as c` substitutes `a` for `c`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition file."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the statement in `<name>.sql` with all of its dependencies expanded."""
    return expand_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for dependency in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(",")
        ):
            name = dependency.split()[0]
            alias = dependency.split()[-1]
            if alias not in ctes:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_ctes(dependency_sql)
                ctes[alias] = dependency_sql

    collect_ctes(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
