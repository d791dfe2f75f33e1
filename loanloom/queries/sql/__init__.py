"""Independent reference implementations of the queries, in DuckDB SQL over the input tables.

The SQL favours clarity over performance, and the tests compare each query against it. The directive
``-- uses: a, b as c`` makes the results of the files ``a`` and ``b`` available as ``a`` and ``c``.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load the named SQL file as a single self-contained statement."""
    return with_dependencies(_read(name))


def with_dependencies(statement: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}
    _collect_dependencies(statement, ctes)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})" if ctes else statement


def _collect_dependencies(statement: str, ctes: dict[str, str]) -> None:
    for directive in _USES_PATTERN.findall(statement):
        for dependency in directive.split(", "):
            name, _, alias = dependency.partition(" as ")
            if (alias or name) not in ctes:
                sql = _read(name)
                _collect_dependencies(sql, ctes)
                ctes[alias or name] = sql


def _read(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
