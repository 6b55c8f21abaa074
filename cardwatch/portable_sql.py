"""Reference DuckDB SQL that specifies what the jobs compute, independently of the Spark implementation.

Each `sql/<name>.sql` file in a subpackage defines one relation over the input tables and other such
relations. The queries favour readability over performance. The tests compare job output against them.
"""

import re
from functools import cache
from importlib.resources import files

RELATION_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_relation_query(name: str) -> str:
    """Build a self-contained query that returns the named relation."""
    return with_relations(f"SELECT * FROM {name}")


def with_relations(query: str) -> str:
    """Prepend a CTE for each relation that the query depends on."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in RELATION_REFERENCE_PATTERN.findall(sql):
            if name in _load_definitions() and name not in dependencies:
                collect_dependencies(_load_definitions()[name])
                dependencies[name] = _load_definitions()[name]

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if dependencies else query


@cache
def _load_definitions() -> dict[str, str]:
    sql_dirs = (package / "sql" for package in files("cardwatch").iterdir())
    scripts = (
        script
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for script in sql_dir.iterdir()
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }
