"""Reference SQL definitions of the queries.

Most queries have a ``.sql`` file of the same name next to their code. It defines the expected result in DuckDB SQL and
is not written to scale. These files serve as documentation, and the tests validate the Spark jobs against them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_statements()


def build_sql_query(name: str) -> str:
    """Build a single SQL statement over the input tables, with the definitions it depends on prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = filter(
        has_sql_definition,
        re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_statements()[name]),
    )
    return [
        *(
            dependency
            for source in sources
            for dependency in _resolve_dependencies(source)
        ),
        name,
    ]
