"""Reference implementations of the queries in DuckDB SQL, for validating results on small datasets.

Each file is named after the result it computes and may select from the input tables or from other files.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }


def names() -> list[str]:
    """Return the sorted names of all available SQL statements."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    dependencies = (
        dependency
        for source in dict.fromkeys(sources)
        if source in _load_sql_files()
        for dependency in _resolve_dependencies(source)
    )
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
