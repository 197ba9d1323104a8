"""Reference implementations of each query in plain DuckDB SQL.

The `.sql` files are stored next to the code they describe. They favour clarity over performance,
and the tests compare the Spark results against them. A file whose first line is `-- uses: a, b`
can select from the results of `a.sql` and `b.sql` as CTEs with those names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


def list_definition_names() -> set[str]:
    return set(_load_sql_files())


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the tables of `levyline.schema`."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_sql_files()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(DEPENDENCY_PREFIX)
        else []
    )
    all_deps = [
        cte_name
        for dep in direct_deps
        for cte_name in _resolve_dependencies(dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
