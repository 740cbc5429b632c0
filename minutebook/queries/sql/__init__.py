"""Single-node reference SQL for each query (DuckDB dialect).

The statements are written for clarity, with whole-partition windows and correlated subqueries, and
are independent of the Spark code. The tests compare the two implementations. A statement may read
the input tables and any other statement declared as a dependency on a ``-- uses:`` line.
"""

import re
from importlib import resources


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_lines = re.findall(r"^-- uses: (.+)$", _read_sql(name), flags=re.MULTILINE)
    direct_deps = [dep for line in uses_lines for dep in line.split(", ")]
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep)
        ),
        name,
    ]


def statement(name: str) -> str:
    """Build the full SQL statement for ``name``, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def names() -> set[str]:
    """Return the names of all statements, including shared CTEs."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }
