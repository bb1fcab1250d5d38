"""Reference implementations of the named queries in plain DuckDB SQL over the input tables, not tuned for scale.

They define the expected results that the tests compare against. A `-- with: a, b as c` directive in a file includes
the shared statements `steps/a.sql` and `steps/b.sql`, in that order, as CTEs named `a` and `c`.
"""

from __future__ import annotations

from importlib.resources import files

_CTE_PREFIX = "-- with:"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def load_query_sql(query_name: str) -> str:
    """Return the SQL for a named query, with its `-- with:` directives expanded into CTEs."""
    query_sql = _read_sql_file(query_name)
    directives = [
        line.removeprefix(_CTE_PREFIX)
        for line in query_sql.splitlines()
        if line.startswith(_CTE_PREFIX)
    ]
    cte_specs = [spec.split() for line in directives for spec in line.split(",")]
    if not cte_specs:
        return query_sql
    cte_sql = ",\n".join(
        f"{tokens[-1]} AS MATERIALIZED (\n{_read_sql_file(f'steps/{tokens[0]}')})"
        for tokens in cte_specs
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query_sql})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
