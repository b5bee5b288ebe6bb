"""Independent reference implementations of the plans in DuckDB SQL over the source tables.

Each file in ``sql/`` holds one query. It can reference other queries by name if it declares them
as dependencies in a comment, e.g. ``-- uses: detail_lines, ticket_headers``.
"""

from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def list_statement_names() -> set[str]:
    """Return the query names accepted by ``load_statement``."""
    return {file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir()}


def load_statement(name: str) -> str:
    """Load the named query as a self-contained statement, with its dependencies as CTEs."""
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        query_name = pending.pop()
        if query_name not in queries:
            queries[query_name] = (
                (_SQL_FOLDER / f"{query_name}.sql").read_text("utf-8").strip()
            )
            dependencies[query_name] = _parse_dependencies(queries[query_name])
            pending += dependencies[query_name]
    ctes = [
        f"{query_name} AS (\n{queries[query_name]}\n)"
        for query_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _parse_dependencies(sql: str) -> list[str]:
    declarations = (
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    )
    return [
        name.strip() for declaration in declarations for name in declaration.split(",")
    ]
