"""Reference implementations of the jobs as plain DuckDB SQL over the input tables.

The queries in `sql/` are written for clarity rather than scale, and the tests compare each job's
output with its query. A query may reference another by name as if it were a table, and may
include a snippet from `sql/snippets/` with `@name(first, second)`.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load(*directories: Path) -> dict[str, str]:
    """Load the queries in `directories`, keyed by name, with their dependencies inlined as CTEs."""
    paths = (path for directory in directories for path in directory.glob("*.sql"))
    queries = {path.stem: _expand_snippets(path.read_text()) for path in paths}

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        direct_deps = sorted(
            queries.keys() & set(re.findall(r"(?:FROM|JOIN) (\w+)", queries[name]))
        )
        return {name: direct_deps} | {
            k: v for dep in direct_deps for k, v in build_dependency_graph(dep).items()
        }

    def build_standalone_query(name: str) -> str:
        cte_names = TopologicalSorter(build_dependency_graph(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})"
            for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_standalone_query(name) for name in queries}


def _expand_snippets(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        snippet = (SQL_DIR / "snippets" / f"{match[1]}.sql").read_text()
        return _expand_snippets(f"({snippet.format(*match[2].split(', '))})")

    return re.sub(r"@(\w+)\(([^()]*)\)", expand_match, sql)
