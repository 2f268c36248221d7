"""Load the reference SQL definitions stored alongside the jobs.

Each ``.sql`` file defines a job's expected output in plain, unoptimized DuckDB SQL, and the tests
compare the job against it. A file declares dependencies on other definitions in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def definition(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies included as CTEs."""
    files = find_definition_files()
    queries: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = files[query_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        queries.setdefault(query_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
