"""Reference SQL implementations of the jobs, run in DuckDB over views named after the input tables.

Each statement is a ``sql/<name>.sql`` file in the package of the job it describes. They favor clarity over
speed, and the tests check job output against them. A ``-- uses: a, b`` line makes other statements
available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return all statements by name, each with its dependencies inlined as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [
            resolved for dep in direct_deps for resolved in resolve_dependencies(dep)
        ] + [name]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})"
            for dep in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
