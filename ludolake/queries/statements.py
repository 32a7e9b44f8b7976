"""DuckDB SQL reference implementations of the queries, for cross-checking results on a small dataset.

Each `.sql` file next to a query defines a relation named after the file, built from raw inputs and other relations.
"""

import re
from pathlib import Path


def load_sql_definitions(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL definitions, keyed by relation name."""
    files = [
        file
        for folder in (Path(__file__).parent, *extra_folders)
        for file in sorted(folder.rglob("*.sql"))
    ]
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def resolve_dependencies(name: str, definitions: dict[str, str]) -> list[str]:
    """Return the relation's transitive dependencies in topological order, followed by the relation itself."""
    direct_deps = [
        ref
        for ref in re.findall(r"\b(?:FROM|JOIN) (\w+)", definitions[name])
        if ref in definitions
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for ref in direct_deps
                    for dep in resolve_dependencies(ref, definitions)
                ),
                name,
            ]
        )
    )


def build_standalone_sql(name: str, definitions: dict[str, str]) -> str:
    """Build a single SQL statement that computes the relation from raw inputs, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{definitions[relation]})"
        for relation in resolve_dependencies(name, definitions)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
