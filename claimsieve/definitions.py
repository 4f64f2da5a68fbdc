"""Reference DuckDB SQL definitions for verifying query results on small datasets.

Each definition is a file in the ``sql`` directory of its query's package. It can reference the
tables of a data directory by name, as well as any definitions declared in a ``-- uses:`` line. To
apply another definition to different inputs, add a ``{{name}}`` placeholder after the file's own
CTEs, which then override the tables and definitions with the same names.
"""

from __future__ import annotations

import re
from collections.abc import Container
from pathlib import Path


def get_sql_definitions() -> dict[str, str]:
    """Return each definition by name, as a single statement with its dependencies as CTEs."""
    templates = {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def resolve_deps(name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)", templates[name], re.MULTILINE)),
        )
        return list(
            dict.fromkeys(
                item for dep in direct_deps for item in [*resolve_deps(dep), dep]
            )
        )

    def render(name: str) -> str:
        local_ctes = re.findall(r"(\w+) AS \(", templates[name])
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda m: build_statement(m[1], local_ctes),
            templates[name],
        )

    def build_statement(name: str, overrides: Container[str] = ()) -> str:
        deps = [dep for dep in resolve_deps(name) if dep not in overrides]
        ctes = ",\n".join(f"{dep} AS MATERIALIZED (\n{render(dep)})" for dep in deps)
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{render(name)})" if ctes else render(name)
        )

    return {name: build_statement(name) for name in templates}
