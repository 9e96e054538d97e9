"""Reference SQL for each job's result under its default options, used to verify the job against a second engine."""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def sql_files() -> dict[str, Path]:
    """Return the paths of the SQL files in the job packages, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement, inlining the dependencies on its ``-- uses:`` line as CTEs."""
    query = sql_files()[name].read_text(encoding="utf-8")
    dependencies = [
        dep
        for line in query.splitlines()
        if line.startswith(_USES_PREFIX)
        for dep in line.removeprefix(_USES_PREFIX).split()
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(f"{dep} AS (\n{build_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
