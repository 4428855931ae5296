"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark jobs independently.

A ``.sql`` file selects from the input tables and from other files, declared as dependencies on its
first line: ``-- uses: weekly_demand``. An entry such as ``received_lines=csv_records`` overrides a
dependency recursively, so that the same rules can be applied to a different input.
"""

from collections.abc import Mapping
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}

_USES_DIRECTIVE = "-- uses:"


def render_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render the named file as one statement over the input tables, inlining its dependencies as CTEs."""
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, body = sql.split("\n", 1)
    entries = header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
    overrides = {
        **(overrides or {}),
        **dict(entry.split("=") for entry in entries if "=" in entry),
    }
    ctes = [
        f"{dep} AS (\n{render_sql(overrides.get(dep, dep), overrides)})"
        for dep in entries
        if "=" not in dep
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})\n"
