"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is DuckDB SQL over views named like the input
tables; the tests compare each query's Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    folder = resources.files("geoflux.plans") / "sql"
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in sorted(folder.iterdir(), key=lambda e: e.name) if entry.name.endswith(".sql")}
