"""Reference SQL for jobs whose result plain SQL can state.

Each ``tripflow/sql/<job>.sql`` file is DuckDB SQL over the loader's tables
registered as views under their own names; the tests compare each job with
its SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql_texts() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files("tripflow") / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
